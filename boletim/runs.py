"""Pipeline orchestration, from archives or the landing area through to the published views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.census import STAGING_LAYOUTS
from boletim.errors import MissingInputError
from boletim.session import short_lived_steps
from boletim.sources import storage
from boletim.sources.archives import (
    MEMBER_IDENTITY,
    Extraction,
    MemberRules,
    extract_archives,
)
from boletim.sources.landing import (
    resolve_years,
    get_latest_snapshots,
    read_manifest,
    filter_snapshots,
)
from boletim.warehouse import staging
from boletim.warehouse.catalog import Warehouse
from boletim.warehouse.delivery import Delivery, Layouts
from boletim.warehouse.mapping import TableMapping, star_mappings
from boletim.warehouse.reports import add_run, report_rejects
from boletim.warehouse.star import load_star
from boletim.warehouse.table import Table
from boletim.warehouse.views import create_views


@dataclass(frozen=True)
class CensusRun:
    """The pipeline stages that load a warehouse. Each stage is idempotent.

    `tables` limits what is staged, and `mappings` defines the star schema. Staging tables start
    with the columns in `layouts`. With `widen`, their schemas evolve to include new columns from
    valid files. Without it, files with extra columns are rejected.
    """

    warehouse: Warehouse
    tables: Sequence[str] | None = None
    layouts: Layouts = field(default_factory=STAGING_LAYOUTS.copy)
    mappings: Mapping[str, TableMapping] = field(default_factory=star_mappings)
    widen: bool = True

    def from_archives(
        self,
        archives: DataFrame,
        landing_root: str,
        years: Sequence[int] | None = None,
        reset: bool = False,
    ) -> tuple[Extraction, Delivery]:
        """Extract the archives for `years` (all by default), then run `from_landing`."""
        if years is not None:
            archives = archives.filter(
                F.isnull("census_year") | F.col("census_year").isin(*years)
            )
        extraction = self.land(archives, landing_root)
        if extraction.landed.isEmpty():
            raise MissingInputError(
                f"There is no usable archive for {years or 'any year'}."
            )
        manifest = read_manifest(self.warehouse.spark, landing_root)
        return extraction, self.from_landing(manifest, years, reset)

    def from_landing(
        self,
        manifest: DataFrame,
        years: Sequence[int] | None = None,
        reset: bool = False,
    ) -> Delivery:
        """Stage, model and publish `years` (all landed years by default).

        Files are validated before anything is modified. The run fails if no file is loadable, or
        if a requested year has none. `reset` only clears the warehouse after these checks pass.
        """
        warehouse = self.warehouse
        landed_years = resolve_years(manifest, years)
        layouts = (
            self.layouts
            if reset
            else staging.get_staging_layouts(warehouse, self.layouts)
        )
        delivery = staging.validate_latest_snapshots(
            warehouse, manifest, layouts, self.tables, landed_years, self.widen
        )
        relevant_tables = self.mappings if reset else delivery.layouts
        loadable_years = {
            volume.census_year
            for volume in delivery.volumes
            if volume.table_name in relevant_tables
        }
        if (
            missing_years := sorted(set(years or ()) - loadable_years)
        ) or not loadable_years:
            raise MissingInputError(
                f"No snapshot of {missing_years or 'any year'} can be loaded."
            )
        for source, mapping in self.mappings.items():
            mapping.require([*delivery.layouts.get(source, ()), staging.SOURCE_FILE])
        if reset:
            warehouse.reset()
        staging.replace_folders(warehouse, delivery, filter_snapshots(manifest))
        self.model(landed_years)
        return delivery

    def land(self, archives: DataFrame, landing_root: str) -> Extraction:
        """Extract archives to the landing area and record their members so later runs skip them."""
        spark = self.warehouse.spark
        location = self.warehouse.report("landed_members")
        member_log = Table(spark, location)
        already_landed = member_log.read() if member_log.exists else None
        extraction = extract_archives(
            archives, landing_root, MemberRules.from_settings(spark), already_landed
        )
        report_rejects(extraction.rejected, self.warehouse.report("rejected_archives"))
        landed = extraction.landed.select(*MEMBER_IDENTITY, "sha256")
        add_run(
            (
                landed.join(already_landed, MEMBER_IDENTITY, "left_anti")
                if member_log.exists
                else landed
            ),
            location,
        )
        return extraction

    def stage(self, manifest: DataFrame, years: Sequence[int] | None = None) -> None:
        staging.stage_latest_snapshots(
            self.warehouse, manifest, self.tables, years, self.layouts, self.widen
        )

    def model(self, years: Sequence[int] | None = None) -> None:
        """Reload `years` of the star schema from staging and publish the views."""
        staged = {
            name: staging.read_staging_with_source_file(self.warehouse, name, years)
            for name in self.mappings
        }
        load_star(self.warehouse, self.mappings.values(), staged, years)
        create_views(self.warehouse)

    def backfill(
        self, manifest: DataFrame, years_per_step: int = 1
    ) -> Iterator[tuple[str, list[int]]]:
        """Load all landed years in batches, yielding `(phase, years)` after each phase is written.

        Each completed phase writes a marker per year with a fingerprint of its latest snapshots.
        After an interruption, a new call skips completed work and reruns the unfinished phase.
        Years whose snapshots have since changed are reloaded.
        """
        fingerprints = dict(
            get_latest_snapshots(manifest, self.tables)
            .groupBy("census_year")
            .agg(F.hex(F.bit_xor(F.xxhash64("file_path", "size_bytes"))))
            .collect()
        )

        def get_marker_path(phase: str, year: int) -> str:
            return self.warehouse.folder(
                "backfill", f"{year}-{fingerprints.get(year, 0)}.{phase}"
            )

        years = resolve_years(manifest)
        for start in range(0, len(years), years_per_step):
            batch = years[start : start + years_per_step]
            for phase, run_phase in (
                ("staged", partial(self.stage, manifest)),
                ("modelled", self.model),
            ):
                if pending := [
                    year
                    for year in batch
                    if not storage.exists(get_marker_path(phase, year))
                ]:
                    with short_lived_steps(self.warehouse.spark):
                        run_phase(pending)
                    for year in pending:
                        storage.write_if_absent(get_marker_path(phase, year), [])
                    yield phase, pending

"""Load lineage: the outcome and row counts of each delivered file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.runs import CensusRun
from boletim.session import new_scratch_path
from boletim.sources.tables import unpack_archives
from boletim.warehouse.catalog import ANALYTICS, STAGING, create_scratch_warehouse
from boletim.warehouse.mapping import TableMapping, star_mappings
from boletim.warehouse.reports import RUN, add_run
from boletim.warehouse.staging import SOURCE_FILE

LOADED = "loaded"
SUPERSEDED = "superseded"


@job
def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives into the star schema and report lineage for every delivered file."""
    run = CensusRun(
        create_scratch_warehouse(spark),
        mappings=add_lineage(star_mappings()),
        widen=False,
    )
    return run_audited_load(
        run, unpack_archives(spark, data_dir), new_scratch_path(spark, "landing")
    )


def add_lineage(mappings: Mapping[str, TableMapping]) -> dict[str, TableMapping]:
    """Return a copy of the mappings with the source file column added to every table."""
    return {
        source: replace(mapping, columns={**mapping.columns, SOURCE_FILE: SOURCE_FILE})
        for source, mapping in mappings.items()
    }


def run_audited_load(
    run: CensusRun, archives: DataFrame, landing_root: str
) -> DataFrame:
    """Run a load with `add_lineage` mappings and append its audit rows to the `loads` report.

    There is one audit row per data member and per unusable archive. `staged_rows` and `star_rows`
    are counted from the stored tables, so they match what downstream readers see.
    """
    extraction, delivery = run.from_archives(archives, landing_root)
    folder_window = Window.partitionBy("dataset", "table_name", "census_year")
    latest_archive = F.max(F.struct("fetched_at", "archive_path")).over(folder_window)[
        "archive_path"
    ]
    members = extraction.members.select(
        "archive_path",
        "member_name",
        "landing_path",
        F.nullif(latest_archive, "archive_path").alias("superseded_by"),
    )
    target_by_source = F.map_from_arrays(
        F.lit(list(run.mappings)),
        F.lit([mapping.target for mapping in run.mappings.values()]),
    )
    outcomes = delivery.files.select(
        F.col("file_path").alias("landing_path"),
        F.coalesce("fault", F.lit(LOADED)).alias("outcome"),
        F.when(
            F.isnull("fault"), F.try_element_at(target_by_source, "table_name")
        ).alias("star_table"),
    )
    for layer, count_col in ((STAGING, "staged_rows"), (ANALYTICS, "star_rows")):
        tables = (table.read() for table in run.warehouse.tables(layer).values())
        source_files = union_all(
            df[[SOURCE_FILE]] for df in tables if SOURCE_FILE in df.columns
        )
        counts = (
            source_files.groupBy(SOURCE_FILE).count().toDF("landing_path", count_col)
        )
        outcomes = outcomes.join(counts, "landing_path", "left")

    rejected_archives = extraction.rejected.filter("member_name IS NULL")
    parts = [
        members.filter("superseded_by IS NULL").join(outcomes, "landing_path", "left"),
        members.filter("superseded_by IS NOT NULL"),
        rejected_archives.withColumnRenamed("reason", "outcome"),
    ]
    audit_df = union_all(parts).select(
        "archive_path",
        "member_name",
        "landing_path",
        F.coalesce("outcome", F.lit(SUPERSEDED)).alias("outcome"),
        "superseded_by",
        "star_table",
        *(
            F.zeroifnull(count_col).alias(count_col)
            for count_col in ("staged_rows", "star_rows")
        ),
    )
    return add_run(audit_df, run.warehouse.report("loads")).rows.drop(RUN)

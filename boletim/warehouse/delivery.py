"""Pre-load validation of snapshots and schema resolution for their tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from boletim.census import SOURCE_SCHOOL, STAGING_LAYOUTS
from boletim.errors import SettingError
from boletim.sources import landing
from boletim.sources.files import Workload, plan_workload, size_aggregates

# Each table needs its own load, so cap the count to avoid staging arbitrarily named files.
MAX_TABLES = 200
MAX_COLUMNS = 200_000

Layouts = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Delivery:
    """Validated snapshots with their `fault`, at most one per folder, and each table's columns."""

    files: DataFrame
    layouts: Layouts

    @cached_property
    def volumes(self) -> list[Row]:
        """Valid file statistics (`files`, `size`, `records`) per `table_name` and `census_year`."""
        grouped = landing.filter_valid_files(self.files).groupBy(
            "table_name", "census_year"
        )
        return grouped.agg(
            *size_aggregates(), F.sum("records").alias("records")
        ).collect()

    def loadable(self, table: str) -> DataFrame:
        return landing.filter_valid_files(self.files).filter(
            F.col("table_name") == table
        )

    def by_year(self, table: str, metric: str) -> list[float]:
        return [row[metric] for row in self.volumes if row.table_name == table] or [0]

    def workload(self, table: str) -> Workload:
        file_counts, sizes, max_sizes = (
            self.by_year(table, metric) for metric in ("files", "size", "largest")
        )
        return plan_workload(
            self.files.sparkSession, sum(file_counts), sum(sizes), max(max_sizes)
        )


def validate_delivery(
    snapshots_df: DataFrame, known_layouts: Layouts, evolve_schema: bool = False
) -> Delivery:
    """Validate snapshots against their tables' columns in `known_layouts`.

    An unknown table's columns are inferred from its first valid file, and files with extra columns
    are rejected. With `evolve_schema`, tables gain all the columns of their valid files instead.
    """
    validated_df = landing.validate_snapshots(snapshots_df, {})
    if evolve_schema:
        layouts = _evolve_layouts(validated_df, known_layouts)
    else:
        layouts = {
            **known_layouts,
            **infer_layouts(
                validated_df.filter(~F.col("table_name").isin(*known_layouts))
            ),
        }
    if len(layouts) > MAX_TABLES or sum(map(len, layouts.values())) > MAX_COLUMNS:
        raise SettingError(
            f"The snapshots name over {MAX_TABLES} tables or {MAX_COLUMNS} columns."
        )
    return Delivery(landing.reject_unknown_columns(validated_df, layouts), layouts)


def infer_layouts(validated_df: DataFrame) -> Layouts:
    """Infer each table's columns from its first valid file, for up to `MAX_TABLES + 1` tables."""
    grouped = landing.filter_valid_files(validated_df).groupBy("table_name")
    headers_df = grouped.agg(F.min_by("column_names", "file_path")).sort("table_name")
    return dict(headers_df.take(MAX_TABLES + 1))


def _evolve_layouts(validated_df: DataFrame, known_layouts: Layouts) -> Layouts:
    """Extend the known layouts with new columns from valid files.

    A census file without a school code column has an unrelated layout and is ignored.
    """
    is_census = F.col("table_name").isin(*STAGING_LAYOUTS)
    columns_df = (
        landing.filter_valid_files(validated_df)
        .filter(~is_census | F.array_contains("column_names", SOURCE_SCHOOL))
        .select(
            "table_name",
            "file_path",
            F.posexplode("column_names").alias("place", "name"),
        )
        .groupBy("table_name", "name")
        .agg(F.min(F.struct("file_path", "place")).alias("first_seen"))
    )
    layouts = {
        table: dict.fromkeys(columns) for table, columns in known_layouts.items()
    }
    for table, column, _ in columns_df.sort("first_seen").take(MAX_COLUMNS + 1):
        layouts.setdefault(table, {})[column] = None
    return {table: list(columns) for table, columns in layouts.items()}

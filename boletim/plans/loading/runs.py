"""End-to-end jobs: load from archives, rebuild after a reset and resume a backfill."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import CURRENT_YEAR, SCHOOL, SOURCE_SCHOOL, STAGING_LAYOUTS
from boletim.functions.numbers import cast_decimals_to_double
from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.runs import CensusRun
from boletim.session import new_scratch_path
from boletim.sources.landing import read_manifest
from boletim.sources.tables import unpack_archives, unpack_landing
from boletim.warehouse.catalog import LAYERS, Warehouse, create_scratch_warehouse
from boletim.warehouse.star import describe_star
from boletim.warehouse.views import STUDENTS_PER_CLASS, read_view

BACKFILL_YEARS_PER_STEP = 4
MODELLED_TABLES = tuple(STAGING_LAYOUTS)


@job
def census_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on all archives: landing, staging, star schema and published views.

    Returns the students-per-class view. `python -m boletim run` does the same on persistent paths.
    """
    warehouse = create_scratch_warehouse(spark)
    landing_root = new_scratch_path(spark, "landing")
    CensusRun(warehouse, widen=False).from_archives(
        unpack_archives(spark, data_dir), landing_root
    )
    return cast_decimals_to_double(read_view(warehouse, STUDENTS_PER_CLASS))


@job
def warehouse_reset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, reset it, and rebuild only the current year from the landing area."""
    warehouse = create_scratch_warehouse(spark)
    landing_root = unpack_landing(spark, data_dir)
    run = CensusRun(warehouse, MODELLED_TABLES, widen=False)
    run.from_landing(read_manifest(spark, landing_root))
    warehouse.reset()
    run.stage(read_manifest(spark, landing_root), [CURRENT_YEAR])
    run.model([CURRENT_YEAR])
    return list_table_counts(warehouse)


@job
def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all years in two runs, with the second resuming from persisted state only.

    The first run stops at the worst-case point: its years are staged but not yet modelled.
    """
    warehouse = create_scratch_warehouse(spark)
    landing_root = unpack_landing(spark, data_dir)
    initial_run = CensusRun(warehouse, MODELLED_TABLES, widen=False)
    next(
        initial_run.backfill(
            read_manifest(spark, landing_root), BACKFILL_YEARS_PER_STEP
        )
    )
    resumed_run = replace(
        initial_run, warehouse=Warehouse(spark, warehouse.root, warehouse.prefix)
    )
    list(
        resumed_run.backfill(
            read_manifest(spark, landing_root), BACKFILL_YEARS_PER_STEP
        )
    )
    return describe_star(resumed_run.warehouse, resumed_run.mappings.values()).drop(
        "null_cells"
    )


def list_table_counts(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and distinct school count, as seen by a SQL client."""

    def count_table(layer: str, name: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.qualified(layer, name))
        school_col = next(
            (c for c in (SOURCE_SCHOOL, SCHOOL) if c in df.columns), F.lit(None)
        )
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(school_col).alias("school_count"),
        )

    return union_all(
        count_table(layer, name) for layer in LAYERS for name in warehouse.tables(layer)
    )

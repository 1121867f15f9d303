"""Staging tables: records from landing files, with every column stored as a string.

Each row holds its source columns and its source file path. Tables are partitioned by year and by
a hash of the dataset, so purging a year moves no data, replacing a dataset's year rewrites only
one shard of that year, and the partition count does not grow with the number of datasets.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.census import SOURCE_YEAR, STAGING_LAYOUTS
from boletim.functions.text import is_valid_year
from boletim.operators.joins import broadcast_or_salted_join, union_all
from boletim.session import run_concurrently
from boletim.sources import landing
from boletim.sources.csv_files import validate_files, read_columns
from boletim.warehouse.catalog import STAGING, CatalogTable, Warehouse
from boletim.warehouse.delivery import (
    Delivery,
    Layouts,
    validate_delivery,
    infer_layouts,
)
from boletim.warehouse.reports import report_rejects
from boletim.warehouse.table import Table

logger = logging.getLogger(__name__)

# Snake-cased header names never start with `_`, so these cannot collide with source columns.
SOURCE_FILE = "_source_file"
YEAR_PARTITION = "_year"
SHARD_PARTITION = "_shard"
APPEND_PARTITION = "_append_no"

SHARD_SETTING = "spark.boletim.staging.shardBytes"
DEFAULT_SHARD_BYTES = 1 << 30
MAX_SHARDS = 2048


def staging_table(warehouse: Warehouse, table_name: str) -> CatalogTable:
    return warehouse.table(STAGING, table_name, [YEAR_PARTITION, SHARD_PARTITION])


def source_columns(table: Table) -> list[str]:
    return [name for name in table.schema.names if not name.startswith("_")]


def get_staging_layouts(
    warehouse: Warehouse, declared: Layouts = STAGING_LAYOUTS
) -> Layouts:
    """Return each table's source columns, using `declared` for tables that do not exist yet."""
    tables = warehouse.tables(STAGING)
    return {
        **declared,
        **{name: source_columns(table) for name, table in tables.items()},
    }


def read_staging(
    warehouse: Warehouse, table_name: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read the source columns of a staging table, optionally filtered to `years`."""
    return read_staging_with_source_file(warehouse, table_name, years).drop(SOURCE_FILE)


def read_staging_with_source_file(
    warehouse: Warehouse, table_name: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Like `read_staging`, but include each row's source file path."""
    table = staging_table(warehouse, table_name)
    partitions = None if years is None else _year_partitions(table, years)
    return table.read(partitions).drop(YEAR_PARTITION, SHARD_PARTITION)


def overwrite_staging_table(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> None:
    """Overwrite an entire staging table with rows that were staged elsewhere."""
    staged_df = df.withColumn(SOURCE_FILE, F.lit(None).cast("string"))
    staging_table(warehouse, table_name).replace_all(
        _with_partition_columns(staged_df, 1), shards=1
    )


def purge_year(warehouse: Warehouse, table_name: str, year: int) -> None:
    """Delete rows whose year is exactly `year`. Rows with null, padded or short years are kept."""
    table = staging_table(warehouse, table_name)
    table.clear(_year_partitions(table, [year]))


def validate_latest_snapshots(
    warehouse: Warehouse,
    manifest: DataFrame,
    known_layouts: Layouts,
    tables: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    widen: bool = False,
) -> Delivery:
    """Validate each folder's latest snapshot, and report invalid and misnamed files."""
    delivery = validate_delivery(
        landing.get_latest_snapshots(manifest, tables, years), known_layouts, widen
    )
    misnamed_df = manifest.filter(F.col("file_kind") == landing.BAD_NAME)
    if years is not None:
        misnamed_df = misnamed_df.filter(
            landing.filed_year("file_path").try_cast("int").isin(*years)
        )
    rejected_df = landing.get_rejections(delivery.files).union(
        misnamed_df["file_path", "file_kind"]
    )
    report_rejects(rejected_df, warehouse.report("rejected_files"))
    return delivery


def stage_latest_snapshots(
    warehouse: Warehouse,
    manifest: DataFrame,
    tables: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    declared: Layouts = STAGING_LAYOUTS,
    widen: bool = False,
) -> DataFrame:
    """Stage each folder's latest snapshot, replacing the rows previously loaded from that folder.

    Invalid snapshots are reported and change nothing. Columns come from the stored schema or from
    `declared`; any others are determined by `validate_delivery`. Returns the snapshots with their
    `fault` column.
    """
    known_layouts = get_staging_layouts(warehouse, declared)
    delivery = validate_latest_snapshots(
        warehouse, manifest, known_layouts, tables, years, widen
    )
    replace_folders(warehouse, delivery, landing.filter_snapshots(manifest))
    return delivery.files


def replace_folders(
    warehouse: Warehouse, delivery: Delivery, snapshots_df: DataFrame
) -> None:
    """Load a delivery's valid files, replacing the rows previously staged from their folders.

    `snapshots_df` holds all snapshots of those folders, since an earlier one may have been named
    for another table. Every table with a layout in the delivery is created if it is missing.
    """
    file_count = sum(volume.files for volume in delivery.volumes)
    superseded_df = snapshots_df.join(
        landing.filter_valid_files(delivery.files), "folder", "left_semi"
    )

    def load_table(table_name: str) -> None:
        table = staging_table(warehouse, table_name)
        stale_partitions = []
        num_shards = _shard_count(table, delivery, table_name)
        replaced_df = superseded_df.filter(F.col("table_name") == table_name)
        if table.exists:
            partitions_df = replaced_df.select(
                "census_year", _shard(F.col("dataset"), num_shards)
            ).distinct()
            if not (affected_partitions := partitions_df.collect()):
                return
            stale_partitions = table.among(
                (f"{year:04d}", shard) for year, shard in affected_partitions
            )

        def exclude_replaced_folders(staged_df: DataFrame) -> DataFrame:
            with_folder_df = staged_df.withColumn(
                "_folder", landing.folder_of(SOURCE_FILE)
            )
            folders_df = replaced_df.select(F.col("folder").alias("_folder")).distinct()
            retained_df = broadcast_or_salted_join(
                with_folder_df, folders_df, file_count, ["_folder"], "left_anti"
            )
            return retained_df.drop("_folder")

        _load(table, delivery, table_name, stale_partitions, exclude_replaced_folders)

    run_concurrently(warehouse.spark, load_table, delivery.layouts)


def reload_year(
    warehouse: Warehouse, table_name: str, manifest: DataFrame, year: int
) -> None:
    """Overwrite one year of a table with the loadable latest snapshots of all datasets.

    The existing data is kept if no snapshot is loadable or if the load fails.
    """
    delivery = validate_latest_snapshots(
        warehouse, manifest, get_staging_layouts(warehouse), [table_name], [year]
    )
    table = staging_table(warehouse, table_name)
    is_other_year = F.col(YEAR_PARTITION) != f"{year:04d}"
    if delivery.volumes or not table.exists:
        _load(
            table,
            delivery,
            table_name,
            _year_partitions(table, [year]),
            lambda df: df.filter(is_other_year),
        )


def append_files(location: str, table_name: str, files_df: DataFrame) -> DataFrame:
    """Append the snapshots of `table_name` to the table at `location`, each one atomically.

    Years are not validated and nothing is replaced. The first well-formed file permanently sets
    the schema of a new table. Returns the files with their `fault` column.
    """
    table = Table(files_df.sparkSession, location, [APPEND_PARTITION])
    validated_df = validate_files(landing.filter_snapshots(files_df, [table_name]))
    layouts = (
        {table_name: source_columns(table)}
        if table.exists
        else infer_layouts(validated_df)
    )
    validated_df = landing.reject_unknown_columns(validated_df, layouts)
    if layouts:
        df = _read_files(landing.filter_valid_files(validated_df), layouts[table_name])
        table.replace(df.withColumn(APPEND_PARTITION, F.lit(table.version.number)))
    return validated_df


def _load(
    table: Table,
    delivery: Delivery,
    table_name: str,
    stale_partitions: Sequence[str],
    filter_retained: Callable[[DataFrame], DataFrame],
) -> None:
    """Publish a table's delivered records along with the rows retained from `stale_partitions`."""
    num_shards = _shard_count(table, delivery, table_name)
    workload = delivery.workload(table_name)
    if num_shards != table.get("shards"):
        stale_partitions = table.partitions()
    partition_keys = ["census_year", _shard(F.col("dataset"), num_shards)]
    df = _read_files(
        delivery.loadable(table_name),
        delivery.layouts[table_name],
        workload,
        partition_keys,
    )
    if stale_partitions:
        df = union_all([df, filter_retained(table.read(stale_partitions))])
    table.publish(
        table.write(_with_partition_columns(df, num_shards), widen=True),
        stale_partitions,
        shards=num_shards,
    )
    record_count = sum(delivery.by_year(table_name, "records"))
    logger.info(
        "Loaded %s: %d files, %d rows", table_name, workload.files, record_count
    )


def _read_files(
    files_df: DataFrame, columns: Sequence[str], *partitioning_args
) -> DataFrame:
    with_source_df = files_df.withColumn(SOURCE_FILE, F.col("file_path"))
    return read_columns(with_source_df, columns, [SOURCE_FILE], *partitioning_args)


def _with_partition_columns(df: DataFrame, num_shards: int) -> DataFrame:
    """Add the partition columns. Partitioning by the raw year would conflate null and ''."""
    year = F.when(is_valid_year(SOURCE_YEAR), F.col(SOURCE_YEAR)).otherwise("other")
    shard = _shard(F.substring_index(SOURCE_FILE, "/", 1), num_shards)
    return df.withColumns({YEAR_PARTITION: year, SHARD_PARTITION: shard})


def _shard(dataset: Column, num_shards: int) -> Column:
    return F.pmod(F.hash(dataset), F.lit(num_shards))


def _shard_count(table: Table, delivery: Delivery, table_name: str) -> int:
    """Return the shard count for the largest delivered year, or the current count if at least half that."""
    shard_bytes = int(table.spark.conf.get(SHARD_SETTING, str(DEFAULT_SHARD_BYTES)))
    target_shards = min(
        math.ceil(max(delivery.by_year(table_name, "size")) / shard_bytes), MAX_SHARDS
    )
    current_shards = table.get("shards", 0)
    return max(
        current_shards if 2 * current_shards >= target_shards else target_shards, 1
    )


def _year_partitions(table: Table, years: Sequence[int]) -> list[str]:
    return [
        partition for year in years for partition in table.partitions(f"{year:04d}")
    ]

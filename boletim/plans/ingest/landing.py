"""Catalog the files in the landing area and read their headers and records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import STAGING_LAYOUTS
from boletim.functions.text import snake_name
from boletim.operators.ordering import with_running_total
from boletim.plans import job
from boletim.session import materialize, new_scratch_path
from boletim.sources.csv_files import (
    bad_records,
    validate_files,
    read_columns,
    with_headers,
)
from boletim.sources.landing import (
    SNAPSHOT,
    VERSION_ORDER,
    filter_valid_files,
    get_latest_snapshots,
    get_rejections,
    filter_snapshots,
)
from boletim.sources.tables import unpack_manifest
from boletim.warehouse.mapping import load_bundled_config
from boletim.warehouse.reports import report_rejects
from boletim.warehouse.table import stored


@job
def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the landing area: versioned snapshots, misnamed files and unexpected files."""
    return number_versions(unpack_manifest(spark, data_dir)).select(
        "file_path",
        "size_bytes",
        "file_kind",
        "dataset",
        "table_name",
        "census_year",
        "epoch_seconds",
        "version_no",
        "is_newest",
    )


def number_versions(manifest: DataFrame) -> DataFrame:
    """Add `version_no` and `is_newest` per folder. Non-snapshot files get null and false."""
    flagged = manifest.withColumn("counts", F.when(F.col("file_kind") == SNAPSHOT, 1))
    return (
        with_running_total(flagged, ["folder"], VERSION_ORDER, "counts")
        .withColumn("version_no", F.col("running_total").cast("int"))
        .withColumn("is_newest", F.expr("(running_total = group_total) IS TRUE"))
        .drop("counts", "running_total", "group_total")
    )


@job
def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each snapshot's header into column names and flag those that would fail a load."""
    return header_fields(filter_snapshots(unpack_manifest(spark, data_dir)))


def header_fields(files: DataFrame) -> DataFrame:
    """Return one row per header field, flagging empty or duplicate column names as invalid."""
    name_count = F.expr(
        "size(column_names) - size(array_remove(column_names, column_name))"
    )
    return (
        with_headers(files.filter(F.col("size_bytes") > 0))
        .select(
            "file_path",
            "column_names",
            F.posexplode("raw_names").alias("index", "raw_name"),
        )
        .withColumn("column_name", F.get("column_names", "index"))
        .select(
            "file_path",
            (F.col("index") + 1).alias("ordinal"),
            "raw_name",
            "column_name",
            ((F.col("column_name") == "") | (name_count > 1)).alias("is_invalid"),
        )
    )


@job
def csv_latin1_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed school snapshots as string columns, regardless of column order."""
    validated = validate_files(
        filter_snapshots(unpack_manifest(spark, data_dir), ["escola"])
    )
    report_rejects(get_rejections(validated), new_scratch_path(spark, "rejected_files"))
    return materialize(
        read_columns(filter_valid_files(validated), STAGING_LAYOUTS["escola"])
    )


@job
def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed records that invalidate snapshots, so providers can fix them."""
    return stored(
        bad_records(filter_snapshots(unpack_manifest(spark, data_dir))), "bad_records"
    )


@job
def legacy_layout_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest school snapshots in legacy and current layouts into one table."""
    files = get_latest_snapshots(unpack_manifest(spark, data_dir), ["escola"])
    return stored(
        unify_layouts(files, load_bundled_config("school_aliases")), "unified_schools"
    )


def unify_layouts(files: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Read the well-formed files into a common schema.

    `aliases` maps each output column to its current source name, followed by its legacy names. A
    legacy name is used only if the file lacks the current one, which sets `is_legacy` for the file.
    """
    sources = {
        column: list(map(snake_name, names)) for column, names in aliases.items()
    }
    uses_legacy_name = (
        F.arrays_overlap("column_names", F.lit(names))
        & ~F.array_contains("column_names", names[0])
        for names in sources.values()
    )
    valid_files = filter_valid_files(validate_files(files)).withColumn(
        "is_legacy", reduce(or_, uses_legacy_name)
    )
    records = read_columns(valid_files, sources, ["file_path", "is_legacy"])
    return records.select("file_path", *sources, "is_legacy")

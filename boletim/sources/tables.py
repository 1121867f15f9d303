"""Readers for a data directory containing one `<table>.parquet` per job input.

Archives and landing files are stored there as tables of paths and binary content. They are unpacked
to shared scratch storage, so jobs read them exactly as they would a live directory tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim.session import new_scratch_path
from boletim.sources.files import resolve_uri, write_tree
from boletim.sources.landing import filed_year, read_manifest


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `raw_archives` out as ZIP files, and return one row per archive with its `uri`."""
    archives = read_table(spark, data_dir, "raw_archives")
    root = new_scratch_path(spark, "raw")
    write_tree(archives, root, "archive_path", "zip_bytes")
    return archives.drop("zip_bytes").withColumn(
        "uri", resolve_uri(root, "archive_path")
    )


def unpack_landing(
    spark: SparkSession,
    data_dir: str,
    name: str = "landing_files",
    year: int | None = None,
) -> str:
    """Unpack a table of files to a landing area, optionally for one `year`, and return its root."""
    root = new_scratch_path(spark, "landing")
    files = read_table(spark, data_dir, name)
    if year is not None:
        files = files.filter(filed_year("file_path") == f"{year:04d}")
    write_tree(files, root, "file_path", "file_bytes")
    return root


def unpack_manifest(
    spark: SparkSession,
    data_dir: str,
    name: str = "landing_files",
    year: int | None = None,
) -> DataFrame:
    """Create a landing area with `unpack_landing` and return its manifest."""
    return read_manifest(spark, unpack_landing(spark, data_dir, name, year))

"""The landing area: versioned CSV snapshots at `DATASET/NAME/YEAR/STEM_EPOCH.csv`.

Each file is a full snapshot of its folder's data. The latest snapshot is the one with the highest
epoch, regardless of arrival time or contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import SOURCE_YEAR, STAGING_LAYOUTS
from boletim.errors import MissingInputError
from boletim.functions.text import snake_case
from boletim.session import materialize
from boletim.sources.csv_files import validate_files
from boletim.sources.files import list_files_recursive

SNAPSHOT = "snapshot"
BAD_NAME = "bad_name"
IGNORED = "ignored"

WRONG_YEAR = "wrong_year"
UNKNOWN_COLUMN = "unknown_column"

VERSION_ORDER = ("epoch_seconds", "file_path")

_CSV_IN_YEAR_FOLDER = r"\A[^/]+/[^/]+/([0-9]{4})/[^/]*\.csv\z"
_SNAPSHOT_PATH = r"\A(([^/]+)/[^/]+/([0-9]{4}))/([^/]*)_([0-9]{1,18})\.csv\z"


def snapshot_path(
    dataset_col: str, table_col: str, year_col: str, epoch: Column
) -> Column:
    """Build a snapshot's landing path from its dataset, table and year columns and its epoch."""
    return F.format_string(
        "%s/%s/%d/%s_%d.csv", dataset_col, table_col, year_col, table_col, epoch
    )


def folder_of(path: Column | str) -> Column:
    """Extract the `DATASET/NAME/YEAR` prefix from a snapshot path."""
    return F.substring_index(path, "/", 3)


def filed_year(path: Column | str) -> Column:
    """Extract the year string from a snapshot or misnamed CSV path; empty for other files."""
    return F.regexp_extract(path, _CSV_IN_YEAR_FOLDER, 1)


def parse_paths(files: DataFrame) -> DataFrame:
    """Add `file_kind` and, for snapshots, the metadata columns parsed from `file_path`."""
    path = F.col("file_path")
    is_snapshot = path.rlike(_SNAPSHOT_PATH)

    def extract_group(group: int) -> Column:
        return F.when(is_snapshot, F.regexp_extract(path, _SNAPSHOT_PATH, group))

    return files.withColumns(
        {
            "file_kind": F.when(is_snapshot, SNAPSHOT)
            .when(path.rlike(_CSV_IN_YEAR_FOLDER), BAD_NAME)
            .otherwise(IGNORED),
            "folder": extract_group(1),
            "dataset": extract_group(2),
            "census_year": extract_group(3).cast("int"),
            "table_name": snake_case(extract_group(4)),
            "epoch_seconds": extract_group(5).cast("bigint"),
        }
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file in a landing area, with metadata parsed from its path.

    The listing is materialized so that late-arriving files do not appear partway through a job.
    """
    return materialize(parse_paths(list_files_recursive(spark, root)))


def resolve_years(
    manifest: DataFrame, requested: Sequence[int] | None = None
) -> list[int]:
    """Return the `requested` years, defaulting to all years that have snapshots.

    Raises `MissingInputError` if a requested year has no snapshot or there are no snapshots at all.
    """
    available = {
        year
        for (year,) in filter_snapshots(manifest)
        .select("census_year")
        .distinct()
        .collect()
    }
    years = available if requested is None else set(requested)
    if not available or years - available:
        missing = sorted(years - available) or "any year"
        raise MissingInputError(f"The landing area has no snapshot for {missing}.")
    return sorted(years)


def filter_snapshots(
    manifest: DataFrame,
    tables: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return all snapshot versions in a manifest, optionally filtered by table and year."""
    snapshots = manifest.filter(F.col("file_kind") == SNAPSHOT)
    if tables is not None:
        snapshots = snapshots.filter(F.col("table_name").isin(*tables))
    if years is not None:
        snapshots = snapshots.filter(F.col("census_year").isin(*years))
    return snapshots


def get_latest_snapshots(
    manifest: DataFrame,
    tables: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest snapshot in each folder, optionally filtered by table and year."""
    latest = F.max_by(F.struct("*"), F.struct(*VERSION_ORDER)).alias("newest")
    latest_by_folder = (
        filter_snapshots(manifest, years=years).groupBy("folder").agg(latest)
    )
    return filter_snapshots(latest_by_folder.select("newest.*"), tables)


def validate_snapshots(
    files: DataFrame, layouts: Mapping[str, Sequence[str]] = STAGING_LAYOUTS
) -> DataFrame:
    """Set `fault` to each snapshot's first validation error, or null if it can be loaded.

    A snapshot must be well-formed and contain only records for the year in its path. If its table
    is in `layouts`, it must also have no columns outside that table's schema.
    """
    validated = validate_files(files, constant=(SOURCE_YEAR, filed_year("file_path")))
    fault = F.coalesce("fault", F.when(~F.col("has_constant"), WRONG_YEAR))
    return reject_unknown_columns(validated.withColumn("fault", fault), layouts)


def reject_unknown_columns(
    files: DataFrame, layouts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set `fault` on otherwise valid files that have a column outside their table's schema."""
    if not layouts:
        return files
    headers = F.map_from_arrays(
        F.lit(list(layouts)), F.lit(list(map(";".join, layouts.values())))
    )
    known_columns = F.split(F.try_element_at(headers, F.col("table_name")), ";")
    has_unknown = F.array_size(F.array_except("column_names", known_columns)) > 0
    return files.withColumn(
        "fault", F.coalesce("fault", F.when(has_unknown, UNKNOWN_COLUMN))
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return files.filter(F.col("fault").isNull())


def get_rejections(files: DataFrame) -> DataFrame:
    """Return `file_path` and `reason` for the files that failed validation."""
    return files.filter(F.isnotnull("fault")).select(
        "file_path", F.col("fault").alias("reason")
    )

"""Detect schema drift between years and data changes between versions of a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import FACT_MEASURES, SOURCE_SCHOOL
from boletim.functions.numbers import cast_decimals_to_double
from boletim.operators.ordering import with_preceding
from boletim.plans import job
from boletim.schools import total
from boletim.session import materialize
from boletim.sources import landing
from boletim.sources.csv_files import (
    validate_files,
    read_columns,
    read_concatenated_columns,
    with_headers,
)
from boletim.sources.tables import unpack_manifest


@job
def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added to or dropped from each delivered table since its previous year."""
    return schema_drift(unpack_manifest(spark, data_dir))


def schema_drift(manifest: DataFrame) -> DataFrame:
    """Compare each latest snapshot with that of the nearest earlier year that has a valid header.

    Reads only headers and returns one row per `added` or `dropped` column.
    """
    year_window = Window.partitionBy(F.substring_index("folder", "/", 2)).orderBy(
        "census_year"
    )
    current = F.col("column_names")
    previous = F.col("previous.column_names")
    changed_columns = F.concat(
        F.array_except(current, previous), F.array_except(previous, current)
    )
    return (
        landing.filter_valid_files(with_headers(landing.get_latest_snapshots(manifest)))
        .withColumn(
            "previous", F.lag(F.struct("file_path", "column_names")).over(year_window)
        )
        .withColumn("column_name", F.explode(changed_columns))
        .select(
            "file_path",
            "column_name",
            F.col("previous.file_path").alias("previous_path"),
            F.when(F.array_contains(current, F.col("column_name")), "added")
            .otherwise("dropped")
            .alias("drift"),
        )
    )


@job
def landing_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schools added, removed or changed between each folder's last two versions."""
    return snapshot_differences(unpack_manifest(spark, data_dir))


def snapshot_differences(manifest: DataFrame) -> DataFrame:
    """Compare the last two well-formed snapshots of each folder by school.

    A school has changed if its records differ as a multiset on the columns common to both files.
    Records are counted by hash, which avoids collecting a large school's records in one task.
    """
    files = materialize(_last_two_versions(manifest))
    record_counts = (
        read_concatenated_columns(
            files, SOURCE_SCHOOL, "shared", ["folder", "is_later"]
        )
        .groupBy("folder", SOURCE_SCHOOL, F.unhex(F.sha2("joined", 256)))
        .agg(
            F.count_if(~F.col("is_later")).alias("old"),
            F.count_if("is_later").alias("new"),
        )
    )
    change_type = (
        F.when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(F.bool_or(F.col("old") != F.col("new")), "changed")
    )
    return (
        record_counts.groupBy("folder", SOURCE_SCHOOL)
        .agg(
            change_type.alias("difference"),
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
        )
        .filter(F.col("difference").isNotNull())
    )


def _last_two_versions(manifest: DataFrame) -> DataFrame:
    """Return each folder's last two valid files with `is_later` and their sorted common columns."""
    snapshots = landing.filter_snapshots(manifest)
    folders = snapshots.groupBy("folder").agg(F.count("*"), F.max("file_path"))
    single_version = folders.toDF("folder", "versions", "file_path").filter(
        "versions = 1"
    )
    latest_first = Window.partitionBy("folder").orderBy(
        *map(F.desc, landing.VERSION_ORDER)
    )
    other_columns = F.coalesce(
        F.lag("column_names").over(latest_first),
        F.lead("column_names").over(latest_first),
    )
    return (
        landing.filter_valid_files(
            validate_files(snapshots.join(single_version, "file_path", "left_anti"))
        )
        .withColumn("recency", F.row_number().over(latest_first))
        .filter(F.col("recency") <= 2)
        .withColumn("is_later", F.col("recency") == 1)
        .withColumn(
            "shared", F.array_sort(F.array_intersect("column_names", other_columns))
        )
        .filter(F.col("shared").isNotNull())
    )


@job
def landing_as_of_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revisions of each delivery's enrolment total, with their validity intervals."""
    return enrolment_revisions(unpack_manifest(spark, data_dir))


def enrolment_revisions(manifest: DataFrame) -> DataFrame:
    """Return one row per loadable enrolment snapshot, valid from its timestamp until the next."""
    measure = FACT_MEASURES["matricula"]
    files = landing.filter_valid_files(
        landing.validate_snapshots(landing.filter_snapshots(manifest, ["matricula"]))
    )
    totals = (
        read_columns(files, [measure])
        .groupBy("file_path")
        .agg(F.count("*").alias("row_count"), total(measure).alias("enrolment"))
    )
    snapshot_totals = files.join(totals, "file_path", "left").select(
        "folder",
        *landing.VERSION_ORDER,
        F.zeroifnull("row_count").alias("row_count"),
        F.struct("file_path", F.zeroifnull("enrolment").alias("enrolment")).alias(
            "figure"
        ),
    )
    history = with_preceding(
        snapshot_totals, ["folder"], landing.VERSION_ORDER, "figure"
    )
    end_times = history.selectExpr("preceding.file_path", "epoch_seconds AS valid_to")
    return cast_decimals_to_double(
        history.join(end_times, "file_path", "left").selectExpr(
            "file_path",
            "epoch_seconds AS valid_from",
            "valid_to",
            "row_count",
            "figure.enrolment",
            "figure.enrolment - preceding.enrolment AS revision",
        )
    )

"""Batch processing of the school and enrolment change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import (
    DEPENDENCY,
    SCHOOL,
    SCHOOL_YEAR,
    SOURCE_SCHOOL,
    SOURCE_YEAR,
    STATE,
    YEAR,
)
from boletim.errors import WriteConflictError
from boletim.feeds import CHANGE_ORDER, ENROLMENT_FEED, SCHOOL_FEED, UPDATE, ChangeFeed
from boletim.functions.dates import utc_month
from boletim.operators.joins import union_all
from boletim.operators.ordering import with_preceding
from boletim.plans import job
from boletim.schools import select_school_year_rows, aggregate_school_years
from boletim.session import materialize, new_scratch_path
from boletim.sources import storage
from boletim.sources.tables import read_table, read_tables
from boletim.warehouse.buckets import BucketedTable
from boletim.warehouse.incremental import ROLE, RunningTotals
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.merge import CorrectedTable
from boletim.warehouse.views import SCHOOLS


@job
def school_changes_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate school changes to the latest record per school and year, including deletes."""
    changes = SCHOOL_FEED.accepted(read_table(spark, data_dir, SCHOOL_FEED.name))
    return SCHOOL_FEED.latest(
        changes, F.count_distinct("change_id").alias("version_count")
    ).select(
        *SCHOOL_FEED.record,
        "change_id",
        "change_kind",
        "last_modified",
        "version_count",
    )


@job
def school_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the school dimension, avoiding a full reload."""
    merged = _merge_feed(spark, data_dir, "escola", SCHOOL_FEED)
    return merged.withColumnsRenamed(dict(star_mappings()["escola"].columns))


@job
def enrolment_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the enrolment facts by site and grade, quarantining invalid ones."""
    return _merge_feed(spark, data_dir, "matricula", ENROLMENT_FEED)


def _merge_feed(
    spark: SparkSession, data_dir: str, name: str, feed: ChangeFeed
) -> DataFrame:
    table = CorrectedTable(
        new_scratch_path(spark, name), feed, read_table(spark, data_dir, name)
    )
    table.merge(read_table(spark, data_dir, feed.name))
    return table.read()


@job
def corrections_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each enrolment correction with its school's state and dependency as of the edit."""
    tables = read_tables(
        spark, data_dir, ENROLMENT_FEED.name, SCHOOL_FEED.name, "escola"
    )
    return schools_as_of(**tables)


def schools_as_of(
    matricula_changes: DataFrame, escola_changes: DataFrame, escola: DataFrame
) -> DataFrame:
    """As-of join corrections to their school-year; `basis` records the source of the values.

    Staged schools, school changes and corrections are unioned and ordered by time, and each
    correction takes the latest preceding school version. This avoids join fan-out on hot keys.
    """
    attributes = ["sg_uf", "tp_dependencia"]
    is_update = F.col("change_kind") == UPDATE
    corrections = matricula_changes.select(
        F.col(SOURCE_YEAR).alias(YEAR),
        F.col(SOURCE_SCHOOL).alias(SCHOOL),
        *CHANGE_ORDER,
        F.lit(True).alias("is_correction"),
    ).distinct()
    staged_schools = (
        aggregate_school_years(escola, **{name: name for name in attributes})
        .join(corrections.select(SCHOOL_YEAR).distinct(), SCHOOL_YEAR, "left_semi")
        .withColumn("basis", F.lit("staging"))
    )
    school_changes = select_school_year_rows(escola_changes).select(
        *SCHOOL_YEAR,
        *CHANGE_ORDER,
        F.when(is_update, "change").otherwise("deleted").alias("basis"),
        *(F.when(is_update, F.col(name)).alias(name) for name in attributes),
    )
    school_versions = union_all([staged_schools, school_changes]).select(
        *SCHOOL_YEAR,
        *CHANGE_ORDER,
        F.struct("change_id", "basis", *attributes).alias("state"),
    )
    # Nulls sort first: staged rows precede all changes, and a school change precedes a correction
    # with the same timestamp.
    order_cols = ["last_modified", "is_correction", "change_id"]
    return (
        with_preceding(
            union_all([school_versions, corrections]), SCHOOL_YEAR, order_cols, "state"
        )
        .filter("is_correction")
        .select(
            "change_id",
            F.col("preceding.change_id").alias("school_change_id"),
            F.coalesce("preceding.basis", F.lit("unknown")).alias("basis"),
            *(f"preceding.{name}" for name in attributes),
        )
    )


@job
def incremental_metric_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored school counts and return every monthly snapshot."""
    escola = read_table(spark, data_dir, "escola")
    counts = MonthlySchoolCounts(new_scratch_path(spark, "school_counts"), escola)
    counts.refresh(read_table(spark, data_dir, SCHOOL_FEED.name))
    return counts.versions()


class MonthlySchoolCounts:
    """School counts by year, state and dependency, versioned by the month corrections arrived."""

    _GROUPS = [YEAR, STATE, DEPENDENCY.name]
    _RECEIPT = ["month", "change_id"]

    def __init__(self, location: str, escola: DataFrame) -> None:
        self._spark = escola.sparkSession
        self._totals = RunningTotals(
            location, SCHOOL_FEED, escola, self._GROUPS, self._count
        )
        self._seen = BucketedTable(
            self._spark, storage.join(location, "seen"), self._RECEIPT
        )

    def refresh(self, changes: DataFrame) -> None:
        """Apply unprocessed changes in monthly batches.

        The latest stored month can still receive changes. A late-arriving change for an earlier
        month raises `WriteConflictError`, because it would invalidate stored snapshots.
        """
        dated = changes.withColumn("month", utc_month("received_at")).dropna(
            subset="month"
        )
        processed_keys = self._seen.reach(dated.select(self._RECEIPT)).stored
        new_changes = materialize(
            dated.join(processed_keys, self._RECEIPT, "left_anti")
        )
        months = sorted(
            month for (month,) in new_changes.select("month").distinct().collect()
        )
        if months and months[0] < max(self._totals.kept_versions, default=""):
            raise WriteConflictError(
                f"The feed has new changes for the closed month {months[0]}; "
                "rebuild the counts from the whole feed at a new location."
            )
        for month in months:
            batch = new_changes.filter(F.col("month") == month)
            self._totals.apply(batch, keep_as=month)
            affected = self._seen.reach(batch.select(self._RECEIPT))
            self._seen.rewrite(affected, affected.stored.unionByName(affected.keys))

    def versions(self) -> DataFrame:
        """Return a snapshot of the counts as of the end of each `refresh_month`."""
        key_ddl = ", ".join(
            f"{name} string" for name in ["refresh_month", *self._GROUPS]
        )
        empty_df = self._spark.createDataFrame(
            [], f"{key_ddl}, {SCHOOLS} bigint"
        ).limit(0)
        snapshots = (
            self._totals.read(month)
            .filter("records > 0")
            .withColumn("refresh_month", F.lit(month))
            for month in self._totals.kept_versions
        )
        return union_all([empty_df, *snapshots]).select(empty_df.columns)

    @staticmethod
    def _count(df: DataFrame) -> DataFrame:
        return df.groupBy(
            F.col(SOURCE_YEAR).alias(YEAR),
            F.col("sg_uf").alias(STATE),
            DEPENDENCY.label("tp_dependencia"),
            ROLE,
        ).agg(
            F.count("*").alias("records"),
            F.count_distinct(SOURCE_SCHOOL).alias(SCHOOLS),
        )

"""Streaming jobs for correction feeds. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.census import (
    FACT_MEASURES,
    FLAGS,
    SCHOOL,
    SCHOOL_YEAR,
    SOURCE_SCHOOL,
    SOURCE_YEAR,
    STATE,
    YEAR,
)
from boletim.feeds import CHANGE_ORDER, DELETE, ENROLMENT_FEED, SCHOOL_FEED, UPDATE
from boletim.functions.dates import utc_date
from boletim.functions.numbers import cast_decimals_to_double, percentage
from boletim.operators.joins import union_all
from boletim.operators.ordering import with_preceding
from boletim.schools import select_school_year_rows, aggregate_school_years, total
from boletim.session import SHUFFLE_SETTING, is_local, materialize, get_parallelism
from boletim.streaming.base import StreamJob
from boletim.warehouse.buckets import BucketedTable
from boletim.warehouse.incremental import INITIAL, ROLE, BatchLog, RunningTotals
from boletim.warehouse.table import Table
from boletim.warehouse.views import COVERAGE_COLUMNS, SCHOOLS

UTILITIES = ("in_internet", "in_agua_potavel", "in_energia_rede_publica")
LATE_AFTER_MICROS = 24 * 3600 * 10**6


class LiveCoverage(StreamJob):
    """Incrementally updates facility coverage by year and state from school corrections."""

    def __init__(self, location: str, escola: DataFrame) -> None:
        super().__init__(escola.sparkSession, location, SCHOOL_FEED.schema)
        self._counts = RunningTotals(
            location, SCHOOL_FEED, escola, [YEAR, STATE], self._count
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        pct_cols = (
            percentage(f, "records").alias(name)
            for f, name in zip(FLAGS, COVERAGE_COLUMNS)
        )
        counts_df = self._counts.read().filter("records > 0")
        return cast_decimals_to_double(
            counts_df.select(YEAR, STATE, SCHOOLS, *pct_cols)
        )

    @staticmethod
    def _count(df: DataFrame) -> DataFrame:
        return df.groupBy(
            F.col(SOURCE_YEAR).alias(YEAR), F.col("sg_uf").alias(STATE), ROLE
        ).agg(
            F.count("*").alias("records"),
            F.count_distinct(SOURCE_SCHOOL).alias(SCHOOLS),
            *(F.count_if(F.col(flag) == "1").alias(flag) for flag in FLAGS),
        )


class LiveEnrolment(StreamJob):
    """Incrementally updates enrolment totals by year and state from enrolment corrections."""

    def __init__(self, location: str, matricula: DataFrame, escola: DataFrame) -> None:
        super().__init__(escola.sparkSession, location, ENROLMENT_FEED.schema)
        self._states = BucketedTable(
            self.spark, self.folder("school_states"), SCHOOL_YEAR, [YEAR]
        )
        if not self._states.table.exists:
            self._states.fill(aggregate_school_years(escola, sigla_uf="sg_uf"))
        # Add a row per school (null site, grade and quantity) so states without facts get a total.
        staged_df = union_all([matricula, escola.select(SOURCE_YEAR, SOURCE_SCHOOL)])
        self._totals = RunningTotals(
            location, ENROLMENT_FEED, staged_df, [YEAR, STATE], self._sum
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self._totals.read())

    def _sum(self, df: DataFrame) -> DataFrame:
        original_amount = F.when(F.col(ROLE) == INITIAL, F.col("amount"))
        school_totals_df = materialize(
            select_school_year_rows(df)
            .groupBy(*SCHOOL_YEAR, ROLE)
            .agg(total(FACT_MEASURES["matricula"]).alias("amount"))
        )
        return (
            school_totals_df.join(
                self._states.reach(school_totals_df).stored, SCHOOL_YEAR
            )
            .groupBy(YEAR, STATE, ROLE)
            .agg(
                F.zeroifnull(F.sum(original_amount)).alias("original_enrolment"),
                F.zeroifnull(F.sum("amount")).alias("enrolment"),
            )
        )


class DailyCorrections(StreamJob):
    """Counts enrolment corrections by edit date and census year.

    The state store deduplicates changes by ID and schools by day, so each is counted once.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, ENROLMENT_FEED.schema)
        self._days = Table(spark, self.folder("days"))

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with one state partition per core, or a cluster's shuffle count if higher.

        The partition count is fixed on first start, and every micro-batch commits each partition.
        """
        original_setting = self.spark.conf.get(SHUFFLE_SETTING)
        num_partitions = max(
            get_parallelism(self.spark),
            1 if is_local(self.spark) else int(original_setting),
        )
        self.spark.conf.set(SHUFFLE_SETTING, num_partitions)
        try:
            return super().start(trigger_interval)
        finally:
            self.spark.conf.set(SHUFFLE_SETTING, original_setting)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                    []
                ).to_batches()

        group_cols = ["edit_date", SOURCE_YEAR]
        dated_df = stream_df.withColumn("edit_date", utc_date("last_modified"))
        delay = F.unix_micros("received_at") - F.unix_micros("last_modified")
        changes_df = dated_df.select(
            *group_cols, "change_id", "change_kind", delay.alias("delay")
        )
        # Streaming deduplication has no map-side step, so pre-deduplicate hot schools in each task.
        school_edits_df = dated_df.select(*group_cols, SOURCE_SCHOOL)
        schools_df = school_edits_df.mapInArrow(
            deduplicate_batches, school_edits_df.schema
        ).distinct()
        return (
            union_all([changes_df.dropDuplicates(["change_id"]), schools_df])
            .groupBy(*group_cols)
            .agg(
                F.count("change_id").alias("changes"),
                F.count_if(F.col("change_kind") == DELETE).alias("deletions"),
                F.count(SOURCE_SCHOOL).alias("schools"),
                F.count_if(F.col("delay") > LATE_AFTER_MICROS).alias("late_changes"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.replace_all(batch_df)

    def result(self) -> DataFrame:
        return self._days.read()


class UtilityLossAlerts(StreamJob):
    """Maintains a table of alerts for corrections in which a school loses a utility.

    A late-arriving change can add or retract alerts for the next change, so each batch recomputes
    the alerts of the affected school-years from their full history.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, SCHOOL_FEED.schema)
        self._changes = BatchLog(spark, self.folder("changes"), SCHOOL_YEAR, [YEAR])
        self._alerts = BucketedTable(spark, self.folder("alerts"), SCHOOL_YEAR, [YEAR])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flag_cols = (
            F.when(F.col("change_kind") == UPDATE, F.col(f)).alias(f) for f in UTILITIES
        )
        return select_school_year_rows(stream_df).select(
            *SCHOOL_YEAR, *CHANGE_ORDER, *flag_cols
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._changes.last_batch:
            return
        history_scope = self._changes.reach(batch_df)
        alerts_scope = self._alerts.reach(batch_df)
        alerts_df = find_utility_losses(
            batch_df.unionByName(history_scope.matching()).distinct()
        )
        if self._alerts.table.exists:
            alerts_df = alerts_df.unionByName(alerts_scope.others())
        self._alerts.rewrite(alerts_scope, alerts_df)
        self._changes.add(history_scope, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


def find_utility_losses(changes_df: DataFrame) -> DataFrame:
    """Return one row per utility flag that goes from 1 to 0 between consecutive changes."""
    lagged_df = with_preceding(
        changes_df.withColumn("answers", F.struct("change_id", *UTILITIES)),
        SCHOOL_YEAR,
        CHANGE_ORDER,
        "answers",
    )
    lost_flags = (
        F.when((F.col(f) == "0") & (F.col(f"preceding.{f}") == "1"), f)
        for f in UTILITIES
    )
    return lagged_df.select(
        "change_id",
        F.explode(F.array_compact(F.array(*lost_flags))).alias("flag_name"),
        YEAR,
        SCHOOL,
        "last_modified",
        F.col("preceding.change_id").alias("previous_change_id"),
    )

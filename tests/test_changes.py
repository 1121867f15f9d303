"""Tests that merge and streaming results are independent of arrival order and interruptions."""

import os

import pytest
from pyspark.sql import functions as F

from boletim.errors import WriteConflictError
from boletim.feeds import ENROLMENT_FEED, SCHOOL_FEED
from boletim.plans import all_jobs, get_job_sql
from boletim.plans.history.corrections import MonthlySchoolCounts
from boletim.sources.tables import read_table
from boletim.streaming.corrections import (
    LiveEnrolment,
    UtilityLossAlerts,
)
from boletim.warehouse.buckets import BUCKET_SETTING, BucketedTable
from boletim.warehouse.merge import CorrectedTable
from boletim.warehouse.table import Table
from tests.support.rows import assert_same_rows, run_sql, to_tuples


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def expected(awkward_dir):
    return lambda job_name: run_sql(get_job_sql(all_jobs()[job_name]), awkward_dir)


@pytest.fixture
def small_buckets(settings):
    with settings({BUCKET_SETTING: "30"}):
        yield


def make_overlapping_batches(changes_df):
    """Return two out-of-order batches: later changes, then earlier ones plus some duplicates."""
    is_later = F.expr("last_modified > timestamp'2026-04-01 00:00:00Z'")
    return changes_df.filter(is_later), changes_df.filter(
        ~is_later | (F.col("change_id") % 3 == 0)
    )


def test_merge_handles_out_of_order_batches(spark, tmp_path, table, expected):
    for batch_df in make_overlapping_batches(table(ENROLMENT_FEED.name)):
        target = CorrectedTable(str(tmp_path), ENROLMENT_FEED, table("matricula"))
        target.merge(batch_df)
    assert_same_rows(target.read(), expected("enrolment_changes_merge"))
    reasons_df = Table(spark, target.quarantine).read().select("reason").distinct()
    assert_same_rows(reasons_df, [["null_key"], ["invalid_year"], ["not_a_number"]])


def test_merge_rewrites_only_affected_year_partitions(tmp_path, table):
    target = CorrectedTable(str(tmp_path), SCHOOL_FEED, table("escola"))
    changes_df = table(SCHOOL_FEED.name)
    target.merge(changes_df.limit(0))
    loads_before = target.table.version.loads
    target.merge(changes_df.filter("nu_ano_censo = '2024'"))
    rewritten = dict(target.table.version.loads.items() - loads_before.items())
    assert list(rewritten) == target.table.partitions("2024")


def test_single_change_scans_and_rewrites_one_bucket(
    small_buckets, tmp_path, monkeypatch, table
):
    changes_df = ENROLMENT_FEED.accepted(table(ENROLMENT_FEED.name))
    single_change_df = (
        changes_df.sort("change_id").limit(1).withColumn("tp_serie", F.lit("another"))
    )
    target = CorrectedTable(f"{tmp_path}/merged", ENROLMENT_FEED, table("matricula"))
    stream = LiveEnrolment(f"{tmp_path}/live", table("matricula"), table("escola"))
    target.merge(changes_df)
    stream.process(changes_df, 0)
    loads_before = target.table.version.loads
    original_scan = Table._scan
    loads_per_scan = []

    def scan_spy(self, loads, schema):
        loads_per_scan.append(len(loads))
        return original_scan(self, loads, schema)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    target.merge(single_change_df)
    stream.process(single_change_df, 1)
    assert (
        len(loads_before) > 50
        and len(target.table.version.loads.items() - loads_before.items()) == 1
    )
    assert max(loads_per_scan) == 1


def test_bucket_count_grows_with_table_size(spark, settings, tmp_path):
    with settings({BUCKET_SETTING: "10"}):
        target = BucketedTable(spark, str(tmp_path), ["id"])
    bucket_counts = []
    for batch_df in (spark.range(10), spark.range(10, 15), spark.range(15, 60)):
        affected_buckets = target.reach(batch_df)
        target.rewrite(affected_buckets, affected_buckets.stored.union(batch_df))
        bucket_counts.append(target.table.get("buckets"))
    assert bucket_counts == [1, 1, 6]
    assert_same_rows(target.reach(spark.range(55, 65)).matching(), spark.range(55, 60))


def test_refresh_completes_partially_processed_month(tmp_path, table, expected):
    changes_df = table(SCHOOL_FEED.name)
    for feed_df in (
        changes_df.filter("received_at < timestamp'2026-04-02 00:00:00Z'"),
        changes_df,
    ):
        counts = MonthlySchoolCounts(str(tmp_path), table("escola"))
        counts.refresh(feed_df)
    assert_same_rows(counts.versions(), expected("incremental_metric_refresh"))


def test_refresh_rejects_new_change_for_closed_month(tmp_path, table):
    changes_df = table(SCHOOL_FEED.name)
    counts = MonthlySchoolCounts(str(tmp_path), table("escola"))
    counts.refresh(changes_df.filter("received_at >= timestamp'2026-05-01 00:00:00Z'"))
    with pytest.raises(WriteConflictError, match="2026-03"):
        counts.refresh(changes_df)


def test_late_arriving_change_retracts_alert(spark, tmp_path):
    stream = UtilityLossAlerts(spark, str(tmp_path))

    def process_and_get_alerts(*changes):
        changes_df = spark.createDataFrame(
            changes, "change_id long, change_kind string, in_internet string"
        )
        stream.deliver(
            changes_df.selectExpr(
                "*",
                "timestamp_seconds(change_id) AS last_modified",
                "'2025' AS nu_ano_censo",
                "'1' AS co_entidade",
            )
        )
        stream.catch_up()
        return to_tuples(
            stream.result().select("previous_change_id", "change_id", "flag_name")
        )

    assert process_and_get_alerts((1, "U", "1"), (3, "U", "0")) == [
        (1, 3, "in_internet")
    ]
    assert process_and_get_alerts((2, "D", "1")) == []

"""Tests for table storage and the warehouse catalog."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boletim.errors import (
    ConstraintError,
    MissingInputError,
    SettingError,
    WriteConflictError,
)
from boletim.operators.constraints import Constraint
from boletim.warehouse.catalog import LAYERS, STAGING, Warehouse
from boletim.warehouse.table import Table
from tests.support.files import read_files, write_files
from tests.support.rows import assert_same_rows, make_string_df

FIRST_LOAD = [("0999", "a"), ("2025", "b")]


def make_yearly_df(spark, rows):
    return make_string_df(spark, "year value", rows)


@pytest.fixture
def table(spark, tmp_path):
    new_table = Table(spark, str(tmp_path), ["year"], [Constraint(("year", "value"))])
    new_table.replace(make_yearly_df(spark, FIRST_LOAD), note="first")
    return new_table


def test_load_overwrites_only_partitions_present_in_input(spark, table):
    original_df = table.read()
    table.replace(
        make_yearly_df(spark, [("2025", "c"), ("2026", "d")]).select("value", "year")
    )
    reopened = Table(spark, table.location)
    assert_same_rows(reopened.read(), [("0999", "a"), ("2025", "c"), ("2026", "d")])
    assert reopened.get("note") == "first"
    assert_same_rows(original_df, FIRST_LOAD)


def test_clearing_partitions_preserves_schema_and_marks_folders_obsolete(table):
    table.clear(table.partitions("2025"))
    assert [folder.rpartition("/")[2] for folder in table.retired_folders()] == [
        "year=2025"
    ]
    table.clear(table.partitions())
    assert table.read().columns == ["year", "value"] and table.read().isEmpty()
    assert len(table.retired_folders()) == 1


def test_overwriting_one_partition_of_a_load_marks_only_its_folder_obsolete(
    spark, table
):
    old_folder = table.folder(table.version.loads["year=2025"], "year=2025")
    assert table.retired_folders() == []
    table.replace(make_yearly_df(spark, [("2025", "c")]))
    assert table.retired_folders() == [old_folder]


def test_failed_and_rejected_loads_leave_table_unchanged(spark, table):
    failing_df = make_yearly_df(spark, [("2025", "x")]).withColumn(
        "value", F.expr("string(raise_error(value))")
    )
    cases = [
        (PySparkException, failing_df),
        (ConstraintError, make_yearly_df(spark, [("2025", "x"), ("2025", "x")])),
        (
            SettingError,
            make_yearly_df(spark, FIRST_LOAD).withColumn("extra", F.lit("")),
        ),
        (SettingError, make_yearly_df(spark, FIRST_LOAD).withColumn("value", F.lit(1))),
    ]
    for expected_error, df in cases:
        with pytest.raises(expected_error):
            table.replace(df)
    assert_same_rows(table.read(), FIRST_LOAD)


def test_publish_after_concurrent_commit_raises_write_conflict(spark, table):
    pending_write = table.write(make_yearly_df(spark, [("2025", "slow")]))
    Table(spark, table.location).replace(make_yearly_df(spark, [("2025", "fast")]))
    with pytest.raises(WriteConflictError):
        table.publish(pending_write)
    assert_same_rows(table.read(), [("0999", "a"), ("2025", "fast")])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        Table(spark, str(tmp_path)).read()


def test_sql_queries_reflect_latest_load(spark, warehouse):
    table = warehouse.table(STAGING, "gestão", ["year"])
    table.replace(make_yearly_df(spark, FIRST_LOAD))
    assert spark.table(table.name).count() == 2
    table.replace(
        make_yearly_df(spark, [("2025", "c"), ("2026", "d")]), table.partitions("0999")
    )
    assert_same_rows(
        spark.sql(f"SELECT year, value FROM {table.name}"),
        [("2025", "c"), ("2026", "d")],
    )


def test_opening_warehouse_repairs_missing_or_stale_catalog_entries(spark, warehouse):
    dropped_table, stale_table = (
        warehouse.table(STAGING, name, ["year"]) for name in ("lost", "outdated")
    )
    for table in (dropped_table, stale_table):
        table.replace(make_yearly_df(spark, FIRST_LOAD))
    spark.sql(f"DROP TABLE {dropped_table.name}")
    Table(spark, stale_table.location).replace_all(
        make_yearly_df(spark, [("2025", "c")])
    )
    Warehouse(spark, warehouse.root, warehouse.prefix)
    assert_same_rows(
        spark.table(dropped_table.name).select("year", "value"), FIRST_LOAD
    )
    assert_same_rows(
        spark.table(stale_table.name).select("year", "value"), [("2025", "c")]
    )


def test_rejects_namespace_owned_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(WriteConflictError):
        Warehouse(spark, str(tmp_path), warehouse.prefix)


def test_reset_deletes_only_data_written_by_current_run(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_files(tmp_path, {"landing/keep.csv": b"x"}), "own_"
    )
    warehouse.reset()
    warehouse.table(STAGING, "a").replace(make_yearly_df(spark, FIRST_LOAD))
    spark.sql("CREATE VIEW own_analytics.v AS SELECT * FROM own_staging.a")
    warehouse.reset()
    assert not any(
        spark.catalog.listTables(warehouse.namespace(layer)) for layer in LAYERS
    )
    assert read_files(tmp_path) == {"landing/keep.csv": b"x"}


def test_reset_soft_deletes_data_from_earlier_runs(spark, warehouse):
    warehouse.table(STAGING, "a").replace(make_yearly_df(spark, FIRST_LOAD))
    Warehouse(spark, warehouse.root, warehouse.prefix).reset()
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    assert reopened.tables(STAGING) == {}
    (obsolete_folder,) = reopened.retired_folders()
    assert any(Path(obsolete_folder.removeprefix("file:")).rglob("*.parquet"))

"""Tests for repeated loads from landing into staging. Invalid files are synthetic."""

import pytest

from boletim.errors import MissingInputError, SettingError
from boletim.plans.quality.keys import store_tables_with_valid_keys
from boletim.runs import CensusRun
from boletim.sources.landing import read_manifest
from boletim.warehouse import staging
from boletim.warehouse.catalog import STAGING
from boletim.warehouse.table import Table
from tests.support.files import csv_bytes, write_files
from tests.support.rows import assert_same_rows, make_staging_df, to_tuples

HEADER = "NU_ANO_CENSO;CO_ENTIDADE"


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes `{path: lines}` to landing and returns the full manifest."""

    def add_files(files):
        content = {name: csv_bytes(*lines) for name, lines in files.items()}
        return read_manifest(spark, write_files(tmp_path / "landing", content))

    return add_files


def staged(warehouse, table_name="turma"):
    return staging.read_staging(warehouse, table_name).select(
        "nu_ano_censo", "co_entidade"
    )


def test_each_folder_is_reloaded_unless_its_latest_snapshot_is_invalid(
    spark, warehouse, land
):
    first_batch = {
        "a/turma/2024/turma_1.csv": [HEADER, "2024;old year"],
        "a/turma/2025/turma_1.csv": [HEADER, "2025;a1", "2025;a1"],
        "b/turma/2025/turma_1.csv": [HEADER, "2025;b1"],
        "c/turma/2025/turma_1.csv": [HEADER, "2025;c1"],
        "d/turma/2025/turma_1.csv": [HEADER, "2025;d1"],
        "e/turma/2025/turma_1.csv": [HEADER, "2025;e1"],
    }
    second_batch = {
        "a/turma/2025/turma_2.csv": ["CO_ENTIDADE;NU_ANO_CENSO", "a2;2025"],
        "b/turma/2025/turma_2.csv": [HEADER, "2025;b2", "2024;b2"],
        "c/turma/2025/turma_2.csv": [HEADER],
        "d/turma/2025/turma_2.csv": [f"{HEADER};NEW", "2025;d2;x"],
        "e/turma/2025/gestor_2.csv": [HEADER, "2025;e2"],
        "e/turma/2025/turma.csv": [HEADER],
    }
    for files in (first_batch, second_batch):
        staging.stage_latest_snapshots(warehouse, land(files), declared={})
    assert_same_rows(
        staged(warehouse),
        [("2024", "old year"), ("2025", "a2"), ("2025", "b1"), ("2025", "d1")],
    )
    assert to_tuples(staged(warehouse, "gestor")) == [("2025", "e2")]
    rejected_df = Table(spark, warehouse.report("rejected_files")).read()
    assert_same_rows(
        rejected_df.select("reason"), [["wrong_year"], ["unknown_column"], ["bad_name"]]
    )


def test_multi_shard_year_is_replaced_atomically(
    spark, settings, monkeypatch, warehouse, land
):
    def stage(epoch, datasets):
        files = {
            f"{d}/turma/2025/turma_{epoch}.csv": [HEADER, f"2025;{epoch}"]
            for d in datasets
        }
        with settings({staging.SHARD_SETTING: "50"}):
            staging.stage_latest_snapshots(warehouse, land(files), declared={})

    def run_sql_and_record_state(statement):
        result = original_sql(statement)
        observed_states.add(
            "".join(
                sorted(row.co_entidade for row in spark.table(table.name).collect())
            )
        )
        return result

    table = staging.staging_table(warehouse, "turma")
    original_sql = spark.sql
    observed_states = set()
    stage(1, "a")
    assert table.get("shards") == 1
    monkeypatch.setattr(spark, "sql", run_sql_and_record_state)
    stage(2, "abcdef")
    assert len(table.partitions()) > 1
    stage(3, "abcdef")
    assert observed_states == {"1", "222222", "333333"}


def test_rejects_manifest_exceeding_max_tables(monkeypatch, warehouse, land):
    monkeypatch.setattr("boletim.warehouse.delivery.MAX_TABLES", 2)
    manifest_df = land({f"a/{stem}/2025/{stem}_1.csv": [HEADER] for stem in "wxyz"})
    with pytest.raises(SettingError, match="over 2 tables"):
        staging.stage_latest_snapshots(warehouse, manifest_df, declared={})


def test_missing_input_raises(warehouse, land):
    with pytest.raises(MissingInputError, match="any year"):
        CensusRun(warehouse).from_landing(land({"a/turma/2024/turma.csv": [HEADER]}))
    manifest_df = land({"a/turma/2024/turma_1.csv": [HEADER]})
    with pytest.raises(MissingInputError, match="2025"):
        CensusRun(warehouse).from_landing(manifest_df, [2024, 2025])


def test_reload_and_purge_affect_only_exact_year_matches(spark, warehouse, land):
    other_rows = [("2024", "a"), (None, "b"), ("", "c"), (" 2025", "d"), ("25", "e")]
    initial_df = make_staging_df(
        spark, "turma", "nu_ano_censo co_entidade", [*other_rows, ("2025", "old")]
    )
    staging.overwrite_staging_table(warehouse, "turma", initial_df)

    staging.reload_year(
        warehouse, "turma", land({"a/turma/2025/turma_1.csv": [HEADER, "1"]}), 2025
    )
    assert_same_rows(staged(warehouse), [*other_rows, ("2025", "old")])

    manifest_df = land({"b/turma/2025/turma_1.csv": [HEADER, "2025;new"]})
    for _ in range(2):
        staging.reload_year(warehouse, "turma", manifest_df, 2025)
    assert_same_rows(staged(warehouse), [*other_rows, ("2025", "new")])

    for year in (2025, 2025, 1990):
        staging.purge_year(warehouse, "turma", year)
    assert_same_rows(staged(warehouse), other_rows)


def test_stores_only_tables_with_valid_natural_keys(spark, warehouse):
    columns = "nu_ano_censo co_entidade co_unidade"
    row = ("2025", "1", "1")
    tables = {
        "turma": make_staging_df(spark, "turma", columns, [row]),
        "docente": make_staging_df(spark, "docente", columns, [row, row]),
    }
    assert to_tuples(store_tables_with_valid_keys(warehouse, tables)) == [
        ("docente", "duplicate_key", *row, 2)
    ]
    assert list(warehouse.tables(STAGING)) == ["turma"]


def test_append_adds_rows_without_changing_schema(spark, tmp_path, land):
    location = str(tmp_path / "table")
    staging.append_files(location, "t", land({"b/t/2025/t_1.csv": ["A;B", "1;2"]}))
    second_batch = {
        "a/t/2025/t_1.csv": ["A;B;C", "1;2;3"],
        "c/t/2025/t_1.csv": ["B", "4"],
    }
    staging.append_files(location, "t", land(second_batch))
    table = Table(spark, location)
    assert staging.source_columns(table) == ["a", "b"]
    assert_same_rows(
        table.read().select("a", "b"), [("1", "2"), ("1", "2"), (None, "4")]
    )

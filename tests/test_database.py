"""Tests for JDBC loads against a database embedded in the Spark session's JVM."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from boletim.errors import SettingError
from boletim.warehouse.database import URL_SETTING, Database
from tests.support.rows import assert_same_rows, make_string_df

COLUMNS = "nu_ano_censo code note"
ROWS = [
    ("2024", "1", "São 😀 "),
    ("2025", None, ""),
    ("2025", "x", None),
    ("2025", "x", "é" * 70_000),
]


@pytest.fixture
def database(spark, settings):
    with settings({URL_SETTING: Database.embedded(spark).url}):
        db = Database.from_settings(spark)
    db.replace_years(
        "staging", "t", make_string_df(spark, COLUMNS, [*ROWS, ("25", "1", "")])
    )
    return db


def content(database):
    return database.read("staging", "t", split_by="code")


def test_missing_connection_url_raises_error(spark):
    with pytest.raises(SettingError):
        Database.from_settings(spark)


@pytest.mark.parametrize("master", ["local", "local[*]", "local[4,2]"])
def test_local_master_uses_embedded_derby(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    assert Database.embedded(spark).url.startswith("jdbc:derby:")


def test_strings_round_trip_and_years_are_replaced(spark, database):
    assert_same_rows(content(database), ROWS)
    database.replace_years(
        "staging", "t", make_string_df(spark, COLUMNS, [("2025", "2", "new")])
    )
    assert_same_rows(content(database), [ROWS[0], ("2025", "2", "new")])
    database.replace_years("staging", "t", make_string_df(spark, COLUMNS, []), [2025])
    assert_same_rows(content(database), ROWS[:1])


def test_failed_year_replacement_preserves_existing_rows(spark, database):
    with pytest.raises(Py4JJavaError):
        database.replace_years(
            "staging", "t", make_string_df(spark, "nu_ano_censo new", [("2025", "")])
        )
    assert_same_rows(content(database), ROWS)


def test_task_retries_are_idempotent(spark, database, monkeypatch):
    write_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [write_jdbc(*args), write_jdbc(*args)]
    )
    database.replace_years("staging", "t", make_string_df(spark, COLUMNS, ROWS * 2))
    assert_same_rows(content(database), ROWS * 2)

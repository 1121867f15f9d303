"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from boletim.census import STAGING_LAYOUTS


def make_string_df(spark, columns, rows):
    """Create a DataFrame of string columns from tuples."""
    names = columns.split() if isinstance(columns, str) else columns
    arrays = [
        pa.array([row[i] for row in rows], pa.string()) for i in range(len(names))
    ]
    return spark.createDataFrame(pa.table(arrays, names=list(names)))


def make_staging_df(spark, table, columns, rows):
    """Create a DataFrame with the table's staging schema, filling omitted columns with nulls."""
    records = [dict(zip(columns.split(), row)) for row in rows]
    schema = STAGING_LAYOUTS[table]
    return make_string_df(
        spark, schema, [tuple(map(record.get, schema)) for record in records]
    )


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_unique_positive(keys):
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)

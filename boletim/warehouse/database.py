"""Bulk loads into a relational database over JDBC, replacing years atomically.

Spark commits a JDBC write per task, so a failed job would leave a year partially loaded. Tasks
therefore write to a transfer table, and a single database transaction swaps its rows in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import SOURCE_YEAR
from boletim.errors import SettingError, WriteConflictError
from boletim.functions.text import is_valid_year
from boletim.session import is_single_process, materialize, new_scratch_path

SETTING_PREFIX = "spark.boletim.jdbc."
URL_SETTING = f"{SETTING_PREFIX}url"

# Databases whose unbounded string type is not named TEXT.
_TEXT_TYPES = {"derby": "CLOB", "db2": "CLOB", "h2": "CLOB"}
_ROW, _COPY = "_row", "_copy"


@dataclass(frozen=True)
class Database:
    """A JDBC database limited to `connections` concurrent writers."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Configure from `spark.boletim.jdbc.url`, `.user`, `.password` and `.connections`."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise SettingError(f"Set {URL_SETTING} to the JDBC URL of the database.")
        credentials = {
            key: spark.conf.get(SETTING_PREFIX + key, None)
            for key in ("user", "password")
        }
        connections = int(
            spark.conf.get(f"{SETTING_PREFIX}connections", str(cls.connections))
        )
        return cls(
            spark,
            url,
            {key: value for key, value in credentials.items() if value},
            connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in a local session's JVM, for testing loads.

        It opens no port and is not accessible to other processes.
        """
        if not is_single_process(spark):
            raise SettingError(
                f"Executors cannot share an embedded database; set {URL_SETTING}."
            )
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        db_path = new_scratch_path(spark, "database").removeprefix("file:")
        return cls(spark, f"jdbc:derby:{db_path};create=true")

    def replace_years(
        self,
        schema: str,
        table_name: str,
        staged_df: DataFrame,
        years: Sequence[int] | None = None,
    ) -> None:
        """Replace the given years, or all valid years in `staged_df`, in a table of text columns.

        The schema and the table are created if they do not exist.
        """
        requested_years = None if years is None else [f"{year:04d}" for year in years]
        year_filter = (
            is_valid_year(SOURCE_YEAR)
            if requested_years is None
            else F.col(SOURCE_YEAR).isin(requested_years)
        )
        df = materialize(
            staged_df.filter(year_filter).withColumn(
                _ROW, F.monotonically_increasing_id()
            )
        )
        counts_by_year = dict(df.groupBy(SOURCE_YEAR).count().collect())
        years_sql = ", ".join(f"'{year}'" for year in requested_years or counts_by_year)
        self._create_table(schema, table_name, staged_df.columns)
        if not years_sql:
            return
        target_table = _quote_identifier(schema, table_name)
        columns = ", ".join(map(_quote_identifier, staged_df.columns))
        year_expr = f"CAST({_quote_identifier(SOURCE_YEAR)} AS VARCHAR(32))"
        with self._transfer_table(
            schema, df
        ) as transfer_table, self._transaction() as statement:
            statement.execute(
                f"DELETE FROM {target_table} WHERE {year_expr} IN ({years_sql})"
            )
            _deduplicate_retried_rows(
                statement, transfer_table, sum(counts_by_year.values())
            )
            statement.execute(
                f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {transfer_table}"
            )

    def read(self, schema: str, table_name: str, split_by: str) -> DataFrame:
        """Read a table in parallel, partitioned by the last digit of the text column `split_by`."""
        digit_predicates = [
            f"{_quote_identifier(split_by)} LIKE '%{digit}'" for digit in range(10)
        ]
        fallback_predicate = f"{_quote_identifier(split_by)} IS NULL OR NOT ({' OR '.join(digit_predicates)})"
        return self.spark.read.jdbc(
            self.url,
            _quote_identifier(schema, table_name),
            predicates=[*digit_predicates, fallback_predicate],
            properties={**self.credentials, "fetchsize": "10000"},
        )

    def _text_columns(self, columns: Sequence[str]) -> str:
        text_type = _TEXT_TYPES.get(self.url.split(":")[1], "TEXT")
        return ", ".join(
            f"{_quote_identifier(column)} {text_type}" for column in columns
        )

    def _create_table(
        self, schema: str, table_name: str, columns: Sequence[str]
    ) -> None:
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            if not _lists(metadata.getSchemas(None, schema), TABLE_SCHEM=schema):
                statement.execute(f"CREATE SCHEMA {_quote_identifier(schema)}")
            tables = metadata.getTables(None, schema, table_name, None)
            if not _lists(tables, TABLE_SCHEM=schema, TABLE_NAME=table_name):
                columns_ddl = self._text_columns(columns)
                statement.execute(
                    f"CREATE TABLE {_quote_identifier(schema, table_name)} ({columns_ddl})"
                )

    @contextmanager
    def _transfer_table(self, schema: str, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new transfer table, yield its name, and drop it on exit."""
        transfer_table = _quote_identifier(schema, f"transfer_{uuid.uuid4().hex}")
        columns_ddl = self._text_columns(df.drop(_ROW).columns)
        dedup_columns_ddl = (
            f"{_quote_identifier(_ROW)} BIGINT, {_quote_identifier(_COPY)} BIGINT"
        )
        with self._transaction() as statement:
            statement.execute(
                f"CREATE TABLE {transfer_table} ({columns_ddl}, {dedup_columns_ddl})"
            )
        try:
            # Spark's built-in random functions repeat their values on task retry; randomUUID doesn't.
            copy_id = F.xxhash64(
                F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
            )
            df.repartition(self.connections, _ROW).withColumn(
                _COPY, copy_id
            ).write.jdbc(
                self.url,
                transfer_table,
                "append",
                {**self.credentials, "batchsize": "5000"},
            )
            yield transfer_table
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {transfer_table}")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on failure."""
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.credentials.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _deduplicate_retried_rows(
    statement: Any, transfer_table: str, expected_count: int
) -> None:
    """Remove the duplicates written when a task is lost after committing and then retried."""
    result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {transfer_table}")
    result_set.next()
    excess_count = result_set.getLong(1) - expected_count
    if excess_count > 0:
        row_id_col = _quote_identifier(_ROW)
        copy_id_col = _quote_identifier(_COPY)
        excess_count -= statement.executeLargeUpdate(
            f"DELETE FROM {transfer_table} AS extra WHERE EXISTS (SELECT 1 FROM {transfer_table} AS kept "
            f"WHERE kept.{row_id_col} = extra.{row_id_col} AND kept.{copy_id_col} < extra.{copy_id_col})"
        )
    if excess_count:
        raise WriteConflictError(
            f"{transfer_table} does not hold the {expected_count} rows that were sent."
        )


def _lists(result_set: Any, **expected: str) -> bool:
    """Check JDBC metadata results for an exact match, since lookups treat `_` as a wildcard."""
    found = False
    while not found and result_set.next():
        found = all(
            result_set.getString(column) == name for column, name in expected.items()
        )
    result_set.close()
    return found


def _quote_identifier(*names: str) -> str:
    return ".".join('"' + name.replace('"', '""') + '"' for name in names)

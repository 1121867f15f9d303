"""DataFrame helpers shared by the operators: document normalization, joins and Spark tuning."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators.joins import can_broadcast, broadcast_or_salted_join
from boletim.session import materialize, get_parallelism

TASK_SETTING = "spark.boletim.llm.maxTasks"
DEFAULT_MAX_TASKS = 100_000

_LEAN_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", spread: bool = False
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row whose JSON representation sorts last is kept. Only the ids are
    shuffled, unless duplicates exist. With `spread`, data with too few partitions to keep half the
    cores busy is repartitioned across all of them.
    """
    df, parallelism = df.filter(F.col(key).isNotNull()), get_parallelism(
        df.sparkSession
    )
    grouped_ids = df.select(key, F.spark_partition_id().alias("task")).groupBy(key)
    id_stats = grouped_ids.agg(F.count("*").alias("rows"), F.max("task").alias("task"))
    num_duplicate_ids, num_partitions = id_stats.selectExpr(
        "count_if(rows > 1)", "approx_count_distinct(task)"
    ).first()
    if not num_duplicate_ids:
        return (
            df.repartition(parallelism, key)
            if spread and 2 * num_partitions < parallelism
            else df
        )
    row_struct = F.struct(*get_columns(df))
    return (
        df.groupBy(key)
        .agg(F.max_by(row_struct, F.to_json(row_struct)).alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate by id and select `doc_id`, `text` and `extra_columns`. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(docs, spread=True).select(
        F.col("doc_id").cast("long"), text, *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and drop the ids in `excluded_docs`, preserving all columns."""
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    remaining_docs = deduplicate_by_id(docs).join(
        broadcast_if_small(excluded_ids), "doc_id", "left_anti"
    )
    return remaining_docs.select(get_columns(docs))


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoting their names so that special characters are safe."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, df.count()) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table: a broadcast join if small, otherwise salted."""
    return broadcast_or_salted_join(df, lookup_df, lookup_df.count(), keys, how)


def cap_task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Clamp the task count between 1 and the per-stage limit. When capped, each task does more."""
    return max(
        min(requested_tasks, int(spark.conf.get(TASK_SETTING, str(DEFAULT_MAX_TASKS)))),
        1,
    )


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each write."""
    original_settings = {name: spark.conf.get(name) for name in _LEAN_SETTINGS}
    try:
        for name, value in _LEAN_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

"""Joins and unions of row-level tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.boletim.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
BROADCAST_SETTING = "spark.boletim.join.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000
MAX_SALTS = 4096
SKETCH_MERGERS = 256


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, salting hot keys to distribute them across tasks.

    Only `right` rows with hot keys are replicated, once per salt. Use this when `left` cannot be
    aggregated before the join, and materialize `left` so that retried tasks assign the same salts.
    Hot key detection is skipped if `row_count` is given and too small for any key to be hot.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of a salted key."
        )
    threshold = int(
        left.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    may_be_skewed = row_count is None or row_count > threshold
    hot_keys = estimate_hot_keys(left, keys, threshold) if may_be_skewed else {}
    if not hot_keys:
        return left.join(right, list(keys), how)
    salts_per_hot_key = min(math.ceil(max(hot_keys.values()) / threshold), MAX_SALTS)
    num_salts = F.when(F.xxhash64(*keys).isin(*hot_keys), salts_per_hot_key).otherwise(
        1
    )
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), num_salts)
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        left.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    max_right_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a narrow `right` table if `max_right_rows` is small, or use a salted join."""
    if can_broadcast(left.sparkSession, max_right_rows):
        return left.join(F.broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how)


def can_broadcast(spark: SparkSession, narrow_row_count: int) -> bool:
    return narrow_row_count <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> dict[int, int]:
    """Return approximate row counts, by key hash, for the most frequent keys above `threshold`.

    Each task emits a top-k sketch, whereas an exact count would shuffle every key. Estimation
    errors affect only how work is distributed, not the results.
    """
    top_keys = F.expr(f"approx_top_k(key, {MAX_SALTED_KEYS}, {4 * MAX_SALTED_KEYS})")
    counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .groupBy(F.spark_partition_id() % SKETCH_MERGERS)
        .agg(F.inline(top_keys).alias("key", "rows"))
        .groupBy("key")
        .agg(F.sum("rows").alias("rows"))
    )
    return dict(
        counts.filter(F.col("rows") > threshold)
        .sort(F.desc("rows"))
        .take(MAX_SALTED_KEYS)
    )

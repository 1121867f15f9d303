"""Unique and not-null constraints, which Parquet tables do not enforce natively."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.errors import ConstraintError
from boletim.operators.joins import estimate_hot_keys, union_all
from boletim.session import get_parallelism

TASK_ROWS_SETTING = "spark.boletim.constraint.taskRows"
DEFAULT_TASK_ROWS = 500_000

EXAMPLES_IN_ERROR = 5


@dataclass(frozen=True)
class Constraint:
    """Requires `key` to be unique and non-null, and every column in `labels` to be non-null."""

    key: tuple[str, ...]
    labels: tuple[str, ...] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per key value and violation type, with the offending `row_count`."""
        key_has_null, label_is_null = (
            F.expr(" OR ".join(f"`{name}` IS NULL" for name in names) or "false")
            for names in (self.key, self.labels)
        )
        counts = df.select(
            *self.key,
            F.lit(1).alias("_rows"),
            label_is_null.cast("int").alias("_unlabelled"),
        )
        has_violation = key_has_null | (F.col("_rows") > 1) | (F.col("_unlabelled") > 0)
        violation_counts = F.create_map(
            F.lit("null_key"),
            F.when(key_has_null, F.col("_rows")),
            F.lit("duplicate_key"),
            F.when(~key_has_null & (F.col("_rows") > 1), F.col("_rows")),
            F.lit("null_label"),
            F.col("_unlabelled"),
        )
        return (
            _sum_by_key(counts, self.key, having=has_violation)
            .select(
                *self.key, F.explode(violation_counts).alias("violation", "row_count")
            )
            .filter(F.col("row_count") > 0)
        )


def enforce_constraints(df: DataFrame, constraints: Iterable[Constraint]) -> None:
    """Raise `ConstraintError` with a few examples if `df` violates any constraint."""
    violations = [constraint.violations(df) for constraint in constraints]
    if violations and (examples := union_all(violations).take(EXAMPLES_IN_ERROR)):
        raise ConstraintError(
            f"Rows break a constraint: {[row.asDict() for row in examples]}"
        )


def _sum_by_key(df: DataFrame, key_cols: Sequence[str], having: Column) -> DataFrame:
    """Sum the non-key columns per key, and keep the keys whose sums satisfy `having`.

    Nearly all keys are unique, so map-side aggregation would save nothing and hold every key of an
    input split in memory. Large tables are therefore repartitioned first, based on their row count.
    """
    spark, row_count = df.sparkSession, df.count()
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    sums = [F.sum(f"`{name}`").alias(name) for name in df.drop(*key_cols).columns]
    if row_count <= rows_per_task:
        return df.groupBy(*key_cols).agg(*sums).filter(having)
    num_tasks = max(math.ceil(row_count / rows_per_task), get_parallelism(spark))

    def repartition_and_sum(input_df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            input_df.repartition(num_tasks, *group_cols).groupBy(*group_cols).agg(*sums)
        )

    if hot_keys := estimate_hot_keys(df, key_cols, rows_per_task):
        # Salt keys that are too large for one task with the input partition id, then pre-aggregate.
        salt = F.when(F.xxhash64(*key_cols).isin(*hot_keys), F.spark_partition_id())
        partial_sums = repartition_and_sum(
            df.withColumn("_part", salt), *key_cols, "_part"
        )
        df = partial_sums.filter(having | F.isnotnull("_part"))
    return repartition_and_sum(df, *key_cols).filter(having)

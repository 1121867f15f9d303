"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.operators.ordering import with_running_total


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with `value_count` and a percentile for each entry in `fractions`.

    Results match Spark's `percentile`, which interpolates between adjacent values but holds all
    of a group's values in one task. This function ranks the distinct values across the cluster
    and keeps only the two around each target position.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = with_running_total(counts, group_cols, [value_col], "count")

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_total") > index, F.col(value_col)))

    def percentile(fraction: float) -> Column:
        position = (F.col("group_total") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    return ranked.groupBy(*group_cols).agg(
        F.max("group_total").alias("value_count"),
        *(percentile(fraction).alias(name) for name, fraction in fractions.items()),
    )

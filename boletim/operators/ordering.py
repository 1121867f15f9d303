"""Ordered window operations over groups that may be too large for one task.

A standard window sends each group to a single task. These operators first range-partition the
rows into evenly sized slices. The window then runs per group and slice, seeded with a carry row
that aggregates the group's preceding slices. `order_cols` must be unique within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boletim.session import materialize

_SLICE = "_slice"
_IS_ROW = "_is_row"


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `running_total`, the group's inclusive running sum of `weight_col`, and `group_total`."""
    sliced = _assign_range_slices(df, group_cols, order_cols)
    carry_rows = (
        sliced.groupBy(*group_cols, _SLICE)
        .agg(F.sum(weight_col).alias("in_slice"))
        .select(
            *group_cols,
            _SLICE,
            F.sum("in_slice")
            .over(_preceding_slices_window(group_cols))
            .alias(weight_col),
            F.sum("in_slice").over(Window.partitionBy(*group_cols)).alias("_total"),
        )
    )
    running_window = _within_slice_window(group_cols, order_cols, Window.currentRow)
    return _drop_carry_rows(
        _repartition_by_slice(sliced, carry_rows)
        .withColumn("running_total", F.sum(weight_col).over(running_window))
        .withColumn("group_total", F.first("_total").over(running_window))
        .drop("_total")
    )


def with_preceding(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `preceding`, the last non-null `value_col` before the current row in its group.

    This is equivalent to `lag` if there are no nulls. On a union of two tables where only one
    populates `value_col`, it acts as an as-of join.
    """
    sliced = _assign_range_slices(df, group_cols, order_cols)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_cols))
    carry_rows = (
        sliced.groupBy(*group_cols, _SLICE)
        .agg(F.max_by(value_col, sort_key).alias(value_col))
        .withColumn(
            value_col,
            F.last(value_col, ignorenulls=True).over(
                _preceding_slices_window(group_cols)
            ),
        )
        .filter(F.col(value_col).isNotNull())
    )
    preceding = F.last(value_col, ignorenulls=True).over(
        _within_slice_window(group_cols, order_cols, -1)
    )
    return _drop_carry_rows(
        _repartition_by_slice(sliced, carry_rows).withColumn("preceding", preceding)
    )


def _assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign slice ids. Range bounds are sampled, so materialize to keep both reads consistent."""
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _repartition_by_slice(df: DataFrame, carry_rows: DataFrame) -> DataFrame:
    """Add the carry rows and give each slice its own partition, avoiding hash collisions."""
    last_slice = df.agg(F.max(_SLICE)).first()[0] or 0
    combined = df.withColumn(_IS_ROW, F.lit(True)).unionByName(
        carry_rows, allowMissingColumns=True
    )
    return combined.repartitionById(last_slice + 1, _SLICE)


def _preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_slice_window(
    group_cols: Sequence[str], order_cols: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(F.asc_nulls_first(_IS_ROW), *order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _drop_carry_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_IS_ROW)).drop(_SLICE, _IS_ROW)

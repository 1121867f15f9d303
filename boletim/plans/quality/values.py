"""Checks for missing, malformed, inconsistent and outlier values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import (
    FACT_MEASURES,
    SCHOOL_YEAR,
    SOURCE_YEAR,
    STAGING_LAYOUTS,
    YEAR,
)
from boletim.functions.numbers import cast_decimals_to_double, number, quotient
from boletim.operators.joins import union_all
from boletim.operators.percentiles import exact_percentiles
from boletim.plans import job
from boletim.schools import enrolments, select_school_year_rows, value_at_year_offset
from boletim.session import materialize
from boletim.sources.tables import read_table, read_tables

QUANTITY_PREFIX = "qt_"

# Subtotal columns that should add up to each table's total.
BREAKDOWN_COLUMNS = {
    "turma": ("qt_tur_iniciais", "qt_tur_finais", "qt_tur_medio"),
    "matricula": ("qt_mat_fem", "qt_mat_masc"),
}

_COLUMN_KEY = ["table_name", "column_name"]


@job
def numeric_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quantities that would fail the views' strict cast, by table, column and year."""
    return audit_quantities(read_tables(spark, data_dir, *STAGING_LAYOUTS))


def audit_quantities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, numeric and malformed quantities. Each distinct value is parsed only once."""
    counts = _value_counts(tables, QUANTITY_PREFIX, SOURCE_YEAR)
    parsed_df = counts.withColumn("parsed", number("value"))
    is_malformed = F.isnotnull("value") & F.isnull("parsed")
    return cast_decimals_to_double(
        parsed_df.groupBy(*_COLUMN_KEY, SOURCE_YEAR).agg(
            _count_rows_where(F.isnull("value")).alias("null_count"),
            _count_rows_where(F.isnotnull("parsed")).alias("number_count"),
            _count_rows_where(is_malformed).alias("malformed_count"),
            F.sum(F.col("parsed") * F.col("count")).alias("total"),
            F.min("parsed").alias("smallest"),
            F.max("parsed").alias("largest"),
            F.min(F.when(is_malformed, F.col("value"))).alias("first_malformed"),
        )
    )


@job
def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column, to decide which of the sparse ones are worth mapping."""
    return profile_columns(read_tables(spark, data_dir, *STAGING_LAYOUTS))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and the most frequent value per column, scanning each table once."""
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholders = (
        df.sparkSession.range(0, 1, 1, 1).select(
            F.lit(name).alias("table_name"),
            F.explode(F.lit(df.columns)).alias("column_name"),
            F.col("id").alias("count"),
        )
        for name, df in tables.items()
    )
    sort_key = F.when(F.isnotnull("value"), F.struct(-F.col("count"), "value"))
    return (
        union_all([_value_counts(tables), *placeholders])
        .groupBy(_COLUMN_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(F.isnull("value")).alias("null_count"),
            _count_rows_where(F.col("value") == "").alias("empty_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            F.min_by("value", sort_key).alias("top_value"),
            F.zeroifnull(F.min_by("count", sort_key)).alias("top_count"),
        )
    )


def _value_counts(
    tables: Mapping[str, DataFrame], prefix: str = "", *group_cols: str
) -> DataFrame:
    """Count occurrences of each `value` in every column whose name starts with `prefix`."""
    unpivoted = union_all(
        df.unpivot(list(group_cols), value_cols, "column_name", "value").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
        if (
            value_cols := [column for column in df.columns if column.startswith(prefix)]
        )
    )
    return unpivoted.groupBy(*_COLUMN_KEY, *group_cols, "value").count()


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


@job
def subtotal_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools whose subtotals by education stage or sex do not add up to their totals."""
    return find_inconsistent_breakdowns(
        read_tables(spark, data_dir, *BREAKDOWN_COLUMNS)
    )


def find_inconsistent_breakdowns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and school-year with a mismatch among its fully numeric rows."""
    gaps = union_all(
        select_school_year_rows(df).select(
            F.lit(name).alias("table_name"),
            *SCHOOL_YEAR,
            F.abs(
                number(FACT_MEASURES[name]) - sum(map(number, BREAKDOWN_COLUMNS[name]))
            ).alias("gap"),
        )
        for name, df in tables.items()
    )
    return cast_decimals_to_double(
        gaps.groupBy("table_name", *SCHOOL_YEAR)
        .agg(
            F.count("gap").alias("checked_rows"),
            F.count_if(F.col("gap") > 0).alias("mismatched_rows"),
            F.sum("gap").alias("absolute_gap"),
        )
        .filter(F.col("mismatched_rows") > 0)
    )


@job
def enrolment_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag schools with outlier year-over-year enrolment changes, a sign of reporting errors."""
    return find_enrolment_growth_outliers(read_table(spark, data_dir, "matricula"))


def find_enrolment_growth_outliers(
    matricula: DataFrame, threshold: float = 8
) -> DataFrame:
    """Return school-years whose log growth is more than `threshold` MADs from the year's median.

    Uses the median absolute deviation (MAD), as outliers distort the mean and standard deviation.
    """
    growth = materialize(
        cast_decimals_to_double(enrolments(matricula))
        .withColumn("previous_enrolment", value_at_year_offset("enrolment", -1))
        .filter("enrolment > 0 AND previous_enrolment > 0")
        .withColumn(
            "growth", F.ln(quotient(F.col("enrolment"), F.col("previous_enrolment")))
        )
    )
    residual = F.col("growth") - F.col("usual_growth")
    with_median = _with_yearly_median(growth, "growth", "usual_growth")
    return (
        _with_yearly_median(
            with_median.withColumn("deviation", F.abs(residual)), "deviation", "spread"
        )
        .withColumn("score", quotient(residual, F.col("spread")))
        .filter(F.abs("score") > threshold)
        .select(*SCHOOL_YEAR, "enrolment", "previous_enrolment", "score")
    )


def _with_yearly_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the yearly median of `value_col`. The broadcast side has one row per four-digit year."""
    medians = exact_percentiles(df, [YEAR], value_col, {output_col: 0.5}).select(
        YEAR, output_col
    )
    return df.join(F.broadcast(medians), YEAR)

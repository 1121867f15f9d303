"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import (
    FACT_MEASURES,
    SCHOOL,
    SCHOOL_YEAR,
    SOURCE_SCHOOL,
    STATE,
    YEAR,
)
from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.schools import (
    enrolments,
    select_school_year_rows,
    aggregate_school_years,
    year_number,
)
from boletim.sources.tables import read_table, read_tables
from boletim.warehouse.table import stored

# 2**15 registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many codes keeps the count error below 0.1% of the table's rows.
TRACKED_CODES = 4096


@job
def approx_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's distinct schools over every range of years, from yearly sketches."""
    sketches = school_sketches(read_table(spark, data_dir, "escola"))
    return schools_by_period(stored(sketches, "school_sketches", [YEAR]))


def school_sketches(escola: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of school codes per state and year.

    Codes are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(SCHOOL), DISTINCT_SKETCH_BITS)
    schools = select_school_year_rows(escola).withColumnRenamed("sg_uf", STATE)
    return schools.groupBy(STATE, YEAR).agg(sketch.alias("sketch"))


def schools_by_period(sketches: DataFrame) -> DataFrame:
    """Merge each state's yearly sketches to estimate distinct schools for every year range."""
    start_years = F.collect_list("to_year").over(
        Window.partitionBy(STATE).orderBy("to_year")
    )
    window = Window.partitionBy(STATE, "from_year").orderBy("to_year")
    return (
        sketches.withColumn("to_year", year_number())
        .withColumn("starts", start_years)
        .withColumn("from_year", F.explode("starts"))
        .select(
            STATE,
            "from_year",
            "to_year",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                "approx_schools"
            ),
        )
    )


@job
def approx_school_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of school size, by year and state."""
    return size_quantiles(**read_tables(spark, data_dir, "escola", "matricula"))


def size_quantiles(escola: DataFrame, matricula: DataFrame) -> DataFrame:
    """Estimate enrolment quantiles, excluding nulls. Each estimate is an actual school's size."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sizes = F.percentile_approx(
        F.col("enrolment").cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        aggregate_school_years(escola, sigla_uf="sg_uf")
        .join(enrolments(matricula).dropna(), SCHOOL_YEAR)
        .groupBy(YEAR, STATE)
        .agg(
            F.count("*").alias("schools"),
            *(sizes[i].alias(q) for i, q in enumerate(quantiles)),
        )
    )


@job
def approx_heavy_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the school codes that account for about 1% or more of a fact table's rows."""
    return find_heavy_hitter_schools(read_tables(spark, data_dir, *FACT_MEASURES))


def find_heavy_hitter_schools(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Return every school code with at least `min_share` of a table's rows, ignoring null codes.

    Codes just below the threshold may also be returned. Each table is scanned once, and only each
    task's frequent-items sketch is shuffled.
    """
    threshold = 0.75 * min_share
    top_k = F.expr(
        f"approx_top_k({SOURCE_SCHOOL}, {round(2 / min_share)}, {TRACKED_CODES})"
    )
    return union_all(
        df.filter(F.col(SOURCE_SCHOOL).isNotNull())
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.inline("frequent").alias(SCHOOL, "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
        for table_name, df in tables.items()
    )

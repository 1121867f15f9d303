"""Year-over-year trends in enrolment, school turnover and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import FACT_MEASURES, SCHOOL_YEAR, STATE, YEAR
from boletim.functions.numbers import cast_decimals_to_double, quotient
from boletim.plans import job
from boletim.schools import (
    enrolments,
    latest_year,
    school_year_window,
    select_school_year_rows,
    aggregate_school_years,
    total,
    year_number,
    value_at_year_offset,
)
from boletim.sources.tables import read_table, read_tables

GRADES = range(1, 13)


@job
def enrolment_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's enrolment growth, three-year moving average and national share."""
    return enrolment_trends(read_table(spark, data_dir, "matricula"))


def enrolment_trends(matricula: DataFrame) -> DataFrame:
    """Return trends per school-year. Growth is null if the previous calendar year is missing."""
    school_totals = enrolments(matricula)
    enrolment = F.col("enrolment")
    # Safe to broadcast: one row per four-digit year. A window partitioned by year would put a
    # whole year in one task.
    national = F.broadcast(
        school_totals.groupBy(YEAR).agg(F.sum(enrolment).alias("national"))
    )
    previous = value_at_year_offset(enrolment, -1)
    window = school_year_window().rangeBetween(-2, 0)
    moving_avg = quotient(
        F.sum(enrolment).over(window), F.count(enrolment).over(window)
    )
    return cast_decimals_to_double(
        school_totals.join(national, YEAR).select(
            *SCHOOL_YEAR,
            enrolment,
            previous.alias("previous_enrolment"),
            quotient(enrolment - previous, previous).alias("growth"),
            moving_avg.alias("three_year_mean"),
            quotient(enrolment, F.col("national")).alias("national_share"),
        )
    )


@job
def school_openings_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools that open, continue, reopen and close, by year and state."""
    return school_turnover(read_table(spark, data_dir, "escola"))


def school_turnover(escola: DataFrame) -> DataFrame:
    """Count each school as opened, continued or returned. `leaving` is null in the latest year."""
    turnover_flags = aggregate_school_years(escola, sigla_uf="sg_uf").withColumns(
        {
            "is_first": F.row_number().over(school_year_window()) == 1,
            "continues": value_at_year_offset(YEAR, -1).isNotNull(),
            "leaves": value_at_year_offset(YEAR, 1).isNull(),
        }
    )
    return (
        turnover_flags.groupBy(YEAR, STATE)
        .agg(
            F.count("*").alias("schools"),
            F.count_if("is_first").alias("opened"),
            F.count_if("continues").alias("continued"),
            F.count_if(~F.col("is_first") & ~F.col("continues")).alias("returned"),
            F.count_if("leaves").alias("leaving"),
        )
        .withColumn(
            "leaving", F.when(year_number() < latest_year(escola), F.col("leaving"))
        )
    )


@job
def grade_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year retention for each grade cohort, by municipality."""
    return cohort_retention(**read_tables(spark, data_dir, "matricula", "escola"))


def cohort_retention(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Compute retention as next year's enrolment in the next grade divided by this year's.

    Incoming students can raise the ratio above 1.
    """
    grade_totals = (
        select_school_year_rows(matricula)
        .filter(F.col("tp_serie").isin([str(grade) for grade in GRADES]))
        .groupBy(*SCHOOL_YEAR, F.col("tp_serie").try_cast("int").alias("grade"))
        .agg(total(FACT_MEASURES["matricula"]).alias("enrolment"))
    )
    # Year minus grade is constant for a cohort, so each window partition has at most 12 rows.
    window = Window.partitionBy("id_municipio", year_number() - F.col("grade")).orderBy(
        "grade"
    )
    return cast_decimals_to_double(
        grade_totals.join(
            aggregate_school_years(escola, id_municipio="co_municipio"), SCHOOL_YEAR
        )
        .dropna(subset=["id_municipio", "enrolment"])
        .groupBy(YEAR, "id_municipio", "grade")
        .agg(F.sum("enrolment").alias("enrolment"))
        .withColumn(
            "next_enrolment", F.first("enrolment").over(window.rangeBetween(1, 1))
        )
        .withColumn("retention", quotient(F.col("next_enrolment"), F.col("enrolment")))
        .filter(F.col("grade") < GRADES[-1])
    )

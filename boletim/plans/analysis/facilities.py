"""School facility coverage and the number of students affected by missing facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import FLAGS, LOCATION, SCHOOL_YEAR, SOURCE_YEAR, STATE, YEAR
from boletim.functions.numbers import cast_decimals_to_double, percentage
from boletim.functions.text import is_valid_year
from boletim.plans import job
from boletim.schools import (
    answer,
    enrolments,
    has_facility,
    aggregate_school_years,
    value_at_year_offset,
)
from boletim.sources.tables import read_table, read_tables

FLAG_PREFIX = "in_"


@job
def infrastructure_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools that gained, lost, kept or still lack each facility year over year."""
    return facility_transitions(read_table(spark, data_dir, "escola"))


def facility_transitions(escola: DataFrame) -> DataFrame:
    """Count transitions of schools present in both years, by the later year and its state."""
    stack_args = ", ".join(f"'{flag}', previous.{flag}, {flag}" for flag in FLAGS)
    previous_flag = F.col("had")
    current_flag = F.col("has")
    return (
        aggregate_school_years(
            escola, sigla_uf="sg_uf", **{flag: answer(flag) for flag in FLAGS}
        )
        .withColumn("previous", value_at_year_offset(F.struct(*FLAGS), -1))
        .filter(F.col("previous").isNotNull())
        .selectExpr(
            YEAR, STATE, f"stack({len(FLAGS)}, {stack_args}) AS (flag_name, had, has)"
        )
        .groupBy(YEAR, STATE, "flag_name")
        .agg(
            F.count_if(~previous_flag & current_flag).alias("gained"),
            F.count_if(previous_flag & ~current_flag).alias("lost"),
            F.count_if(previous_flag & current_flag).alias("kept"),
            F.count_if(~previous_flag & ~current_flag).alias("lacking"),
            F.count_if(previous_flag.isNull() | current_flag.isNull()).alias(
                "undetermined"
            ),
        )
    )


@job
def students_without_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students enrolled in schools that lack each facility."""
    return students_lacking(**read_tables(spark, data_dir, "escola", "matricula"))


def students_lacking(escola: DataFrame, matricula: DataFrame) -> DataFrame:
    """Count the schools and students without each facility, by year and state.

    A school lacks a facility if none of its rows for that year reports having it.
    """
    is_lacking = ~F.col("has")
    return cast_decimals_to_double(
        aggregate_school_years(
            escola, sigla_uf="sg_uf", **{flag: has_facility(flag) for flag in FLAGS}
        )
        .join(enrolments(matricula), SCHOOL_YEAR, "left")
        .unpivot([YEAR, STATE, "enrolment"], list(FLAGS), "flag_name", "has")
        .groupBy(YEAR, STATE, "flag_name")
        .agg(
            F.count_if(is_lacking).alias("schools_without"),
            F.zeroifnull(F.sum(F.when(is_lacking, F.col("enrolment")))).alias(
                "students_without"
            ),
            F.zeroifnull(F.sum("enrolment")).alias("students"),
        )
        .withColumn("percent_without", percentage("students_without", "students"))
    )


@job
def sparse_flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of every school flag, mapped or not, for urban and rural schools."""
    return flag_answers(read_table(spark, data_dir, "escola"))


def flag_answers(escola: DataFrame) -> DataFrame:
    """Count the yes, no, null and invalid values of each flag, by year and location.

    Unlike in the coverage view, null and invalid values are excluded from `percent_yes`.
    """
    flag_cols = [name for name in escola.columns if name.startswith(FLAG_PREFIX)]
    flag_value = F.col("given")
    return cast_decimals_to_double(
        escola.filter(is_valid_year(SOURCE_YEAR))
        .select(
            F.col(SOURCE_YEAR).alias(YEAR), LOCATION.label("tp_localizacao"), *flag_cols
        )
        .unpivot([YEAR, LOCATION.name], flag_cols, "flag_name", "given")
        .groupBy(YEAR, LOCATION.name, "flag_name")
        .agg(
            F.count_if(flag_value == "1").alias("yes_rows"),
            F.count_if(flag_value == "0").alias("no_rows"),
            F.count_if(flag_value.isNull()).alias("blank_rows"),
            F.count_if(~flag_value.isin("0", "1")).alias("odd_rows"),
        )
        .withColumn("percent_yes", percentage("yes_rows", "yes_rows + no_rows"))
    )

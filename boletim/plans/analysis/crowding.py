"""Class size and student-teacher ratio metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import DEPENDENCY, SCHOOL, SCHOOL_YEAR, STATE, YEAR
from boletim.functions.numbers import cast_decimals_to_double, quotient, rounded_ratio
from boletim.operators.percentiles import exact_percentiles
from boletim.plans import job
from boletim.schools import classes, enrolments, aggregate_school_years, teachers
from boletim.sources.tables import read_tables

CLASS_SIZE = "students_per_class"


@job
def most_crowded_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten schools with the most students per class in each state and year."""
    return rank_crowding(**read_tables(spark, data_dir, "escola", "matricula", "turma"))


def rank_crowding(
    escola: DataFrame, matricula: DataFrame, turma: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` schools by class size per year and state, breaking ties by school code.

    Spark also applies the rank limit before the shuffle, so only each task's top rows are shuffled.
    """
    rank_window = Window.partitionBy(YEAR, STATE).orderBy(F.desc(CLASS_SIZE), SCHOOL)
    schools = aggregate_school_years(
        escola, sigla_uf="sg_uf", nome_escola="no_entidade"
    )
    return cast_decimals_to_double(
        _with_class_size(schools, matricula, turma)
        .withColumn("ranking", F.row_number().over(rank_window))
        .filter(F.col("ranking") <= top)
        .select(
            YEAR,
            STATE,
            "ranking",
            SCHOOL,
            "nome_escola",
            "enrolment",
            "classes",
            CLASS_SIZE,
        )
    )


@job
def class_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact class size percentiles to show the variation that a ratio of totals hides."""
    return class_size_spread(
        **read_tables(spark, data_dir, "escola", "matricula", "turma")
    )


def class_size_spread(
    escola: DataFrame, matricula: DataFrame, turma: DataFrame
) -> DataFrame:
    """Return p10, p50 and p90 of class size per year and dependency, weighting schools equally."""
    schools = _with_class_size(
        aggregate_school_years(escola, dependency="tp_dependencia"), matricula, turma
    )
    return exact_percentiles(
        schools.select(YEAR, DEPENDENCY.label("dependency"), CLASS_SIZE),
        [YEAR, DEPENDENCY.name],
        CLASS_SIZE,
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    ).withColumnRenamed("value_count", "schools")


@job
def students_per_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student-teacher ratio by year, state and dependency."""
    return staffing_ratios(
        **read_tables(spark, data_dir, "escola", "matricula", "docente")
    )


def staffing_ratios(
    escola: DataFrame, matricula: DataFrame, docente: DataFrame
) -> DataFrame:
    """Compute students per teacher over schools that report both, so the totals are comparable."""
    return cast_decimals_to_double(
        aggregate_school_years(escola, sigla_uf="sg_uf", dependency="tp_dependencia")
        .join(enrolments(matricula), SCHOOL_YEAR)
        .join(teachers(docente), SCHOOL_YEAR)
        .dropna(subset=["enrolment", "teachers"])
        .groupBy(YEAR, STATE, DEPENDENCY.label("dependency"))
        .agg(
            F.count("*").alias("schools"),
            F.sum("enrolment").alias("enrolment"),
            F.sum("teachers").alias("teachers"),
        )
        .withColumn("students_per_teacher", rounded_ratio("enrolment", "teachers"))
    )


def _with_class_size(
    schools: DataFrame, matricula: DataFrame, turma: DataFrame
) -> DataFrame:
    """Add average class size, keeping only school-years with positive enrolment and classes."""
    return (
        schools.join(enrolments(matricula), SCHOOL_YEAR)
        .join(classes(turma), SCHOOL_YEAR)
        .filter("enrolment > 0 AND classes > 0")
        .withColumn(CLASS_SIZE, quotient(F.col("enrolment"), F.col("classes")))
    )

"""Enrolment aggregates by school, by municipality and by every combination of dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import DEPENDENCY, FACT_MEASURES, LOCATION, SCHOOL_YEAR, STATE, YEAR
from boletim.functions.numbers import cast_decimals_to_double, rounded_ratio
from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.schools import (
    classes,
    enrolments,
    has_facility,
    aggregate_school_years,
    total,
)
from boletim.sources.tables import read_tables


@job
def school_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize enrolment, class and teacher totals per school and year."""
    return summarize_schools(**read_tables(spark, data_dir, "escola", *FACT_MEASURES))


def summarize_schools(
    escola: DataFrame, turma: DataFrame, matricula: DataFrame, docente: DataFrame
) -> DataFrame:
    """Return one row per school-year present in any input table, without join fan-out."""
    facts = aggregate_school_years(
        union_all([matricula, turma, docente]),
        enrolment=total(FACT_MEASURES["matricula"]),
        classes=total(FACT_MEASURES["turma"]),
        teachers=total(FACT_MEASURES["docente"]),
    )
    return cast_decimals_to_double(
        aggregate_school_years(escola, has_school_row=F.lit(True), sigla_uf="sg_uf")
        .join(facts, SCHOOL_YEAR, "full")
        .fillna({"has_school_row": False})
        .withColumn("students_per_class", rounded_ratio("enrolment", "classes"))
    )


@job
def municipality_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schools, internet access, enrolments, classes and class size per municipality."""
    return summarize_municipalities(
        **read_tables(spark, data_dir, "escola", "matricula", "turma")
    )


def summarize_municipalities(
    escola: DataFrame, matricula: DataFrame, turma: DataFrame
) -> DataFrame:
    """Aggregate by year and municipality, counting each school once and excluding orphan facts."""
    schools = aggregate_school_years(
        escola, id_municipio="co_municipio", online=has_facility("in_internet")
    )
    return cast_decimals_to_double(
        schools.join(enrolments(matricula), SCHOOL_YEAR, "left")
        .join(classes(turma), SCHOOL_YEAR, "left")
        .groupBy(YEAR, "id_municipio")
        .agg(
            F.count("*").alias("schools"),
            F.count_if("online").alias("schools_with_internet"),
            F.sum("enrolment").alias("enrolment"),
            F.sum("classes").alias("classes"),
        )
        .withColumn("students_per_class", rounded_ratio("enrolment", "classes"))
    )


@job
def enrolment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate schools and enrolments by state, dependency and location, with all subtotals."""
    return cube_enrolment(**read_tables(spark, data_dir, "escola", "matricula"))


def cube_enrolment(escola: DataFrame, matricula: DataFrame) -> DataFrame:
    """Build a cube of school counts and enrolment for each year.

    `rolled_up` is the grouping ID bitmask: 4 for state, 2 for dependency and 1 for location.
    Rows are pre-aggregated at the finest grain, so only those totals are expanded into the eight
    grouping sets.
    """
    dimensions = [STATE, DEPENDENCY.name, LOCATION.name]
    schools = aggregate_school_years(
        escola, sigla_uf="sg_uf", dependency="tp_dependencia", location="tp_localizacao"
    )
    base_totals = (
        schools.join(enrolments(matricula), SCHOOL_YEAR, "left")
        .groupBy(
            YEAR, STATE, DEPENDENCY.label("dependency"), LOCATION.label("location")
        )
        .agg(F.count("*").alias("schools"), F.sum("enrolment").alias("enrolment"))
    )
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [YEAR, *cols] for size in sizes for cols in combinations(dimensions, size)
    ]
    return cast_decimals_to_double(
        base_totals.groupingSets(grouping_sets, YEAR, *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("schools").alias("schools"),
            F.sum("enrolment").alias("enrolment"),
        )
        .select(YEAR, "rolled_up", *dimensions, "schools", "enrolment")
    )

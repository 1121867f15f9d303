"""Student and teacher composition, based on subset columns excluded from the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import FACT_MEASURES, LOCATION, SCHOOL_YEAR, STATE, YEAR
from boletim.functions.numbers import cast_decimals_to_double, number, percentage
from boletim.plans import job
from boletim.schools import aggregate_school_years
from boletim.sources.tables import read_table

STUDENT_SUBSETS = {
    "girls": "qt_mat_fem",
    "full_time": "qt_mat_integral",
    "transported": "qt_mat_transporte",
    "special_education": "qt_mat_especial",
}
TEACHER_SUBSETS = {"with_degree": "qt_doc_superior", "permanent": "qt_doc_efetivo"}


@job
def enrolment_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of female, full-time, school-transport and special-education students."""
    escola, matricula = (
        read_table(spark, data_dir, name) for name in ("escola", "matricula")
    )
    return subset_shares(escola, matricula, FACT_MEASURES["matricula"], STUDENT_SUBSETS)


@job
def teacher_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of teachers with a degree and with a permanent position."""
    escola, docente = (
        read_table(spark, data_dir, name) for name in ("escola", "docente")
    )
    return subset_shares(escola, docente, FACT_MEASURES["docente"], TEACHER_SUBSETS)


def subset_shares(
    escola: DataFrame, facts: DataFrame, measure: str, subsets: Mapping[str, str]
) -> DataFrame:
    """Compute a measure's `total` and each subset's `percent_<name>` by year, state and location.

    Each percentage uses only rows whose subset value is numeric and between 0 and the row's total.
    Otherwise, a column with many missing values would understate the subset's share.
    """
    parsed = facts.withColumns(
        {name: number(name) for name in (measure, *subsets.values())}
    )
    sums = {"total": F.sum(measure)}
    for name, column in subsets.items():
        is_valid = F.col(column).between(0, F.col(measure))
        sums[name] = F.sum(F.when(is_valid, F.col(column)))
        sums[f"{name}_base"] = F.sum(F.when(is_valid, F.col(measure)))
    shares = (
        percentage(name, f"{name}_base").alias(f"percent_{name}") for name in subsets
    )
    return cast_decimals_to_double(
        aggregate_school_years(escola, sigla_uf="sg_uf", location="tp_localizacao")
        .join(aggregate_school_years(parsed, **sums), SCHOOL_YEAR)
        .groupBy(YEAR, STATE, LOCATION.label("location"))
        .agg(*(F.sum(name).alias(name) for name in sums))
        .select(YEAR, STATE, LOCATION.name, "total", *shares)
    )

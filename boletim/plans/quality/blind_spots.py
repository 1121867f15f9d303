"""Audits of unknown codes and incomplete coverage that distort the published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import DEPENDENCY, LOCATION, SCHOOL_YEAR, STATE, YEAR
from boletim.functions.numbers import cast_decimals_to_double, rounded_ratio
from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.schools import (
    classes,
    enrolments,
    select_school_year_rows,
    aggregate_school_years,
)
from boletim.sources.tables import read_tables

CODED_COLUMNS = {"tp_dependencia": DEPENDENCY, "tp_localizacao": LOCATION}


@job
def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the views' null labels by unmatched code, to help prioritise fixes."""
    return find_unknown_codes(**read_tables(spark, data_dir, "escola", "matricula"))


def find_unknown_codes(escola: DataFrame, matricula: DataFrame) -> DataFrame:
    """Count schools and sum enrolments by lookup, year and code missing from that lookup.

    `likely_label` is the label the code would match after trimming spaces and leading zeros.
    """
    normalized_code = F.regexp_replace(F.trim("code_value"), "^0+", "")
    unknown_codes = union_all(
        select_school_year_rows(escola)
        .filter(codes.label(column).isNull())
        .select(*SCHOOL_YEAR, F.col(column).alias("code_value"))
        .withColumns({"dimension_name": F.lit(codes.table), "mended": normalized_code})
        .withColumn("likely_label", codes.label("mended"))
        for column, codes in CODED_COLUMNS.items()
    )
    return cast_decimals_to_double(
        unknown_codes.distinct()
        .join(enrolments(matricula), SCHOOL_YEAR, "left")
        .groupBy("dimension_name", YEAR, "code_value", "likely_label")
        .agg(F.count("*").alias("schools"), F.sum("enrolment").alias("enrolment"))
    )


@job
def class_size_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how schools that report only enrolments or only classes bias students per class."""
    return compare_class_sizes(
        **read_tables(spark, data_dir, "escola", "matricula", "turma")
    )


def compare_class_sizes(
    escola: DataFrame, matricula: DataFrame, turma: DataFrame
) -> DataFrame:
    """Compare students per class by year and state for all schools and those with both measures."""
    return cast_decimals_to_double(
        aggregate_school_years(escola, sigla_uf="sg_uf")
        .join(enrolments(matricula), SCHOOL_YEAR, "left")
        .join(classes(turma), SCHOOL_YEAR, "left")
        .withColumn("has_both", F.isnotnull("enrolment") & F.isnotnull("classes"))
        .groupBy(YEAR, STATE)
        .agg(
            F.count("*").alias("schools"),
            (F.count("enrolment") - F.count_if("has_both")).alias("only_enrolment"),
            (F.count("classes") - F.count_if("has_both")).alias("only_classes"),
            rounded_ratio("sum(enrolment)", "sum(classes)").alias("overall_ratio"),
            rounded_ratio(
                "sum(enrolment) FILTER (WHERE has_both)",
                "sum(classes) FILTER (WHERE has_both)",
            ).alias("matched_ratio"),
        )
    )

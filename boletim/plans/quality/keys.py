"""Checks for missing and duplicate keys, and their impact on joined totals."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import (
    FACT_MEASURES,
    SCHOOL,
    SCHOOL_YEAR,
    SOURCE_SCHOOL,
    SOURCE_SCHOOL_YEAR,
    SOURCE_YEAR,
    YEAR,
)
from boletim.functions.numbers import cast_decimals_to_double, number
from boletim.functions.text import is_valid_year, concat_matching_names
from boletim.operators.constraints import Constraint
from boletim.operators.joins import salted_join, union_all
from boletim.plans import job
from boletim.schools import enrolments, select_school_year_rows, aggregate_school_years
from boletim.session import materialize
from boletim.sources.tables import read_table, read_tables
from boletim.warehouse.catalog import Warehouse, create_scratch_warehouse
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.staging import overwrite_staging_table

logger = logging.getLogger(__name__)

NATURAL_KEYS = {
    "escola": Constraint((*SOURCE_SCHOOL_YEAR,), labels=("no_entidade",)),
    "turma": Constraint((*SOURCE_SCHOOL_YEAR, "co_unidade")),
    "matricula": Constraint((*SOURCE_SCHOOL_YEAR, "co_unidade", "tp_serie")),
    "docente": Constraint((*SOURCE_SCHOOL_YEAR, "co_unidade")),
}


@job
def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate natural keys that prevent staging tables from being written."""
    return store_tables_with_valid_keys(
        create_scratch_warehouse(spark), read_tables(spark, data_dir, *NATURAL_KEYS)
    )


def store_tables_with_valid_keys(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Write only the tables that satisfy their natural key constraint and return the violations."""
    violations = materialize(
        union_all(
            NATURAL_KEYS[name].violations(df).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        )
    )
    violation_counts = dict(violations.groupBy("table_name").count().collect())
    for name, df in tables.items():
        if name in violation_counts:
            logger.warning(
                "Refused to store %s, which has %d violations.",
                name,
                violation_counts[name],
            )
        else:
            overwrite_staging_table(warehouse, name, df)
    key_cols = violations.drop("table_name", "violation", "row_count").columns
    return violations.select("table_name", "violation", *key_cols, "row_count")


@job
def duplicate_school_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate schools, their conflicting columns and the enrolments they overcount."""
    mapped_cols = [
        name
        for name in star_mappings()["escola"].columns
        if name not in SOURCE_SCHOOL_YEAR
    ]
    return find_duplicate_schools(
        **read_tables(spark, data_dir, "escola", "matricula"), compared=mapped_cols
    )


def find_duplicate_schools(
    escola: DataFrame, matricula: DataFrame, compared: Sequence[str]
) -> DataFrame:
    """Return one row per duplicated school-year, listing the `compared` columns that conflict.

    The views' joins fan out on duplicates, so each extra row adds the school's full enrolment.
    """
    # Find the few duplicate keys first to avoid shuffling the wide rows of all other schools.
    duplicate_keys = materialize(
        aggregate_school_years(escola, copies=F.count("*")).filter("copies > 1")
    )
    duplicate_rows = salted_join(
        select_school_year_rows(escola), duplicate_keys, SCHOOL_YEAR, "left_semi"
    )
    variants = duplicate_rows.groupBy(*SCHOOL_YEAR, *compared).count()
    conflict_conditions = {
        name: F.expr(
            f"min({name}) <> max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        )
        for name in compared
    }
    duplicate_summary = (
        variants.groupBy(SCHOOL_YEAR)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            concat_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
    )
    return cast_decimals_to_double(
        duplicate_summary.join(enrolments(matricula), SCHOOL_YEAR, "left")
        .withColumn(
            "surplus_enrolments", (F.col("row_count") - 1) * F.zeroifnull("enrolment")
        )
        .drop("enrolment")
    )


@job
def fact_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and joined totals, accounting for orphan facts and duplicate schools."""
    facts = read_tables(spark, data_dir, *FACT_MEASURES)
    return reconcile_facts(read_table(spark, data_dir, "escola"), facts)


def reconcile_facts(escola: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile totals per fact table and year: joined = source - orphan + surplus."""
    fact_rows = union_all(
        df.filter(is_valid_year(SOURCE_YEAR)).select(
            F.lit(name).alias("table_name"),
            F.col(SOURCE_YEAR).alias(YEAR),
            F.col(SOURCE_SCHOOL).alias(SCHOOL),
            number(FACT_MEASURES[name]).alias("amount"),
        )
        for name, df in facts.items()
    )
    school_totals = fact_rows.groupBy("table_name", *SCHOOL_YEAR).agg(
        F.count("*").alias("records"), F.zeroifnull(F.sum("amount")).alias("amount")
    )
    schools = aggregate_school_years(escola, copies=F.count("*"))
    schools_per_year = schools.groupBy(YEAR).agg(
        F.count_if(F.col("copies") > 0).alias("schools")
    )
    copies = F.zeroifnull("copies")
    amount = F.col("amount")
    is_orphan = (copies == 0).cast("int")
    return cast_decimals_to_double(
        school_totals.join(schools, SCHOOL_YEAR, "left")
        .groupBy("table_name", YEAR)
        .agg(
            F.sum("records").alias("fact_rows"),
            F.sum(amount).alias("source_total"),
            F.sum(F.col("records") * is_orphan).alias("orphan_rows"),
            F.sum(amount * is_orphan).alias("orphan_total"),
            F.sum(amount * (copies - 1 + is_orphan)).alias("surplus_total"),
            F.sum(amount * copies).alias("joined_total"),
            F.count("copies").alias("matched"),
        )
        .join(schools_per_year, YEAR, "left")
        .selectExpr(
            "table_name",
            "* EXCEPT (table_name, matched, schools)",
            "zeroifnull(schools) - matched AS schools_without_facts",
        )
    )

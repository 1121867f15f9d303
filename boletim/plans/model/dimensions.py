"""Dimension upserts that preserve existing surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import CODE_LISTS, CURRENT_YEAR, SCHOOL, SOURCE_YEAR, CodeList
from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.schools import aggregate_school_years
from boletim.session import run_concurrently
from boletim.sources.tables import read_table
from boletim.warehouse.catalog import create_scratch_warehouse
from boletim.warehouse.dimensions import Dimension, lookup_dimension
from boletim.warehouse.table import create_scratch_table


@job
def static_dimensions_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the static dependency and location codes into already populated lookup tables."""
    warehouse = create_scratch_warehouse(spark)
    existing = read_table(spark, data_dir, "code_labels")
    columns = [
        "dimension_name",
        "code_value",
        "code_label",
        "sk_code",
        "kept_sk",
        "outcome",
    ]

    def seed_lookup(codes: CodeList) -> DataFrame:
        lookup = lookup_dimension(warehouse, codes)
        renames = {
            "sk_code": codes.key,
            "code_value": codes.code,
            "code_label": codes.name,
        }
        lookup_rows = existing.filter(F.col("dimension_name") == codes.table)
        lookup.store(lookup_rows.withColumnsRenamed(renames))
        return (
            lookup.upsert(codes.rows(spark))
            .select(F.lit(codes.table), "*")
            .toDF(*columns)
        )

    other_dimensions = existing.filter(
        ~F.col("dimension_name").isin([codes.table for codes in CODE_LISTS])
    )
    unchanged = other_dimensions.withColumns(
        {"kept_sk": F.col("sk_code"), "outcome": F.lit("unchanged")}
    )
    return union_all([*run_concurrently(spark, seed_lookup, CODE_LISTS), unchanged])


@job
def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current year's names into the school register, preserving surrogate keys."""
    register = Dimension(
        create_scratch_table(spark, "register"), "sk_escola", SCHOOL, "nome_escola"
    )
    register.store(read_table(spark, data_dir, "school_register"))
    named_schools = read_table(spark, data_dir, "escola").filter(
        (F.col(SOURCE_YEAR) == str(CURRENT_YEAR)) & F.col("no_entidade").isNotNull()
    )
    return register.upsert(
        aggregate_school_years(named_schools, nome_escola="no_entidade")
    )

"""Stratified sampling of schools for on-site audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import CURRENT_YEAR, SCHOOL, SOURCE_YEAR
from boletim.operators.ordering import with_running_total
from boletim.plans import job
from boletim.schools import aggregate_school_years
from boletim.sources.tables import read_table

STRATA = ["sg_uf", "tp_dependencia"]


@job
def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% sample of current-year schools, stratified by state and dependency."""
    return sample_schools(read_table(spark, data_dir, "escola"))


def sample_schools(
    escola: DataFrame, year: int = CURRENT_YEAR, one_in_n: int = 20, seed: str = "audit"
) -> DataFrame:
    """Sample 1 / `one_in_n` of the schools in each stratum, rounded up, and add sample weights.

    Schools are ordered by a hash of `seed`, year and school code, so the sample depends on the set
    of schools but not on row order, duplicates or partitioning.
    """
    schools = aggregate_school_years(
        escola.filter(F.col(SOURCE_YEAR) == str(year)),
        **{name: name for name in STRATA},
    ).withColumns(
        {"ticket": F.md5(F.concat(F.lit(f"{seed}/{year}/"), SCHOOL)), "one": F.lit(1)}
    )
    sample_size = F.ceil(F.col("group_total") / one_in_n)
    return (
        with_running_total(schools, STRATA, ["ticket", SCHOOL], "one")
        .filter(F.col("running_total") <= sample_size)
        .select(
            *STRATA,
            F.col("running_total").alias("draw_no"),
            SCHOOL,
            F.col("group_total").alias("stratum_size"),
            (F.col("group_total") / sample_size).alias("sample_weight"),
        )
    )

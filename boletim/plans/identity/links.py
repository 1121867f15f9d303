"""Resolve the links that schools declare to former codes and head schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import SCHOOL, SCHOOL_YEAR, SOURCE_SCHOOL, YEAR
from boletim.operators.graph import connected_components, find_roots
from boletim.operators.joins import salted_join
from boletim.plans import job
from boletim.schools import enrolments, aggregate_school_years
from boletim.session import materialize
from boletim.sources.tables import read_table, read_tables


@job
def school_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical identifier to all the codes that a school has had."""
    return identity_groups(read_table(spark, data_dir, "escola"))


def identity_groups(escola: DataFrame) -> DataFrame:
    """Return one row per code with the lowest code and the size of its connected component.

    A code that appears only as a former code still connects others, but is not a group member.
    """
    codes = escola.select(F.col(SOURCE_SCHOOL).alias(SCHOOL)).dropna().distinct()
    components = connected_components(
        escola.select(SOURCE_SCHOOL, "co_entidade_anterior")
    )
    members = materialize(
        codes.join(components.toDF(SCHOOL, "component"), SCHOOL, "left").withColumn(
            "component", F.coalesce("component", SCHOOL)
        )
    )
    groups = members.groupBy("component").agg(
        F.min(SCHOOL).alias("identity_code"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"]).drop("component")


@job
def head_school_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each annex to its root head school and sum enrolment per network."""
    return school_networks(**read_tables(spark, data_dir, "escola", "matricula"))


def school_networks(escola: DataFrame, matricula: DataFrame) -> DataFrame:
    """Return one row per school-year with its network, which is null if its ancestry has a cycle.

    A school is a root if its head school is null, itself, or absent from that year's census.
    """
    with_parent = aggregate_school_years(escola, parent="co_escola_sede")
    schools = materialize(with_parent.join(enrolments(matricula), SCHOOL_YEAR, "left"))
    edges = schools.filter(F.col("parent") != F.col(SCHOOL))
    parents = schools.select(YEAR, F.col(SCHOOL).alias("parent"))
    annexes = materialize(salted_join(edges, parents, parents.columns, "left_semi"))
    roots = schools.join(annexes, SCHOOL_YEAR, "left_anti").select(
        *SCHOOL_YEAR, SCHOOL, F.lit(0)
    )
    hierarchy = find_roots(annexes.withColumnRenamed(SCHOOL, "node"), [YEAR]).union(
        roots
    )
    with_root = materialize(
        schools.join(
            hierarchy.toDF(*SCHOOL_YEAR, "top_school", "depth"), SCHOOL_YEAR, "left"
        )
    )
    networks = with_root.groupBy(YEAR, "top_school").agg(
        F.count("*").alias("network_schools"),
        F.zeroifnull(F.sum("enrolment")).cast("double").alias("network_enrolment"),
    )
    return salted_join(with_root, networks, [YEAR, "top_school"], "left").select(
        *SCHOOL_YEAR, "top_school", "depth", "network_schools", "network_enrolment"
    )

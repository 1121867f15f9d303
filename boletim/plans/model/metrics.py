"""The six metrics, computed directly from staging or published as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import CODE_LISTS
from boletim.functions.numbers import cast_decimals_to_double
from boletim.plans import job
from boletim.sources.tables import read_table, read_tables
from boletim.warehouse import views
from boletim.warehouse.catalog import create_scratch_warehouse
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.star import load_star


@job
def escolas_por_uf_dependencia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by year, state and administrative dependency."""
    return _compute_from_staging(spark, data_dir, views.SCHOOLS_BY_DEPENDENCY)


@job
def escolas_por_uf_localizacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count urban and rural schools by year and state."""
    return _compute_from_staging(spark, data_dir, views.SCHOOLS_BY_LOCATION)


@job
def percentual_escolas_infraestrutura(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of school records with each of six facilities, by year and state."""
    return _compute_from_staging(spark, data_dir, views.COVERAGE)


@job
def turmas_por_escola_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total classes and classes per school, by year and state."""
    return _compute_from_staging(spark, data_dir, views.CLASSES_PER_SCHOOL)


@job
def matriculas_por_uf_dependencia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum enrolments by year, state and administrative dependency."""
    return _compute_from_staging(spark, data_dir, views.ENROLMENTS_BY_DEPENDENCY)


@job
def razao_alunos_por_turma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute students per class by year and state, as the ratio of the two totals."""
    return _compute_from_staging(spark, data_dir, views.STUDENTS_PER_CLASS)


@job
def schools_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the school counts by dependency in descending order; ties share a rank."""
    groups = escolas_por_uf_dependencia(spark, data_dir)
    # The single-partition window only sees distinct counts: fewer than sqrt(2n) + 1 for n schools.
    preceding_window = Window.orderBy(F.desc(views.SCHOOLS)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rankings = (
        groups.groupBy(views.SCHOOLS)
        .count()
        .withColumn("ranking", F.zeroifnull(F.sum("count").over(preceding_window)) + 1)
    )
    return (
        groups.join(rankings, views.SCHOOLS)
        .select(*groups.columns, "ranking")
        .sort("ranking")
    )


@job
def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish the six documented views and list their columns."""
    warehouse = create_scratch_warehouse(spark)
    staged = read_tables(spark, data_dir, "escola", "turma", "matricula")
    load_star(
        warehouse, [m for m in star_mappings().values() if m.source in staged], staged
    )
    views.create_views(warehouse)
    return views.describe_views(warehouse)


def _compute_from_staging(
    spark: SparkSession, data_dir: str, metric: views.Metric
) -> DataFrame:
    """Evaluate a metric on projections of the staging tables, since it needs no surrogate keys."""
    star_tables = {
        codes.table: codes.rows(spark)
        for codes in CODE_LISTS
        if codes.table in metric.tables
    }
    for mapping in star_mappings().values():
        if mapping.target in metric.tables:
            star_tables[mapping.target] = mapping.project(
                read_table(spark, data_dir, mapping.source)
            )
    return cast_decimals_to_double(metric.evaluate(spark, star_tables))

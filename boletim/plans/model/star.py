"""Jobs that load the mapped tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim.census import CURRENT_YEAR
from boletim.plans import job
from boletim.sources.tables import read_table, read_tables, unpack_manifest
from boletim.warehouse import staging
from boletim.warehouse.catalog import create_scratch_warehouse
from boletim.warehouse.mapping import load_bundled_config, parse_mappings, star_mappings
from boletim.warehouse.star import describe_star, load_star, reload_years

OLDEST_YEAR = 2019


@job
def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both lookups and the four mapped tables, and return counts per table and year."""
    warehouse = create_scratch_warehouse(spark)
    mappings = star_mappings()
    load_star(warehouse, mappings.values(), read_tables(spark, data_dir, *mappings))
    return describe_star(warehouse, mappings.values())


@job
def dim_escola(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the school dimension: identifiers, geography, classification and six facility flags."""
    return _load_all_years(spark, data_dir, "escola")


@job
def dim_docente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the teacher dimension: the year and school of each teacher record."""
    return _load_all_years(spark, data_dir, "docente")


@job
def dim_turma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the class table: year, school and number of classes."""
    return _load_all_years(spark, data_dir, "turma")


@job
def fato_matricula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrolment facts: year, school and number of enrolments."""
    return _load_all_years(spark, data_dir, "matricula")


@job
def mapped_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a teaching-staff table for the current year using only a mapping config."""
    (mapping,) = parse_mappings(load_bundled_config("teaching_staff")).values()
    staged = read_table(spark, data_dir, mapping.source)
    return reload_years(
        create_scratch_warehouse(spark), mapping, staged, [CURRENT_YEAR]
    ).read()


@job
def analytics_reload_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload two years of enrolment facts from a staging table that contains only one of them.

    The new delivery replaces the current year, with new surrogate keys. The oldest year is cleared.
    """
    warehouse = create_scratch_warehouse(spark)
    mapping = star_mappings()["matricula"]
    reload_years(warehouse, mapping, read_table(spark, data_dir, mapping.source))
    manifest = unpack_manifest(spark, data_dir, year=CURRENT_YEAR)
    staging.reload_year(warehouse, mapping.source, manifest, CURRENT_YEAR)
    staged = staging.read_staging(warehouse, mapping.source)
    return reload_years(warehouse, mapping, staged, [CURRENT_YEAR, OLDEST_YEAR]).read()


def _load_all_years(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    staged = read_table(spark, data_dir, source)
    return reload_years(
        create_scratch_warehouse(spark), star_mappings()[source], staged
    ).read()

"""An SCD Type 2 history of schools, derived from the yearly censuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import FLAGS, SCHOOL
from boletim.plans import job
from boletim.schools import (
    latest_year,
    school_year_window,
    aggregate_school_years,
    year_number,
    value_at_year_offset,
)
from boletim.sources.tables import read_table
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.table import stored

TRACKED = ("no_entidade", "sg_uf", "tp_dependencia", "tp_localizacao", *FLAGS)


@job
def school_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of each school's name, state, classification and facilities."""
    return stored(
        school_versions(read_table(spark, data_dir, "escola")), "school_history"
    )


def school_versions(escola: DataFrame) -> DataFrame:
    """Return one row per school and run of consecutive years with unchanged tracked attributes.

    `valid_from` and `valid_to` are inclusive. A gap in a school's years closes its version.
    """
    column_mapping = star_mappings()["escola"].columns
    tracked = {column_mapping[source]: source for source in TRACKED}
    values = F.struct(*tracked)
    return (
        aggregate_school_years(escola, **tracked)
        .withColumn("is_new", ~values.eqNullSafe(value_at_year_offset(values, -1)))
        .withColumn(
            "version_no", F.count_if("is_new").over(school_year_window()).cast("int")
        )
        .groupBy(SCHOOL, "version_no", *tracked)
        .agg(
            F.min(year_number()).alias("valid_from"),
            F.max(year_number()).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to") == latest_year(escola))
        .select(SCHOOL, "version_no", "valid_from", "valid_to", "is_current", *tracked)
    )

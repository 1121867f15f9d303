"""Report delivery completeness and superseded snapshots in the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import STAGING_LAYOUTS
from boletim.functions.text import concat_matching_names
from boletim.plans import job
from boletim.sources.landing import (
    VERSION_ORDER,
    validate_snapshots,
    get_latest_snapshots,
    filter_snapshots,
)
from boletim.sources.tables import unpack_manifest


@job
def landing_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot a load would read from each folder and the size of its older versions."""
    return latest_snapshots(unpack_manifest(spark, data_dir))


def latest_snapshots(manifest: DataFrame) -> DataFrame:
    """Return the latest snapshot per folder.

    `superseded_bytes` is the space that deleting the folder's older versions would free.
    """
    return (
        filter_snapshots(manifest)
        .groupBy("folder")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "size_bytes")).alias("newest"),
            F.count("*").alias("versions"),
            F.sum("size_bytes").alias("all_bytes"),
        )
        .selectExpr(
            "folder",
            "newest.*",
            "versions",
            "all_bytes - newest.size_bytes AS superseded_bytes",
        )
    )


@job
def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per dataset and year that all four tables are loadable and from the same release."""
    return check_deliveries(unpack_manifest(spark, data_dir))


def check_deliveries(manifest: DataFrame) -> DataFrame:
    """List each delivery's missing tables and those whose latest snapshot fails validation.

    Tables load independently, so either problem silently drops data from the joined metrics. A
    `releases` count above one means the tables would come from different versions of the delivery.
    """
    validated = validate_snapshots(
        get_latest_snapshots(manifest, list(STAGING_LAYOUTS))
    )
    validity_by_table = {
        name: F.bool_and(F.when(F.col("table_name") == name, F.isnull("fault")))
        for name in STAGING_LAYOUTS
    }
    return (
        validated.groupBy("dataset", "census_year")
        .agg(
            concat_matching_names(
                {
                    name: is_valid.isNull()
                    for name, is_valid in validity_by_table.items()
                }
            ).alias("missing_tables"),
            concat_matching_names(
                {name: ~is_valid for name, is_valid in validity_by_table.items()}
            ).alias("faulty_tables"),
            F.count_distinct("epoch_seconds").alias("releases"),
        )
        .withColumn("is_complete", F.concat("missing_tables", "faulty_tables") == "")
    )

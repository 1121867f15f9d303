"""Audit downloaded ZIP archives and extract them to the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import STAGING_LAYOUTS
from boletim.plans import job
from boletim.session import new_scratch_path
from boletim.sources.archives import (
    UNREADABLE,
    USABLE,
    MemberRules,
    extract_archives,
    inspect_archives,
    route_members,
    with_archive_digests,
)
from boletim.sources.tables import unpack_archives
from boletim.warehouse.reports import report_rejects


@job
def archive_member_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive member with its extraction verdict and target table."""
    members = route_members(
        unpack_archives(spark, data_dir), MemberRules.from_settings(spark)
    )
    return members.filter(F.col("member_name").isNotNull()).select(
        "archive_path", "member_name", "size_bytes", "verdict", "table_name"
    )


@job
def archive_extract_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data members of usable archives into timestamped landing files."""
    extraction = extract_archives(
        unpack_archives(spark, data_dir),
        new_scratch_path(spark, "landing"),
        MemberRules.from_settings(spark),
    )
    report_rejects(extraction.rejected, new_scratch_path(spark, "rejected_archives"))
    return extraction.landed.select(
        "archive_path",
        "member_name",
        "table_name",
        "landing_path",
        "size_bytes",
        "sha256",
    )


@job
def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archive for corruption and missing tables before loading."""
    return audit_archives(
        unpack_archives(spark, data_dir), MemberRules.from_settings(spark)
    )


def audit_archives(
    archives: DataFrame, rules: MemberRules = MemberRules()
) -> DataFrame:
    """Return one row per archive with its digest, verdict and, if readable, a content summary.

    `is_current` marks the most recently fetched usable archive for each dataset and year.
    """
    inspection = inspect_archives(archives, rules)
    tables = sorted(STAGING_LAYOUTS)
    member_counts = (
        inspection.members.groupBy("archive_path").pivot("table_name", tables).count()
    )
    current = (
        inspection.archives.filter(F.col("verdict") == USABLE)
        .groupBy("dataset", "census_year")
        .agg(F.max(F.struct("fetched_at", "archive_path")).alias("last"))
        .select("last.archive_path", F.lit(True).alias("is_current"))
    )
    summary_cols = {
        "data_members": F.col("data_members"),
        "unpacked_bytes": F.col("unpacked_bytes"),
        "missing_tables": F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in tables)
        ),
    }
    is_readable = F.col("verdict") != UNREADABLE
    return (
        with_archive_digests(archives.select("archive_path", "uri"))
        .join(inspection.archives, "archive_path")
        .join(member_counts, "archive_path", "left")
        .join(current, "archive_path", "left")
        .select(
            "archive_path",
            "sha256",
            "verdict",
            *(
                F.when(is_readable, value).alias(name)
                for name, value in summary_cols.items()
            ),
            F.isnotnull("is_current").alias("is_current"),
        )
    )

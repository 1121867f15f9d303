"""Detect undeclared school code changes using only fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import SCHOOL, YEAR
from boletim.operators.joins import salted_join
from boletim.operators.similarity import find_nearest_texts
from boletim.plans import job
from boletim.schools import aggregate_school_years
from boletim.session import materialize
from boletim.sources.tables import read_table


@job
def recoded_school_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new school code to a similarly named school last seen the previous year."""
    return match_recodings(read_table(spark, data_dir, "escola"))


def match_recodings(escola: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return one row per new code that has a predecessor within `max_distance` edits of its name.

    A predecessor must be last seen the previous year, in the same municipality. Names are
    lowercased and trimmed. The smallest edit distance is chosen, with ties broken by lowest code.
    """
    name = F.nullif(F.trim(F.lower(F.max("no_entidade"))), F.lit(""))
    yearly_record = F.struct(YEAR, "municipality", "name")
    spans = materialize(
        aggregate_school_years(escola, municipality="co_municipio", name=name)
        .groupBy(SCHOOL)
        .agg(F.min(yearly_record).alias("first"), F.max(yearly_record).alias("last"))
    )
    block_keys = ["municipality", "handover"]
    new_codes = spans.select(SCHOOL, "first.*").withColumn(
        "handover", F.col(YEAR).cast("int")
    )
    old_codes = spans.select(SCHOOL, "last.*").withColumn(
        "handover", F.col(YEAR).cast("int") + 1
    )

    # Deduplicate to the lowest code per name first, so duplicate names do not fan out the join.
    predecessors = old_codes.groupBy(
        *block_keys, F.col("name").alias("right_text")
    ).agg(F.min(SCHOOL).alias("previous_code"))
    best_matches = (
        find_nearest_texts(new_codes, old_codes, block_keys, "name", max_distance)
        .join(predecessors, [*block_keys, "right_text"])
        .groupBy(*block_keys, F.col("left_text").alias("name"))
        .agg(F.min(F.struct("edit_distance", "previous_code")).alias("match"))
    )
    return salted_join(new_codes, best_matches, [*block_keys, "name"]).select(
        SCHOOL, YEAR, "match.previous_code", "match.edit_distance"
    )

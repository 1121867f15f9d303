"""An exact edit-distance join that avoids all-pairs comparison within a block.

If a text is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li, Deng, Wang and Feng, Pass-Join, 2011), so texts are bucketed by shared segment.
School names share long words, which makes some buckets oversized. Two texts remain within k edits
after their shared segment is removed, so oversized buckets are split again on the remainders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.joins import union_all
from boletim.session import materialize, get_parallelism

# Splitting an entry again costs about as much as comparing this many pairs.
PAIRS_PER_ENTRY = 128
ENTRIES_PER_TASK = 100_000


def find_nearest_texts(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Like `find_similar_texts`, but keep only the minimum-distance pairs for each left text.

    In large blocks, the distance threshold is raised incrementally for unmatched texts only. This
    avoids generating all pairs of mutually similar names, such as numbered ones.
    """
    sides = (
        side.select(*block_cols, text_col).dropna().distinct() for side in (left, right)
    )
    unmatched, candidates = map(materialize, sides)
    large_blocks = (
        candidates.groupBy(*block_cols).count().filter(F.col("count") > PAIRS_PER_ENTRY)
    )
    matches = []
    for distance in range(max_distance):
        if (
            queries := unmatched.join(large_blocks, list(block_cols), "left_semi")
        ).isEmpty():
            break
        matches.append(
            materialize(
                find_similar_texts(queries, candidates, block_cols, text_col, distance)
            )
        )
        matched_texts = matches[-1].withColumnRenamed("left_text", text_col)
        unmatched = materialize(
            unmatched.join(matched_texts, unmatched.columns, "left_anti")
        )
    min_distance = F.min("edit_distance").over(
        Window.partitionBy(*block_cols, "left_text")
    )
    remaining = find_similar_texts(
        unmatched, candidates, block_cols, text_col, max_distance
    ).withColumn("least", min_distance)
    return union_all(
        [*matches, remaining.filter("edit_distance = least").drop("least")]
    )


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_distance: int,
    pairs_per_entry: int = PAIRS_PER_ENTRY,
) -> DataFrame:
    """Find all distinct text pairs that match on `block_cols` and are within `max_distance` edits.

    Returns the blocking columns, `left_text`, `right_text` and `edit_distance`. Nulls never match.
    `pairs_per_entry` is the threshold for splitting a bucket; it affects only performance.
    """
    sides = (
        side.select(
            *block_cols, F.col(text_col).alias("text"), F.lit(is_left).alias("is_left")
        )
        for side, is_left in ((left, True), (right, False))
    )
    entries = union_all(sides).dropna()
    entries = entries.withColumns(
        {"rest": F.col("text"), "bucket": F.xxhash64(*block_cols)}
    )
    entries = entries.join(_find_shared_buckets(entries), "bucket", "left_semi")
    is_oversized = F.expr(
        f"lefts * rights > {pairs_per_entry} * (lefts + rights) AND rest_length > {max_distance}"
    )
    candidates = []
    while (entry_count := entries.count()) or not candidates:
        # Splitting multiplies the row count, so Spark must not size these tasks by input bytes.
        num_tasks = max(
            entry_count // ENTRIES_PER_TASK, get_parallelism(left.sparkSession)
        )
        segmented = _split_by_segment(
            entries.distinct().repartition(num_tasks, "text", "bucket"), max_distance
        )
        buckets = _find_shared_buckets(segmented).withColumn("is_crowded", is_oversized)
        bucketed = materialize(segmented.join(buckets, "bucket"))
        candidates.append(
            _generate_candidate_pairs(bucketed.filter("NOT is_crowded"), block_cols)
        )
        entries = bucketed.filter("is_crowded").select(entries.columns)
    distance = F.levenshtein("left_text", "right_text", max_distance).alias(
        "edit_distance"
    )
    return (
        union_all(candidates)
        .select(*block_cols, "left_text", "right_text", distance)
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def _generate_candidate_pairs(
    entries: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Join both sides of each bucket, salting a very large side and replicating the other."""
    num_salts = F.ceil(F.greatest("lefts", "rights") / ENTRIES_PER_TASK).cast("int")
    is_larger = F.col("is_left") == (F.col("lefts") >= F.col("rights"))
    row_salt = F.array(F.pmod(F.hash("text"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salted = entries.withColumn(
        "salt", F.explode(F.when(is_larger, row_salt).otherwise(all_salts))
    )
    join_keys = [*block_cols, "bucket", "salt"]
    left = salted.filter("is_left").selectExpr(*join_keys, "text AS left_text")
    return left.join(
        salted.filter("NOT is_left").selectExpr(*join_keys, "text AS right_text"),
        join_keys,
    )


def _split_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one bucket per segment, removing that segment from its `rest` column.

    A right text emits its own segments. A left text emits every substring that could be segment
    `part`, offset by `shift`, of a text that is `longer` characters shorter. At most `part` edits
    precede that segment and at most `max_distance - part` follow it, which bounds the shift.
    """
    probes = [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    segments = [(0, segment_index, 0) for segment_index in range(max_distance + 1)]
    literals = (", ".join(map(str, specs)) for specs in (probes, segments))
    specs = "inline(if(is_left, array({}), array({}))) AS (longer, part, shift)".format(
        *literals
    )

    right_length = F.length("rest") - F.col("longer")
    start, end = (
        F.floor((F.col("part") + offset) * right_length / (max_distance + 1)).cast(
            "int"
        )
        + F.col("shift")
        for offset in (0, 1)
    )
    segment = F.substr("rest", start + 1, end - start)
    return (
        entries.selectExpr("*", specs)
        .filter((right_length >= 0) & (start >= 0) & (end <= F.length("rest")))
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", right_length, "part", segment),
                "rest": F.concat(F.left("rest", start), F.substr("rest", end + 1)),
            }
        )
        .select(entries.columns)
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets present on both sides, with per-side counts and max right `rest` length."""
    bucket_stats = entries.groupBy("bucket").agg(
        F.count_if("is_left").cast("double").alias("lefts"),
        F.count_if(~F.col("is_left")).alias("rights"),
        F.max(F.when(~F.col("is_left"), F.length("rest"))).alias("rest_length"),
    )
    return materialize(bucket_stats.filter("lefts * rights > 0"))

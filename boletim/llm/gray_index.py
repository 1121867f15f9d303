"""Link 64-bit codes within a small Hamming distance, using a tree index in Gray code order.

Codes that are adjacent in Gray order share many bits. Each tree node covers a contiguous range of
codes, and stores a `mask` of the bits on which they all agree and the `pattern` of those bits. Two
nodes' known differing bits give a lower bound on Hamming distance that can only grow at deeper
levels, so once it exceeds the threshold, everything below the pair is pruned.

Two codes within distance d agree on at least one of d + 1 bands of bits. There is one tree per
band, over codes rotated to start with that band, and any difference inside the band also prunes a
pair. The upper levels are Spark tables. Below them are blocks of equal size, regardless of skew,
and each task traverses one pair of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.frames import cap_task_count
from boletim.operators.ordering import with_running_total
from boletim.session import materialize, get_parallelism

BLOCK_SETTING = "spark.boletim.llm.fingerprintsPerBlock"
DEFAULT_BLOCK_SIZE = 4096

_TABLE_FAN_OUT = 16
_TASK_FAN_OUT = 4
_PAIRS_PER_BATCH = 8192
_BLOCK_PAIRS_PER_TASK = 128


@dataclass(frozen=True)
class _DistanceBounds:
    """Checks that two nodes or codes agree on the leading band and are within the distance."""

    distance: int

    @property
    def band_bits(self) -> int:
        return 64 // (self.distance + 1)

    def admits(self, diff_bits: np.ndarray) -> np.ndarray:
        band_diff = diff_bits >> (64 - self.band_bits)
        return (band_diff == 0) & (np.bitwise_count(diff_bits) <= self.distance)

    def admits_column(self, diff_bits: Column) -> Column:
        band_diff = F.shiftrightunsigned(diff_bits, 64 - self.band_bits)
        return (band_diff == 0) & (F.bit_count(diff_bits) <= self.distance)


def find_near_duplicate_edges(codes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct `code` values within `max_distance` bits.

    The edges give the same connected components as the full set of such pairs, but each pair of
    blocks emits only a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("`max_distance` must be from 0 to 63.")
    spark = codes.sparkSession
    bounds = _DistanceBounds(max_distance)
    blocks = materialize(_build_blocks(codes, bounds))
    pairs = materialize(_find_candidate_block_pairs(blocks, bounds))
    num_tasks = cap_task_count(
        spark, max(pairs.count() // _BLOCK_PAIRS_PER_TASK, get_parallelism(spark))
    )
    for side in "ab":
        block_codes = blocks.select(
            "turn", F.col("node").alias(side), F.col("codes").alias(f"{side}s")
        )
        pairs = pairs.join(block_codes, ["turn", side])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, left, right in zip(
                batch["turn"].to_pylist(), batch["as"], batch["bs"]
            ):
                code_arrays = (
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                )
                edges = _build_spanning_edges(*code_arrays, bounds)
                unrotated_edges = (edges >> rotation | edges << (-rotation % 64)).view(
                    np.int64
                )
                yield pa.record_batch(list(unrotated_edges), names=["a", "b"])

    return pairs.repartition(num_tasks, "turn", "a", "b").mapInArrow(
        generate_edges, "a long, b long"
    )


def _build_blocks(codes: DataFrame, bounds: _DistanceBounds) -> DataFrame:
    """For each band, sort the rotated codes in Gray order and split them into numbered blocks."""
    block_size = int(
        codes.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_SIZE))
    )
    rotations = [band * bounds.band_bits for band in range(bounds.distance + 1)]
    rotated = F.expr("shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn)")
    ranked = codes.select("code", F.explode(F.lit(rotations)).alias("turn"))
    ranked = ranked.withColumns({"code": rotated, "rank": rotated, "one": F.lit(1)})
    # The Gray rank is the prefix XOR of the code's bits, starting from the most significant.
    for shift in (1, 2, 4, 8, 16, 32):
        parity = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        ranked = ranked.withColumn("rank", parity)
    return (
        with_running_total(ranked, ["turn"], ["rank"], "one")
        .groupBy("turn", F.expr(f"(running_total - 1) div {block_size}").alias("node"))
        .agg(
            *_shared_bits(F.lit(-1).cast("long"), F.col("code")),
            F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias(
                "codes"
            ),
        )
    )


def _shared_bits(mask: Column, pattern: Column) -> tuple[Column, Column]:
    """Return aggregate expressions that derive a node's mask and pattern from its children."""
    common_bits = F.bitwise_not(F.bit_and(pattern).bitwiseXOR(F.bit_or(pattern)))
    return F.bit_and(mask).bitwiseAND(common_bits).alias("mask"), F.bit_and(
        pattern
    ).alias("pattern")


def _find_candidate_block_pairs(
    blocks: DataFrame, bounds: _DistanceBounds
) -> DataFrame:
    """Traverse each tree from its root and return the block pairs `a <= b` that are not pruned."""
    blocks_per_node = 1
    last_block = blocks.agg(F.max("node")).first()[0] or 0
    while blocks_per_node <= last_block:
        blocks_per_node *= _TABLE_FAN_OUT
    pairs = blocks.filter("node = 0").selectExpr("turn", "node AS a", "node AS b")
    while blocks_per_node := blocks_per_node // _TABLE_FAN_OUT:
        level = blocks.groupBy("turn", F.expr(f"node div {blocks_per_node}"))
        nodes = level.agg(*_shared_bits(F.col("mask"), F.col("pattern")))
        for side in "ab":
            first_child = F.col(side) * _TABLE_FAN_OUT
            children = F.explode(
                F.sequence(first_child, first_child + _TABLE_FAN_OUT - 1)
            )
            side_nodes = nodes.toDF("turn", side, f"mask_{side}", f"pattern_{side}")
            pairs = pairs.withColumn(side, children).join(side_nodes, ["turn", side])
        diff_bits = F.expr("(pattern_a ^ pattern_b) & mask_a & mask_b")
        pairs = (
            pairs.filter("a <= b")
            .filter(bounds.admits_column(diff_bits))
            .select("turn", "a", "b")
        )
    return pairs


def _build_spanning_edges(
    left: np.ndarray, right: np.ndarray, bounds: _DistanceBounds
) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root code in the blocks to its cluster's root."""
    is_same_block = left[0] == right[0]
    codes = left if is_same_block else np.concatenate([left, right])
    roots = np.arange(len(codes))
    for a, b in _find_close_code_pairs(left, right, bounds, is_same_block):
        _merge_clusters(roots, a, b + len(codes) - len(right))
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return np.stack([codes[non_roots], codes[roots[non_roots]]])


def _find_close_code_pairs(
    left: np.ndarray, right: np.ndarray, bounds: _DistanceBounds, is_same_block: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of close codes, traversing both blocks' trees in bounded batches."""
    levels = [[(np.full(len(codes), ~np.uint64(0)), codes) for codes in (left, right)]]
    while any(len(masks) > _TASK_FAN_OUT for masks, _ in levels[-1]):
        levels.append([_build_parent_nodes(*nodes) for nodes in levels[-1]])
    left_offsets, right_offsets = np.divmod(np.arange(_TASK_FAN_OUT**2), _TASK_FAN_OUT)
    stack = [(len(levels) - 1, *np.zeros((2, 1), np.int64))]
    while stack:
        level, a, b = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = levels[level]
        a = (a[:, None] * _TASK_FAN_OUT + left_offsets).ravel()
        b = (b[:, None] * _TASK_FAN_OUT + right_offsets).ravel()
        is_valid = (
            (a < len(left_masks))
            & (b < len(right_masks))
            & ((a <= b) | (not is_same_block))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (
            (left_patterns[a] ^ right_patterns[b]) & left_masks[a] & right_masks[b]
        )
        is_close = bounds.admits(diff_bits)
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
        else:
            batches = (
                slice(start, start + _PAIRS_PER_BATCH)
                for start in range(0, len(a), _PAIRS_PER_BATCH)
            )
            stack.extend((level - 1, a[batch], b[batch]) for batch in batches)


def _build_parent_nodes(
    masks: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(masks), _TASK_FAN_OUT)
    and_bits = np.bitwise_and.reduceat(patterns, starts)
    or_bits = np.bitwise_or.reduceat(patterns, starts)
    return np.bitwise_and.reduceat(masks, starts) & ~(and_bits ^ or_bits), and_bits


def _merge_clusters(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the clusters of each (`a`, `b`) pair in place, with the smallest index as the root."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

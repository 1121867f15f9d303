"""Exact maximum inner product search (MIPS)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from boletim.llm.cover_tree import CoverTree, DualTreeSearch
from boletim.llm.frames import deduplicate_by_id, cap_task_count
from boletim.session import get_parallelism

BLOCK_SETTING = "spark.boletim.llm.vectorsPerBlock"
DEFAULT_BLOCK_SIZE = 4096
PART_SETTING = "spark.boletim.llm.vectorPartBytes"
DEFAULT_PART_BYTES = 32 << 20

# Below this squared norm, the inner product of any two vectors fits in a long.
MAX_SQUARED_NORM = 2.0**62

_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` as `floor(scale * x)`, returning `vec_id` and an integer `vector`.

    Drops rows with a null id, and vectors that are null, contain null or non-finite values, or
    have a norm large enough to overflow a score. Rows are deduplicated by id (see
    `deduplicate_by_id`). Other columns are ignored.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = deduplicate_by_id(embeddings, "vec_id").filter(
        squared_norm < MAX_SQUARED_NORM
    )
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return valid_df.select(F.col("vec_id").cast("long"), vector)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Find up to `k` top candidates per query by inner product. Both inputs come from `quantize`.

    Returns `query_id`, `rank` (one-based), `vec_id` and `score`. A query never matches its own id,
    and ties go to the smaller id. Vectors with fewer dimensions are zero-padded. The result is
    empty if either input is empty.

    Both sides are hash-partitioned by id into partitions of bounded byte size, so duplicate vectors
    do not cause skew. Each task takes one partition from each side and builds a cover tree per
    block. Each query tree then searches all data trees and emits at most `k` matches per query.
    """
    if k < 1:
        raise ValueError("`k` must be at least 1.")
    spark = queries.sparkSession
    block_size = int(spark.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_SIZE)))
    query_parts = _part_count(queries)
    data_parts = max(
        _part_count(candidates), math.ceil(get_parallelism(spark) / query_parts)
    )
    part_counts = {"query_part": query_parts, "data_part": data_parts}

    def partition_and_replicate(
        vectors: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        return (
            vectors.select("vec_id", "vector")
            .withColumn(
                hash_col, F.pmod(F.hash("vec_id"), F.lit(part_counts[hash_col]))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(part_counts[replica_col] - 1))),
            )
            .selectExpr(
                "vec_id AS id",
                "vector AS point",
                f"query_part * {data_parts} + data_part AS cell",
            )
            .repartitionById(cap_task_count(spark, query_parts * data_parts), "cell")
            .groupBy("cell")
        )

    def search(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        results = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
        if len(query_table) and len(data_table):
            lengths = [
                pc.list_value_length(side["point"]).to_numpy()
                for side in (query_table, data_table)
            ]
            dim = np.concatenate(lengths).max()
            trees = [
                (CoverTree(points), ids)
                for points, ids in _iter_blocks(data_table, dim, block_size)
            ]
            for block in _iter_blocks(query_table, dim, block_size):
                searcher = DualTreeSearch(*block, min(k, len(data_table)))
                for tree, ids in trees:
                    searcher.visit(tree, ids)
                results.append(searcher.matches())
        return pa.table(list(np.hstack(results)), names=list(_MATCH_COLUMNS))

    matches = (
        partition_and_replicate(queries, "query_part", "data_part")
        .cogroup(partition_and_replicate(candidates, "data_part", "query_part"))
        .applyInArrow(search, ", ".join(f"{name} long" for name in _MATCH_COLUMNS))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _part_count(vectors: DataFrame) -> int:
    part_bytes = int(
        vectors.sparkSession.conf.get(PART_SETTING, str(DEFAULT_PART_BYTES))
    )
    num_longs = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    return math.ceil(8 * num_longs / part_bytes)


def _iter_blocks(
    table: pa.Table, dim: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the points, zero-padded to `dim` dimensions, and ids of each block of `size` rows."""
    for offset in range(0, len(table), size):
        block = table.slice(offset, size)
        points = np.zeros((len(block), dim), np.int64)
        lengths = pc.list_value_length(block["point"]).to_numpy()
        points[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
            block["point"]
        ).to_numpy()
        yield points, block["id"].to_numpy()

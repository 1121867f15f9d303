"""Graph algorithms that converge in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.joins import salted_join, union_all
from boletim.session import materialize


def find_roots(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Follow `node` to `parent` edges to each root, returning `node`, `root` and `depth`.

    Within a `group_cols` group, a node has at most one parent and a root has none. Nodes that lead
    into a cycle are omitted. Uses pointer jumping: each iteration doubles the distance covered and
    rewrites only unresolved nodes. If an iteration resolves none, the rest can never be resolved.
    """
    pending = materialize(
        edges.select(*group_cols, "node", "parent", F.lit(1).alias("depth"))
    )
    pending = pending.withColumn("is_done", F.lit(False))
    resolved = [pending.limit(0)]
    pending_count = pending.count()
    previous_count = None
    while pending_count not in (0, previous_count):
        next_hops = union_all([pending, *resolved]).select(
            *group_cols,
            F.col("node").alias("parent"),
            F.struct("parent", "depth", "is_done").alias("onward"),
        )
        updated = materialize(
            salted_join(
                pending, next_hops, [*group_cols, "parent"], "left", pending_count
            ).select(
                *group_cols,
                "node",
                F.coalesce("onward.parent", "parent").alias("parent"),
                (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
                F.coalesce("onward.is_done", F.lit(True)).alias("is_done"),
            )
        )
        resolved.append(updated.filter("is_done"))
        pending = updated.filter("NOT is_done")
        pending_count, previous_count = pending.count(), pending_count
    return union_all(resolved).select(
        *group_cols, "node", F.col("parent").alias("root"), "depth"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and its connected `component` for a two-column undirected edge list.

    Each component is labelled with one of its nodes; nodes with only self-loops are omitted. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the smallest hash, so the graph shrinks by a constant factor per iteration.
    """
    edges = _deduplicate_edges(edge_list.toDF("a", "b"))
    mappings: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        hashes = (
            F.expr(f"struct(xxhash64({col}, {len(mappings)}), {col} AS node)")
            for col in "ab"
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min(F.least(*hashes))["node"].alias("component")
            )
        )
        mappings.append((mapping, 2 * edge_count))
        partly_relabelled = materialize(_relabel(edges, "a", mapping, edge_count))
        edges = _deduplicate_edges(
            _relabel(partly_relabelled, "b", mapping, edge_count)
        )
    labels = mappings.pop()[0] if mappings else edges.toDF("node", "component")
    for mapping, max_nodes in reversed(mappings):
        labels = _relabel(mapping, "component", labels, max_nodes)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(ordered.toDF("a", "b").distinct())


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, row_count: int
) -> DataFrame:
    joined = salted_join(df, labels.toDF(column, "_label"), [column], "left", row_count)
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)

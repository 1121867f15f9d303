"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled once per epoch. A document's virtual finish time
is its queue's cumulative word count divided by the source's target. The queues are merged by
finish time and truncated at the word budget, so the source proportions hold both overall and in
any contiguous range of the mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.frames import (
    broadcast_if_small,
    get_columns,
    select_document_texts,
    join_lookup,
    deduplicate_by_id,
)
from boletim.operators.ordering import with_running_total
from boletim.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources: document statistics and a sampling schedule.

    `documents` has one row per `doc_id`, with its `size`, `source_size` and its source's `target`.
    `schedule` has one row each time a document is sampled: `doc_id`, a zero-based `epoch`, `size`,
    and `start`, its word offset in the mix.
    """

    documents: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return `documents` with a `taken` column: the total words sampled from each document."""
        sampled_words = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken")
        )
        return self.documents.join(sampled_words, "doc_id", "left").fillna(0, "taken")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs`, with all columns, once for every time it is sampled."""
        sampled_ids = broadcast_if_small(materialize(self.schedule.select("doc_id")))
        return (
            deduplicate_by_id(docs)
            .join(sampled_ids, "doc_id")
            .select(get_columns(docs))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample documents (`doc_id`, `text`, `source`) up to `share` times their total word count.

    `weights` is either a mapping from source to weight (missing sources get 0) or a list that is
    cycled over the sources in code point order. Each source's target is capped at `max_epochs`
    times its word count, and the excess is redistributed to the others by weight. Documents are
    never split, so a source misses its target by less than one document. The result is
    deterministic for a given `seed`, regardless of partitioning.

    A null source is treated as a separate source and sorts last. Texts are never truncated, and
    null or blank texts are never sampled. Ties in finish time go to the smaller id. Rows with a
    null id are dropped, rows are deduplicated by id (see `deduplicate_by_id`), other columns are
    ignored, and empty input produces an empty mix.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "Weights and `share` must not be negative, nor `max_epochs` below 1."
        )
    word_count = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    queue_key = F.expr(
        "struct(source IS NULL AS is_null, string(source) AS source) AS queue"
    )
    doc_sizes = materialize(
        select_document_texts(docs, "source").select("doc_id", queue_key, word_count)
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(source_sizes, weights))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = _allocate_budget(sources, budget, max_epochs).alias("target")
    targets = sources.select("queue", "source_size", target)
    documents = materialize(join_lookup(doc_sizes, targets, ["queue"]))
    return Mix(documents.drop("queue"), _build_schedule(documents, budget, seed))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(source_weights)), F.lit(list(source_weights.values()))
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), "queue.source"
        )
        weight = F.when(F.col("queue.is_null"), weights.get(None, 0)).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_running_total(
        sources.withColumn("one", F.lit(1)), [], ["queue"], "one"
    )
    weight_index = ((F.col("running_total") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_index)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target by water-filling, capped at `max_epochs` times its size."""
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return F.least(max_words, weight * words_per_weight)
        words_per_weight = (budget - capped_words) / uncapped_weight


def _build_schedule(documents: DataFrame, budget: float, seed: int) -> DataFrame:
    """Order the shuffled documents by virtual finish time and truncate at the budget.

    Both running totals are range-partitioned, so a large source is split across tasks.
    """
    num_epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    shuffled = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode_outer(F.sequence(F.lit(0), num_epochs - 1)))
        .withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    )
    start = F.col("running_total") - F.col("size")
    finish_times = (
        with_running_total(shuffled, ["queue"], ["epoch", "draw", "doc_id"], "size")
        .filter(start < F.col("target"))
        .select("doc_id", "epoch", "size", F.expr("running_total / target AS finish"))
    )
    merged = with_running_total(finish_times, [], ["finish", "doc_id", "epoch"], "size")
    within_budget = merged.filter(F.col("running_total") <= budget)
    return within_budget.select("doc_id", "epoch", "size", start.alias("start"))

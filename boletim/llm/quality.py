"""Filter low-quality documents by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.frames import (
    broadcast_if_small,
    select_document_texts,
    join_lookup,
    exclude_documents,
)
from boletim.llm.kneser_ney import KneserNeyModel
from boletim.session import materialize

# A byte n-gram model has too little context to detect repeated words. To penalize them, when a word
# is followed by two repeats, replace the space after it with a control character rare in prose.
REPEATED_WORD_PATTERN = r"(?<!\S)(\S++) (?=\1 \1(?!\S))"
REPEATED_WORD_REPLACEMENT = "$1\x1f"


@dataclass(frozen=True)
class QualityRule:
    """Settings for the perplexity filter.

    Each language's threshold is `tolerance` times the `quantile` of its trusted texts' perplexity.
    A document may exceed it by `allowance_bits` in total, since one rare word can skew the score
    of a very short text. One in `held_out` trusted texts is held out to calibrate the thresholds
    on unseen text. The rest train the model, using n-grams of `order` bytes.
    """

    quantile: float = 0.9
    tolerance: float = 1.5
    allowance_bits: float = 32
    held_out: int = 4
    order: int = 5


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Score documents (`doc_id`, `text`, `lang`) with a model trained on those in `trusted_ids`.

    Returns `doc_id`, `lang`, `perplexity`, the language's `max_perplexity`, and `keep`; the
    threshold is inclusive. A language with no held-out texts falls back to the median of its
    documents, plus the margin between quantile and median in the other languages' held-out texts.
    Low-quality documents cannot determine that threshold as long as they make up less than half
    of the language. A null language is treated as a separate language. With no trusted texts, all
    texts get the same score.

    Null or empty texts are always rejected, and texts are never truncated. Rows with a null id are
    dropped, rows are deduplicated by id (see `deduplicate_by_id`), other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_document_texts(docs, "lang")
    marked_texts = texts.withColumn(
        "text",
        F.regexp_replace("text", REPEATED_WORD_PATTERN, REPEATED_WORD_REPLACEMENT),
    )
    is_held_out = (
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(rule.held_out)) == 0
    )
    splits = materialize(
        trusted_ids.select("doc_id", is_held_out.alias("is_held_out")).distinct()
    )
    train_ids = broadcast_if_small(splits.filter("NOT is_held_out"))
    model = KneserNeyModel.train(
        marked_texts.join(train_ids, "doc_id", "left_semi"), rule.order
    )

    languages = texts.select("doc_id", "lang", F.struct("lang").alias("language"))
    scores = materialize(
        model.perplexities(marked_texts)
        .join(languages, "doc_id")
        .join(splits, "doc_id", "left")
    )
    thresholds = _compute_perplexity_limits(scores, rule)
    excess_bits = F.expr("(n_bytes + 1) * log2(perplexity / max_perplexity)")
    keep = ((F.col("n_bytes") > 0) & (excess_bits <= rule.allowance_bits)).alias("keep")
    scores_with_thresholds = join_lookup(scores, thresholds, ["language"])
    return scores_with_thresholds.select(
        "doc_id", "lang", "perplexity", "max_perplexity", keep
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Drop the documents that `classify_quality` rejects, preserving all columns."""
    return exclude_documents(
        docs, classify_quality(docs, trusted_ids, rule).filter("NOT keep")
    )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good `quality` and not labelled `toxic`."""
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def _compute_perplexity_limits(scores: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute the `max_perplexity` threshold for each language.

    Log perplexity is rounded to 0.001 bits, so the exact quantile tracks few distinct values
    regardless of how many documents a language has.
    """
    bits = F.round(F.log2("perplexity"), 3)
    held_out_bits = F.when(F.col("is_held_out"), bits)
    non_empty_bits = F.when(F.col("n_bytes") > 0, bits)
    language_stats = materialize(
        scores.groupBy("language").agg(
            F.percentile(held_out_bits, rule.quantile).alias("trusted_quantile"),
            F.median(held_out_bits).alias("trusted_median"),
            F.coalesce(F.median(non_empty_bits), F.max(bits)).alias("median"),
        )
    )
    margin = (
        language_stats.selectExpr("median(trusted_quantile - trusted_median)").first()[
            0
        ]
        or 0.0
    )
    baseline_bits = F.coalesce("trusted_quantile", F.col("median") + margin)
    threshold = rule.tolerance * F.pow(F.lit(2.0), baseline_bits)
    return language_stats.select("language", threshold.alias("max_perplexity"))

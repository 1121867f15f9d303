"""Detect benchmark text in documents with a prefix-filtered set join, in pure Spark SQL.

A document can contain a window of a benchmark item only if it has all the window's shingles. With
shingles ordered rarest first, the prefix filter therefore needs only the first one. Documents are
joined on that shingle, length and position filters drop the spans where the window cannot fit, and
the remaining candidate spans are verified by exact comparison.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.frames import (
    broadcast_if_small,
    select_document_texts,
    join_lookup,
    exclude_documents,
)
from boletim.operators.joins import salted_join
from boletim.session import materialize

# Digits, the letters a to z, and all non-ASCII characters.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]++"
SHINGLE_WORDS = 5
MAX_FILTER_CELLS = 1 << 22


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with the `benchmark` items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or all of a shorter item; A to Z are
    lower-cased. A document word is a hit if it lies in any occurrence of a window. Returns
    `doc_id`, `n_words`, `n_hit`, the sorted `item_ids` as strings, and `contaminated`, which is
    true if there are hits and they make up at least `min_percent` percent of the words.

    Null text has no words, and long texts are never truncated. Documents with a null id are
    dropped, and the rest are deduplicated (see `deduplicate_by_id`). Duplicate item ids are listed
    once, and items with a null id produce hits but are not listed. Other columns are ignored. Empty
    `docs` gives no rows, and an empty `benchmark` gives no hits.
    """
    if window_words < 1:
        raise ValueError("`window_words` must be at least 1.")
    texts = select_document_texts(docs)
    windows = materialize(_build_windows(benchmark, window_words))
    shingles = materialize(_build_window_shingles(windows))
    matches = materialize(_find_shingle_matches(texts, shingles))
    candidate_spans = materialize(
        _find_candidate_spans(matches, _select_rarest_shingles(shingles, matches))
    )

    word_counts = matches.select("doc_id", "n_words").distinct()
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return word_counts.join(
        _verify_candidates(texts, candidate_spans, windows), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents flagged by `compute_benchmark_overlap`, preserving all columns."""
    overlap = compute_benchmark_overlap(docs, benchmark, window_words, min_percent)
    return exclude_documents(docs, overlap.filter("contaminated"))


def _extract_words() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII-only text, `lower` is equivalent and much faster.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        lowered
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0).alias("words")


def _shingle_hash() -> Column:
    """Hash `width` elements of `words` starting at index `at`. Collisions only add candidates."""
    start, width = F.col("at"), F.col("width")
    shingle_words = (
        F.when(width > offset, F.get("words", start + offset))
        for offset in range(SHINGLE_WORDS)
    )
    return F.xxhash64(*shingle_words).alias("shingle")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _extract_words()).filter(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    passage = F.array_join(F.slice("words", F.col("start"), window_words), " ").alias(
        "passage"
    )
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", passage)
        .distinct()
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    return (
        windows.select("passage")
        .distinct()
        .withColumn("words", F.split("passage", " "))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
        )
        .select(
            "passage", "length", "width", F.col("at").alias("lead"), _shingle_hash()
        )
    )


def _find_shingle_matches(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find possible benchmark shingle matches, keeping at least one row per document for `n_words`.

    A Bloom filter of bounded size drops the corpus's other shingles before any shuffle, however
    large the benchmark. Each shingle sets three bits of one 64-bit cell.
    """
    widths, shingle_count = shingles.agg(F.collect_set("width"), F.count("*")).first()
    cell = F.pmod(
        F.shiftright("shingle", 18), min(4 * shingle_count + 1, MAX_FILTER_CELLS)
    ).alias("cell")
    bits = F.expr(
        " | ".join(f"(1L << int(shingle >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = shingles.groupBy(cell).agg(F.bit_or(bits).alias("set_bits"))
    might_contain = F.col("set_bits").bitwiseAND(bits) == bits
    return (
        texts.select("doc_id", _extract_words())
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .withColumn("width", F.explode(F.lit(sorted(widths) or [SHINGLE_WORDS])))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "at",
            _shingle_hash(),
        )
        .select("*", cell)
        .join(F.broadcast(bloom_filter), "cell", "left")
        .filter(might_contain | (F.zeroifnull("at") == 0))
        .select(
            "doc_id",
            "n_words",
            "at",
            F.when(might_contain, F.col("shingle")).alias("shingle"),
        )
    )


def _select_rarest_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest shingle in the corpus, with its word offset and window length."""
    frequencies = materialize(matches.groupBy("shingle").count())
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "shingle", "lead")
    with_frequencies = join_lookup(shingles, frequencies, ["shingle"], "left")
    rarest = with_frequencies.groupBy("passage", "length").agg(
        F.min(sort_key).alias("rarest")
    )
    return materialize(
        rarest.select("rarest.shingle", "rarest.lead", "length").distinct()
    )


def _find_candidate_spans(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's spans that match a window's prefix shingle and are within bounds."""
    start = (F.col("at") - F.col("lead")).alias("start")
    return (
        join_lookup(matches, prefixes, ["shingle"])
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(start, "length")).alias("places"))
    )


def _verify_candidates(
    texts: DataFrame, candidate_spans: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the hit count and item ids of each document with a span that equals a window."""
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    candidate_passages = materialize(
        texts.join(
            broadcast_if_small(candidate_spans.select("doc_id")), "doc_id", "left_semi"
        )
        .join(candidate_spans, "doc_id")
        .select("doc_id", "places", _extract_words())
        .select("doc_id", "words", F.inline_outer("places"))
        .select("doc_id", "start", "length", passage.alias("passage"))
    )
    hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return (
        salted_join(
            candidate_passages,
            windows,
            ["passage"],
            row_count=candidate_passages.count(),
        )
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(hit_positions)))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )

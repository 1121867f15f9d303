"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm import arrays
from boletim.llm.frames import select_document_texts, join_lookup, exclude_documents
from boletim.llm.gray_index import find_near_duplicate_edges
from boletim.operators.graph import connected_components
from boletim.session import materialize

SHINGLE_SEED = 42

_BATCH_BYTES = 1 << 19
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
).lower()


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the minimum id in its group.

    Documents share an edge if the Hamming distance between their fingerprints is at most
    `max_distance`, and groups are the connected components. Identical fingerprints are indexed
    only once.

    Null or blank texts have fingerprint zero, which is matched like any other, and texts are never
    truncated. Rows with a null id are dropped, rows are deduplicated by id (see
    `deduplicate_by_id`), other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("holders")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))
    edges = find_near_duplicate_edges(
        distinct.select(F.col("fingerprint").alias("code")), max_distance
    )
    labels = connected_components(edges).toDF("fingerprint", "label")
    # Most documents are singletons and need no component label.
    grouped = materialize(
        distinct.join(labels, "fingerprint", "left")
        .filter("label IS NOT NULL OR holders > 1")
        .selectExpr("fingerprint", "coalesce(label, fingerprint) AS label", "first_id")
    )
    min_ids = materialize(
        grouped.groupBy("label").agg(F.min("first_id").alias("least_id"))
    )
    groups = materialize(
        join_lookup(grouped, min_ids, ["label"]).select("fingerprint", "least_id")
    )
    assignments = join_lookup(fingerprints, groups, ["fingerprint"], "left")
    return assignments.selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each SimHash group, preserving all columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's `fingerprint`: the bits set in over half its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is `shingle_words`
    words joined by spaces, or all the words of a shorter text. Repeated shingles count each time.
    """
    if shingle_words < 1:
        raise ValueError("`shingle_words` must be at least 1.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _BATCH_BYTES):
            bits = _majority_bits(*_shingle_hashes(batch["text"], shingle_words))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)}
            )

    return select_document_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text."""
    data, offsets = arrays.flatten_text_bytes(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets[1:],
        _SPACE,
    )
    is_space = data == _SPACE
    is_word_end = is_space & ~np.roll(is_space, 1)
    first_word_indices = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    # Collapse whitespace so that every word is followed by exactly one space.
    data = data[is_word_end | ~is_space]
    word_starts = np.append(0, np.flatnonzero(data == _SPACE) + 1)
    word_counts = np.diff(first_word_indices)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    start_indices = arrays.ranges(first_word_indices[:-1], shingle_counts)
    starts = word_starts[start_indices]
    ends = word_starts[start_indices + widths.repeat(shingle_counts)] - 1
    return arrays.digests(data, starts, ends, SHINGLE_SEED), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    result = np.zeros(len(counts), np.uint64)
    non_empty = np.flatnonzero(counts)
    starts = arrays.lengths_to_offsets(counts)[non_empty]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        result[non_empty[2 * votes > counts[non_empty]]] |= np.uint64(1 << bit)
    return result

"""Deduplicate passages using content-defined chunking.

Chunk boundaries are placed at local minima of the gear hash. Each boundary depends only on the
surrounding bytes (its context), so an insertion affects only nearby boundaries. Duplicates need not
align with boundaries, so they are matched using sliding windows of the minimum passage length:

1. Windows whose first complete context belongs to the same boundary form a region (or "stretch"):
   a chunk plus surrounding bytes. A window with no complete context is its own region and context.
2. Identical windows have identical contexts, so a region with a unique context has no duplicates.
   A region identical to one in an earlier document is removed entirely.
3. The remaining regions, mostly at the edges of duplicate passages, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm import arrays
from boletim.llm.frames import select_document_texts, lean_steps
from boletim.llm.packing import PACKED_SCHEMA, unpack
from boletim.llm.passages import (
    COPY,
    HASHED_DTYPE,
    CLASSIFIED_DTYPE,
    OPEN,
    BucketPlan,
    DocumentBatch,
    plan_buckets,
    remove_passages,
    mark_duplicates,
)
from boletim.operators.joins import union_all
from boletim.session import materialize

# The 32-bit rolling hash is `(hash << 2) + GEAR[byte]`, so it depends only on the last 16 bytes.
GEAR = arrays.BYTE_HASHES.astype(np.uint32)
GEAR_SHIFT = 2
GEAR_WINDOW = 16

_STRIP_BYTES = 1 << 16
_RANGES_PER_BATCH = 1 << 19
_NO_CUT = np.iinfo(np.uint32).max

# Extra `verdict` value for candidate duplicates: regions whose context occurs in another document.
_SHARED = 3
# Contexts with more regions than this are redistributed as windows, even within a single document.
_HOT_KEY_THRESHOLD = 256


def remove_repeated_chunks(
    docs_df: DataFrame, min_bytes: int = 100, radius: int = 16
) -> DataFrame:
    """Remove every passage of at least `min_bytes` that also appears in an earlier document.

    Earlier means a smaller `doc_id`; duplicates within a document are kept. Passages are aligned to
    character boundaries and removed in full. The defaults cover all passages of over 50 words,
    regardless of word length, while keeping common phrases. Chunks average `2 * radius + 1` bytes;
    their size does not affect the result. Passages are considered equal if 96 hash bits match.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans` as UTF-8 offsets, and the
    remaining `text`. Null text is treated as empty, and texts of any length are chunked in full.
    Rows with a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_id`).
    Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1 or radius < 1:
        raise ValueError("`min_bytes` and `radius` must be at least 1.")
    texts_df = select_document_texts(docs_df)
    buckets = plan_buckets(texts_df)
    deduplicator = _ChunkDeduplicator(min_bytes, radius, buckets)
    hashed_df = texts_df.mapInArrow(deduplicator.hash_stretches, PACKED_SCHEMA)
    with lean_steps(docs_df.sparkSession):
        classified_df = materialize(
            buckets.each(
                hashed_df, deduplicator.screen, f"{PACKED_SCHEMA}, verdict long"
            )
        )

    def filter_regions(verdict: int) -> DataFrame:
        return classified_df.filter(F.col("verdict") == verdict).drop("verdict")

    windows_df = buckets.with_texts(
        texts_df, filter_regions(_SHARED), deduplicator.hash_windows
    )
    duplicates_df = union_all(
        [filter_regions(COPY), buckets.each(windows_df, buckets.screen)]
    )
    deduplicated_df = remove_passages(texts_df, duplicates_df, buckets)
    return deduplicated_df.withColumn("text", F.col("kept").cast("string")).drop("kept")


@dataclass(frozen=True)
class _ChunkDeduplicator:
    """Executor-side deduplication steps, listed in execution order."""

    window: int
    radius: int
    buckets: BucketPlan

    def hash_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash regions and bucket them by context. Each batch sends few rows even for a hot key."""
        for batch in arrays.rebatch_by_text_size(batches, self.buckets.size):
            doc_batch = DocumentBatch.of(batch)
            regions, contexts = self._stretches(doc_batch)
            for offset in range(0, regions.shape[1], _RANGES_PER_BATCH):
                batch_slice = slice(offset, offset + _RANGES_PER_BATCH)
                keys = arrays.digests(doc_batch.data, *contexts[:, batch_slice], seed=1)
                records = doc_batch.hashed(
                    *_expand_to_char_boundaries(doc_batch, *regions[:, batch_slice]),
                    keys,
                )
                representatives = _mark_duplicates(keys, records)
                route_by_key = records["verdict"] == OPEN
                route_by_key[representatives] = True
                yield from self.buckets.to_keys(
                    records, keys, route_by_key
                ).to_batches()

    def screen(self, rows: pa.Table) -> pa.Table:
        """Classify regions and route duplicates and candidates back to their documents."""
        records = unpack(rows, HASHED_DTYPE)
        _mark_duplicates(records["key"], records)

        def pack_with_verdict(verdict: int) -> pa.Table:
            packed = self.buckets.to_documents(records[records["verdict"] == verdict])
            return packed.append_column("verdict", [np.full(len(packed), verdict)])

        return pa.concat_tables([pack_with_verdict(COPY), pack_with_verdict(_SHARED)])

    def hash_windows(self, doc_batch: DocumentBatch, rows: pa.Table) -> pa.Table:
        """Hash and bucket the sliding window at each byte offset of the candidate regions."""
        candidates = unpack(rows, CLASSIFIED_DTYPE)
        batches = np.array_split(
            candidates, len(candidates) * self.window // _RANGES_PER_BATCH + 1
        )
        window_starts = (
            arrays.ranges(doc_batch.locate(batch), batch["length"] - self.window + 1)
            for batch in batches
        )
        windows = (
            _expand_to_char_boundaries(doc_batch, starts, starts + self.window)
            for starts in window_starts
        )
        return pa.concat_tables(
            self.buckets.submit(doc_batch, *bounds) for bounds in windows
        )

    def _stretches(self, doc_batch: DocumentBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the regions and of their contexts."""
        offsets, window = doc_batch.offsets, self.window
        lookback = min(self.radius + max(GEAR_WINDOW, self.radius), window)
        lookahead = self.radius + 1
        bounds = find_chunk_boundaries(doc_batch.data, offsets, self.radius)
        doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        chunk_ends = bounds[1:]
        # Select windows that start after the previous context starts, but no later than this one.
        first_starts = np.maximum(bounds[:-1] - lookback + 1, offsets[doc_indices])
        stops = np.maximum(
            np.minimum(chunk_ends - lookback, offsets[doc_indices + 1] - window) + 1,
            first_starts,
        )
        # In a long chunk, the earliest windows end before the context does.
        starts = np.clip(chunk_ends + lookahead - window, first_starts, stops)
        standalone_starts = arrays.ranges(first_starts, starts - first_starts)
        standalone_windows = [standalone_starts, standalone_starts + window]
        has_windows = starts < stops
        regions = [starts[has_windows], stops[has_windows] + window - 1]
        contexts = [
            chunk_ends[has_windows] - lookback,
            chunk_ends[has_windows] + lookahead,
        ]
        return np.hstack([regions, standalone_windows]), np.hstack(
            [contexts, standalone_windows]
        )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash at each byte, doubling the bytes covered on each pass."""
    hashes, covered = GEAR[data], 1
    while covered < GEAR_WINDOW:
        hashes[covered:] += hashes[:-covered] << (GEAR_SHIFT * covered)
        covered *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return chunk boundaries, including the text `offsets`, without splitting any character."""
    # Disallow boundaries near the start of a text so the preceding text cannot affect them.
    prefix_lengths = np.minimum(np.diff(offsets), max(GEAR_WINDOW, radius))
    can_split = data & 0xC0 != 0x80
    can_split[arrays.ranges(offsets[:-1], prefix_lengths)] = False
    boundaries = [offsets]
    margin = GEAR_WINDOW + radius
    for start in range(0, len(data), _STRIP_BYTES):
        block = slice(max(start - margin, 0), start + _STRIP_BYTES + margin)
        hashes = np.where(can_split[block], gear_hashes(data[block]), _NO_CUT)
        padded = np.pad(hashes, radius, constant_values=_NO_CUT)
        is_local_min = can_split[block] & (
            hashes == arrays.sliding_minimum(padded, 2 * radius + 1)
        )
        positions = block.start + np.flatnonzero(is_local_min)
        boundaries.append(
            positions[(positions >= start) & (positions < start + _STRIP_BYTES)]
        )
    sorted_boundaries = np.sort(np.concatenate(boundaries))
    return sorted_boundaries[arrays.find_runs(sorted_boundaries)[0]]


def _mark_duplicates(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Mark duplicate and candidate regions. Return one non-duplicate row index per repeated key."""
    originals = mark_duplicates(keys, records)
    run_starts, run_lengths = arrays.find_runs(keys[originals])
    doc_ids = records["doc_id"][originals]
    verdicts = records["verdict"]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    is_shared |= (np.maximum.reduceat(verdicts[originals], run_starts) == _SHARED) | (
        run_lengths > _HOT_KEY_THRESHOLD
    )
    verdicts[originals[is_shared.repeat(run_lengths)]] = _SHARED
    return originals[run_starts]


def _expand_to_char_boundaries(
    doc_batch: DocumentBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand byte ranges by up to three bytes at each end to align with UTF-8 characters."""
    is_continuation = np.append(doc_batch.data & 0xC0 == 0x80, False)
    is_continuation[doc_batch.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends

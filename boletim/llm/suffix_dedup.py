"""Exact substring deduplication across documents using suffix arrays.

The suffix array of a whole corpus does not fit in one task, so it is built in small partitions:

1. Each text window is keyed by its anchor (minimizer), the substring with the minimum hash. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a fragment.
2. Fragments are prefiltered by hash, without their text. A fragment with a unique anchor contains
   no duplicates. Among identical fragments, only the earliest document's is sorted, and the rest
   are marked for removal.
3. One suffix array is built over each anchor's remaining fragments, making equal windows adjacent.
4. A hot anchor, with too many fragments for one array, is repartitioned by whole window. Each group
   then contains only identical windows, which are deduplicated by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm import arrays
from boletim.llm.frames import select_document_texts, lean_steps
from boletim.llm.packing import PACKED_SCHEMA, pack, unpack
from boletim.llm.passages import (
    COPY,
    HASHED_DTYPE,
    OPEN,
    PASSAGE_DTYPE,
    BucketPlan,
    DocumentBatch,
    cast_records,
    plan_buckets,
    remove_passages,
    mark_duplicates,
)
from boletim.llm.suffix_sorting import build_suffix_arrays
from boletim.operators.joins import union_all
from boletim.session import materialize

_ANCHORED_DTYPE = np.dtype([*PASSAGE_DTYPE.descr, ("bucket", "u4"), ("key", "u4")])
# Additional verdicts: the anchor also occurs in another document (_SHARED) or is hot (_CROWDED).
_SHARED, _CROWDED = 3, 4
_PACKED_VERDICT_SCHEMA = f"{PACKED_SCHEMA}, verdict long"

# Text is hashed in chunks that fit in the CPU cache, and sorted in somewhat larger batches.
_STRIP_BYTES = 1 << 15
_BATCH_BYTES = 1 << 19

# Rolling hash base: the odd integer closest to 2^64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15


def remove_repeated_strings(
    docs: DataFrame, length: int = 50, crowd: int = 256
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in an earlier document.

    Earlier means a smaller `doc_id`. Matches are found in the original input, may overlap, and
    never span documents; repeats within a single document are kept. `crowd` is the maximum number
    of fragments per suffix array and does not affect the result. Fragments are considered
    identical if 96 hash bits match.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes, which may
    be split mid-character. Null texts are treated as empty, and texts are never truncated. Rows
    with a null id are dropped, rows are deduplicated by id (see `deduplicate_by_id`), other
    columns are ignored, and empty input produces empty output.
    """
    if length < 1 or crowd < 1:
        raise ValueError("`length` and `crowd` must be at least 1.")
    texts = select_document_texts(docs)
    buckets = plan_buckets(texts)
    deduplicator = _SubstringDeduplicator(length, crowd, buckets)
    hashed = texts.mapInArrow(deduplicator.hash_fragments, PACKED_SCHEMA)
    with lean_steps(docs.sparkSession):
        classified = materialize(
            buckets.each(hashed, deduplicator.screen, _PACKED_VERDICT_SCHEMA)
        )

    def select_fragments(verdict: int) -> DataFrame:
        return classified.filter(F.col("verdict") == verdict).drop("verdict")

    # Sorting handles far fewer bytes than prefiltering but costs more per byte, so repartition.
    size_ratio = deduplicator.with_text.itemsize / _ANCHORED_DTYPE.itemsize
    sort_buckets = plan_buckets(
        select_fragments(_SHARED), F.octet_length("records") * size_ratio, per_task=1
    )
    shared = buckets.with_texts(
        texts,
        select_fragments(_SHARED),
        partial(deduplicator.attach_text, sort_buckets),
    )
    windows = buckets.with_texts(
        texts, select_fragments(_CROWDED), deduplicator.hash_windows
    )
    suffix_matches = sort_buckets.each(shared, deduplicator.sort_fragments)
    hot_anchor_matches = buckets.each(windows, buckets.screen)
    return remove_passages(
        texts,
        union_all([select_fragments(COPY), suffix_matches, hot_anchor_matches]),
        buckets,
    )


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """The executor-side steps of substring deduplication, in execution order."""

    window: int
    crowd: int
    buckets: BucketPlan

    @property
    def anchor_choices(self) -> int:
        """The number of candidate anchors per window, also the maximum windows per fragment."""
        return self.window * 3 // 8 + 1

    @property
    def with_text(self) -> np.dtype:
        max_length = self.window + self.anchor_choices - 1
        return np.dtype([*_ANCHORED_DTYPE.descr, ("text", "u1", (max_length,))])

    def hash_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Bucket fragments by anchor, or round-robin if already classified within their batch."""
        # With more batches, each may send fewer fragments per anchor to that anchor's bucket.
        batch_quota = self.buckets.size // self.anchor_choices // self.buckets.count
        for batch in arrays.rebatch_by_text_size(batches, self.buckets.size):
            doc_batch = DocumentBatch.of(batch)
            if len(doc_batch.data) < self.window:
                continue
            starts, ends, anchors = map(
                np.concatenate, zip(*self._fragments(doc_batch))
            )
            records = doc_batch.hashed(starts, ends, anchors)
            originals, run_starts, _ = _mark_duplicates_and_hot_anchors(
                anchors, records, min(self.crowd, max(batch_quota, 1))
            )
            # Still send one fragment per hot anchor, so the others in its bucket are marked hot.
            route_by_key = records["verdict"] == OPEN
            route_by_key[originals[run_starts]] = True
            yield from self.buckets.to_keys(records, anchors, route_by_key).to_batches()

    def screen(self, rows: pa.Table) -> pa.Table:
        """Classify fragments and route possible duplicates back to their documents' buckets."""
        records = unpack(rows, HASHED_DTYPE)
        originals, run_starts, sizes = _mark_duplicates_and_hot_anchors(
            records["key"], records, self.crowd
        )
        doc_ids = records["doc_id"][originals]
        verdicts = records["verdict"]
        is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
            doc_ids, run_starts
        )
        shared = originals[is_shared.repeat(sizes)]
        verdicts[shared] = np.maximum(verdicts[shared], _SHARED)

        candidates = cast_records(records[verdicts == _SHARED], _ANCHORED_DTYPE)
        candidates["bucket"] = rows["bucket"][0].as_py()
        tables_by_verdict = {
            COPY: self.buckets.to_documents(
                cast_records(records[verdicts == COPY], PASSAGE_DTYPE)
            ),
            _SHARED: self.buckets.to_documents(candidates, _ANCHORED_DTYPE),
            _CROWDED: self.buckets.to_documents(
                records[verdicts == _CROWDED], PASSAGE_DTYPE
            ),
        }
        return pa.concat_tables(
            table.append_column("verdict", [np.full(len(table), verdict)])
            for verdict, table in tables_by_verdict.items()
        )

    def attach_text(
        self, sort_buckets: BucketPlan, doc_batch: DocumentBatch, rows: pa.Table
    ) -> pa.Table:
        records = cast_records(unpack(rows, _ANCHORED_DTYPE), self.with_text)
        text, lengths = records["text"], records["length"]
        text_mask = np.arange(text.shape[1]) < lengths[:, None]
        text[text_mask] = doc_batch.data[
            arrays.ranges(doc_batch.locate(records), lengths)
        ]
        return pack(records, records["key"] % sort_buckets.count)

    def sort_fragments(self, rows: pa.Table) -> pa.Table:
        """Find duplicate windows in a bucket, batching anchors with similar fragment counts."""
        records = unpack(rows, self.with_text)
        order = np.lexsort((records["bucket"], records["key"]))
        run_starts, sizes = arrays.find_runs(
            records["key"][order], records["bucket"][order]
        )
        size_order = np.argsort(sizes)
        batch_starts, _ = arrays.find_runs(
            sizes[size_order].cumsum() * self.window // _BATCH_BYTES
        )
        duplicates = [
            self._repeated_windows(
                records.take(order[arrays.ranges(run_starts[batch], sizes[batch])])
            )
            for batch in np.split(size_order, batch_starts[1:])
        ]
        return self.buckets.to_documents(np.concatenate(duplicates))

    def hash_windows(self, doc_batch: DocumentBatch, rows: pa.Table) -> pa.Table:
        """Split hot-anchor fragments into individual windows, each keyed by its own hash."""
        hot_fragments = unpack(rows, PASSAGE_DTYPE)
        batches = np.array_split(
            hot_fragments, len(hot_fragments) * self.anchor_choices // _BATCH_BYTES + 1
        )
        window_starts = (
            arrays.ranges(doc_batch.locate(batch), batch["length"] - self.window + 1)
            for batch in batches
        )
        return pa.concat_tables(
            self.buckets.submit(doc_batch, starts, starts + self.window)
            for starts in window_starts
        )

    def _fragments(self, doc_batch: DocumentBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield fragment starts, ends and anchor hashes for each chunk of text."""
        data, offsets = doc_batch.data, doc_batch.offsets
        chunk_length = _STRIP_BYTES + self.window - 1
        num_candidates = self.anchor_choices
        compute_hashes = _rolling_hash(self.window - num_candidates + 1, chunk_length)
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        is_window_start = np.ones(len(data), bool)
        is_window_start[arrays.ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        for chunk_start in range(0, len(data) - self.window + 1, _STRIP_BYTES):
            min_hashes = arrays.sliding_minimum(
                compute_hashes(data[chunk_start : chunk_start + chunk_length]),
                num_candidates,
            )
            run_starts, counts = arrays.find_runs(
                min_hashes, is_window_start[chunk_start : chunk_start + len(min_hashes)]
            )
            is_valid = is_window_start[chunk_start + run_starts]
            run_starts = run_starts[is_valid]
            counts = counts[is_valid]
            # Periodic text produces long runs of one anchor; split them at the max fragment size.
            fragment_counts = -(-counts // num_candidates)
            starts = run_starts.repeat(
                fragment_counts
            ) + num_candidates * arrays.ranges(
                np.zeros_like(fragment_counts), fragment_counts
            )
            stops = np.minimum(
                starts + num_candidates, (run_starts + counts).repeat(fragment_counts)
            )
            # The high bits of minimum hashes are biased toward zero, so multiply to remix them.
            yield chunk_start + starts, chunk_start + stops + self.window - 1, min_hashes[
                starts
            ] * np.uint64(
                _BASE
            )

    def _repeated_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Use suffix arrays to find runs of windows that also occur in an earlier document."""
        lengths = fragments["length"].astype(np.int64)
        data = fragments["text"][
            np.arange(fragments["text"].shape[1]) < lengths[:, None]
        ]
        offsets = arrays.lengths_to_offsets(lengths)
        run_starts, _ = arrays.find_runs(fragments["key"], fragments["bucket"])
        suffixes = build_suffix_arrays(data, np.append(offsets[run_starts], len(data)))

        byte_to_fragment = np.arange(len(fragments)).repeat(lengths)
        suffixes = suffixes[
            suffixes + self.window <= offsets[byte_to_fragment[suffixes] + 1]
        ]
        windows = sliding_window_view(data, self.window)[suffixes].view(
            f"S{self.window}"
        )
        run_starts, sizes = arrays.find_runs(windows.ravel())
        doc_ids = fragments["doc_id"][byte_to_fragment[suffixes]]
        duplicates = np.sort(
            suffixes[doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(sizes)]
        )

        run_starts, sizes = arrays.find_runs(
            duplicates - np.arange(len(duplicates)), byte_to_fragment[duplicates]
        )
        fragment_indices = byte_to_fragment[duplicates[run_starts]]
        passages = cast_records(fragments.take(fragment_indices), PASSAGE_DTYPE)
        passages["start"] += duplicates[run_starts] - offsets[fragment_indices]
        passages["length"] = sizes + self.window - 1
        return passages


def _mark_duplicates_and_hot_anchors(
    anchors: np.ndarray, records: np.ndarray, crowd: int
) -> tuple[np.ndarray, ...]:
    """Mark duplicate fragments as `COPY` and the remaining fragments of hot anchors as `_CROWDED`.

    Returns the indices of non-`COPY` records whose anchor is not unique, and the start and size
    of each anchor's run within those indices.
    """
    originals = mark_duplicates(anchors, records)
    run_starts, sizes = arrays.find_runs(anchors[originals])
    verdicts = np.maximum.reduceat(records["verdict"][originals], run_starts)
    verdicts[sizes > crowd] = _CROWDED
    records["verdict"][originals] = verdicts.repeat(sizes)
    return originals, run_starts, sizes


def _rolling_hash(width: int, max_length: int) -> Callable[[np.ndarray], np.ndarray]:
    """Build a polynomial rolling hash over `width`-byte windows, using prefix sum differences."""
    powers = np.full(max_length, _BASE, np.uint64).cumprod()
    inverses = np.full(max_length, pow(_BASE, -1, 1 << 64), np.uint64).cumprod()

    def compute_hashes(data: np.ndarray) -> np.ndarray:
        terms = arrays.BYTE_HASHES.take(data) * powers[: len(data)]
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
            : len(prefix_sums) - width
        ]

    return compute_hashes

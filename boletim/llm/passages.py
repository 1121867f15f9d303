"""Find duplicate passages (byte ranges of documents) and remove them from the texts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from boletim.llm.arrays import (
    ROW_BYTES,
    split_at_offsets,
    digests,
    lengths_to_offsets,
    find_runs,
    flatten_text_bytes,
)
from boletim.llm.frames import cap_task_count
from boletim.llm.packing import PACKED_SCHEMA, pack, unpack
from boletim.session import get_parallelism

BUCKET_SETTING = "spark.boletim.llm.bucketBytes"
DEFAULT_BUCKET_BYTES = 4 << 20
BUCKETS_PER_TASK = 4

PASSAGE_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("length", "i4")])
CLASSIFIED_DTYPE = np.dtype([*PASSAGE_DTYPE.descr, ("digest", "u8"), ("verdict", "u1")])
HASHED_DTYPE = np.dtype([*CLASSIFIED_DTYPE.descr, ("key", "u4")])

# COPY marks a duplicate of a passage in an earlier document. TWIN marks a duplicate of a passage in
# the same document, and is removed only if that passage is removed.
OPEN, COPY, TWIN = range(3)

# Lehmer generator multiplier and modulus, for a hash that is identical in Spark and NumPy.
_SCRAMBLE, _PRIME = 950_706_376, 2**31 - 1

_REMOVAL_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long,"
    " spans array<struct<start: long, end: long>>, kept binary"
)


@dataclass(frozen=True)
class BucketPlan:
    """A partitioning of a corpus into `count` buckets, each sized for `size` bytes of text.

    Buckets are assigned to `tasks` round-robin, since hash partitioning would cause skew.
    """

    count: int
    size: int
    tasks: int

    def of_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to buckets by their high 32 bits, so records only need to store the low 32."""
        return (hashes >> 32).astype(np.int64) % self.count

    def of_documents(self, doc_ids: np.ndarray) -> np.ndarray:
        return doc_ids % _PRIME * _SCRAMBLE % _PRIME % self.count

    def to_documents(
        self, records: np.ndarray, dtype: np.dtype = CLASSIFIED_DTYPE
    ) -> pa.Table:
        """Cast records to `dtype` and pack them, bucketed by `doc_id`."""
        return pack(cast_records(records, dtype), self.of_documents(records["doc_id"]))

    def to_keys(
        self, records: np.ndarray, keys: np.ndarray, route_by_key: np.ndarray
    ) -> pa.Table:
        """Pack `HASHED_DTYPE` records, bucketed by key where `route_by_key` is true.

        The rest are already classified and only pass through, so their unneeded hashes are zeroed
        and they are distributed round-robin.
        """
        records["key"][~route_by_key] = 0
        records["digest"][~route_by_key & (records["verdict"] != TWIN)] = 0
        round_robin = (
            self.of_documents(records["doc_id"][:1]) + np.arange(len(records))
        ) % self.count
        return pack(records, np.where(route_by_key, self.of_hashes(keys), round_robin))

    def submit(
        self, doc_batch: DocumentBatch, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Hash and pack byte ranges of a document batch for `screen`.

        Each distinct passage is sent to its key's bucket only once, however often it occurs.
        """
        keys = digests(doc_batch.data, starts, ends, seed=1)
        records = doc_batch.hashed(starts, ends, keys)
        originals = mark_duplicates(keys, records)
        run_starts, _ = find_runs(keys[originals], records["digest"][originals])
        records["verdict"][np.delete(originals, run_starts)] = TWIN
        return self.to_keys(records, keys, records["verdict"] == OPEN)

    def screen(self, rows: pa.Table) -> pa.Table:
        """Find duplicates in a bucket of submitted ranges and pack them for `remove_passages`."""
        records = unpack(rows, HASHED_DTYPE)
        mark_duplicates(records["key"], records)
        return self.to_documents(records[records["verdict"] != OPEN])

    def each(
        self, packed: DataFrame, func: Callable, schema: str = PACKED_SCHEMA
    ) -> DataFrame:
        """Apply `func` to the packed rows of each non-empty bucket."""
        return self._grouped(packed).applyInArrow(lambda rows: func(rows), schema)

    def with_texts(
        self,
        texts: DataFrame,
        packed: DataFrame,
        func: Callable,
        schema: str = PACKED_SCHEMA,
    ) -> DataFrame:
        """Cogroup texts and packed rows by bucket, and call `func(DocumentBatch, rows)` on each."""

        def process_bucket(documents: pa.Table, rows: pa.Table) -> pa.Table:
            return func(DocumentBatch.of(documents), rows)

        bucket = F.pmod("doc_id", F.lit(_PRIME)) * _SCRAMBLE % _PRIME % self.count
        grouped_texts = self._grouped(
            texts.select(bucket.cast("int").alias("bucket"), "doc_id", "text")
        )
        return grouped_texts.cogroup(self._grouped(packed)).applyInArrow(
            process_bucket, schema
        )

    def _grouped(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.tasks, "bucket").groupBy("bucket")


@dataclass(frozen=True)
class DocumentBatch:
    """A batch of documents sorted by id, with their bytes concatenated into one buffer."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table | pa.RecordBatch) -> DocumentBatch:
        documents = documents.sort_by("doc_id")
        return cls(
            documents["doc_id"].to_numpy(), *flatten_text_bytes(documents["text"])
        )

    def hashed(
        self, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Build `HASHED_DTYPE` records for the given ranges of `data`."""
        doc_indices = np.searchsorted(self.offsets, starts, "right") - 1
        records = np.zeros(len(keys), HASHED_DTYPE)
        records["doc_id"], records["start"] = (
            self.ids[doc_indices],
            starts - self.offsets[doc_indices],
        )
        records["length"], records["key"] = ends - starts, keys
        records["digest"] = digests(self.data, starts, ends)
        return records

    def locate(self, passages: np.ndarray) -> np.ndarray:
        """Return the start offset of each passage in `data`."""
        return (
            self.offsets[np.searchsorted(self.ids, passages["doc_id"])]
            + passages["start"]
        )


def plan_buckets(
    rows: DataFrame, row_bytes: Column | None = None, per_task: int = BUCKETS_PER_TASK
) -> BucketPlan:
    """Choose bucket and task counts from the total size of `text`, or of `row_bytes` if given."""
    spark = rows.sparkSession
    parallelism = get_parallelism(rows.sparkSession)
    bucket_bytes = int(spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES)))
    row_bytes = F.octet_length("text") + ROW_BYTES if row_bytes is None else row_bytes
    num_buckets = max(
        math.ceil((rows.agg(F.sum(row_bytes)).first()[0] or 0) / bucket_bytes),
        parallelism,
    )
    return BucketPlan(
        num_buckets,
        bucket_bytes,
        cap_task_count(spark, max(math.ceil(num_buckets / per_task), parallelism)),
    )


def cast_records(records: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast records to `dtype` by field name, filling missing fields with zero."""
    result = np.zeros(len(records), dtype)
    for name in set(dtype.names) & set(records.dtype.names):
        result[name] = records[name]
    return result


def mark_duplicates(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Mark `OPEN` records as `COPY` if one with a smaller `doc_id` has the same key and digest.

    Returns the indices of non-`COPY` records whose key is not unique, sorted by key and digest.
    """
    order = np.argsort(keys)
    _, sizes = find_runs(keys[order])
    indices = order[np.repeat(sizes > 1, sizes)]
    indices = indices[np.lexsort((records["digest"][indices], keys[indices]))]
    starts, sizes = find_runs(keys[indices], records["digest"][indices])
    doc_ids = records["doc_id"][indices]
    verdicts = records["verdict"]
    is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(sizes)
    verdicts[indices[is_duplicate & (verdicts[indices] == OPEN)]] = COPY
    return indices[verdicts[indices] != COPY]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def remove_passages(
    texts: DataFrame, packed: DataFrame, buckets: BucketPlan
) -> DataFrame:
    """Remove packed `CLASSIFIED_DTYPE` passages, which may overlap, from their texts.

    Returns each document's `n_bytes`, `n_removed`, the merged removed `spans` as end-exclusive
    byte offsets, and the remaining bytes as `kept`.
    """
    return buckets.with_texts(texts, packed, _remove_spans, _REMOVAL_SCHEMA)


def _remove_spans(doc_batch: DocumentBatch, rows: pa.Table) -> pa.Table:
    passages = unpack(rows, CLASSIFIED_DTYPE)
    should_remove = passages["verdict"] != TWIN
    group_keys = passages["digest"] + passages["doc_id"].astype(np.uint64)
    should_remove[~should_remove] = np.isin(
        group_keys[~should_remove], group_keys[should_remove]
    )
    passages = passages[should_remove]
    # Put the document index in the high bits so that ranges never merge across documents.
    positions = (np.searchsorted(doc_batch.ids, passages["doc_id"]) << 32) + passages[
        "start"
    ]
    merged_starts, merged_ends = merge_ranges(positions, positions + passages["length"])
    doc_indices = merged_starts >> 32
    starts = merged_starts & 0xFFFFFFFF
    lengths = merged_ends - merged_starts
    span_offsets = np.searchsorted(doc_indices, np.arange(len(doc_batch.ids) + 1))
    removed_before = lengths_to_offsets(lengths)[span_offsets]

    boundaries = doc_batch.offsets[doc_indices, None] + np.column_stack(
        [starts, starts + lengths]
    )
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(doc_batch.data))
    retained_bytes = doc_batch.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return pa.table(
        {
            "doc_id": doc_batch.ids,
            "n_bytes": np.diff(doc_batch.offsets),
            "n_removed": np.diff(removed_before),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": split_at_offsets(
                retained_bytes, doc_batch.offsets - removed_before
            ).cast(pa.binary()),
        }
    )

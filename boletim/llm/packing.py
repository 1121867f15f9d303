"""Pack small fixed-width records into binary blobs to reduce shuffle size.

A text produces one record every few characters, and as Spark rows these would take several times
their actual size. Instead, each task sends all of its records for a bucket as a single row. Blobs
are byte-transposed (every record's first byte, then every second byte, and so on) so that unused
high bytes compress well. All steps are vectorized across blobs, so even with a very large number
of buckets the cost only rises to that of plain rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from boletim.llm.arrays import (
    split_at_offsets,
    lengths_to_offsets,
    ranges,
    find_runs,
    flatten_text_bytes,
)

PACKED_SCHEMA = "bucket int, records binary"


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack records into one `PACKED_SCHEMA` row per bucket, preserving order within each bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(buckets[order])
    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.table(
        {"bucket": bucket_ids, "records": to_blobs(records.take(order), counts)}
    )


def unpack(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize `PACKED_SCHEMA` rows into a single array of records."""
    data, offsets = flatten_text_bytes(rows["records"])
    records = np.empty_like(data)
    width = dtype.itemsize
    for byte_index, positions in enumerate(
        _iter_byte_positions(np.diff(offsets) // width, width)
    ):
        records[byte_index::width] = data[positions]
    return records.view(dtype)


def to_blobs(records: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Serialize consecutive records into blobs, with `counts[i]` records in blob `i`."""
    data = np.empty(records.nbytes, np.uint8)
    width = records.itemsize
    for byte_index, positions in enumerate(_iter_byte_positions(counts, width)):
        data[positions] = records.view(np.uint8)[byte_index::width]
    return split_at_offsets(data, lengths_to_offsets(counts) * width).cast(pa.binary())


def _iter_byte_positions(counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the blob buffer positions of every record's first byte, then its second, and so on."""
    positions = ranges(lengths_to_offsets(counts)[:-1] * width, counts)
    strides = counts.repeat(counts)
    for _ in range(width):
        yield positions
        positions += strides

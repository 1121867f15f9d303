"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Estimated per-row overhead, so rows with empty text still count toward the batch size.
ROW_BYTES = 16

# Lookup table for rolling hashes, with a fixed pseudo-random number per byte value.
BYTE_HASHES = np.array(
    [xxh64_intdigest(bytes([value])) for value in range(256)], np.uint64
)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_bytes` of `text`, without splitting any text."""
    # Workers are reused across tasks and would otherwise retain the memory those tasks freed.
    pa.system_memory_pool().release_unused()
    pending, remaining = [], target_bytes
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(np.searchsorted(offsets, offsets[start] + remaining), len(batch))
            pending.append(batch[start:stop])
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_bytes
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_batches(pending)


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and boundary offsets, treating null as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split bytes at `offsets` without copying. This is the inverse of `flatten_text_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each item's start offset, then the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each byte range."""
    text = data.tobytes()
    bounds = zip(memoryview(starts), memoryview(ends))
    return np.fromiter(
        (xxh64_intdigest(text[a:b], seed) for a, b in bounds), np.uint64, len(ends)
    )

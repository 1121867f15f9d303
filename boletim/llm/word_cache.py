"""A fixed-size cache keyed by short words that avoids per-entry Python objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from boletim.llm.arrays import (
    BYTE_HASHES,
    split_at_offsets,
    lengths_to_offsets,
    flatten_text_bytes,
)

# Each slot has a key cell and a value cell. A cell's last byte stores its content length.
_CELL_BYTES = 24
_PLACES = np.arange(_CELL_BYTES, dtype=np.uint8)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts its previous entry."""

    def __init__(self, num_slots: int):
        self._table = np.zeros((num_slots, 2, _CELL_BYTES), np.uint8)

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's binary value, calling `compute` for misses and oversized entries."""
        keys = _to_fixed_width_rows(words)
        slots = (keys.view(np.uint64) @ (BYTE_HASHES[:3] | 1) >> 32) * len(
            self._table
        ) >> 32
        cached = self._table[slots]
        is_hit = (keys[:, -1] > 0) & (cached[:, 0] == keys).all(axis=1)
        hits = cached[is_hit, 1]
        computed = compute(words.filter(~is_hit))

        entries = np.stack([keys[~is_hit], _to_fixed_width_rows(computed)], axis=1)
        is_cacheable = entries[:, :, -1].all(axis=1)
        self._table[slots[~is_hit][is_cacheable]] = entries[is_cacheable]

        values = [
            computed,
            split_at_offsets(
                hits[_PLACES < hits[:, -1:]], lengths_to_offsets(hits[:, -1])
            ),
        ]
        indices = (
            np.where(is_hit, len(computed) + is_hit.cumsum(), (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays(values).take(indices)


def _to_fixed_width_rows(values: pa.Array) -> np.ndarray:
    """Pack each value into a fixed-width byte row, left as zeros if the value is too long."""
    data, offsets = flatten_text_bytes(values)
    lengths = np.diff(offsets)
    cells = np.zeros((len(values), _CELL_BYTES), np.uint8)
    fits = lengths < _CELL_BYTES
    cells[:, -1] = lengths * fits
    cells[_PLACES < cells[:, -1:]] = data[fits.repeat(lengths)]
    return cells

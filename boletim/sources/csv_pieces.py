"""Executor-side parsing and validation of the CSV byte ranges planned by `csv_files`.

Splitting and validation follow the parser's quoting rule: a quote opens a quoted field only at the
start of a field. Anywhere else in an unquoted field, as in `TV 32" sala`, it is a literal.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute, csv

from boletim.sources import storage

ENCODING = "ISO-8859-1"

# Sentinel characters outside Latin-1, so they cannot appear in any field.
_SEPARATOR, _NULL = "Ā", "ā"

_CELLS_PER_BATCH = 1 << 19


def first_line(uri: str) -> Iterator[tuple[str]]:
    with io.BufferedReader(storage.open_file(uri), 1 << 16) as source:
        yield (source.readline().decode(ENCODING),)


def scout_block(
    constant: str | None, text: str, uri: str, start: int, end: int, names: list[str]
) -> Iterator[tuple]:
    """Speculatively scan the lines that start in a byte range whose initial quote state is unknown.

    Yields a tuple of their start and end offsets, the first new record's offset if they start
    inside quotes, the final quote state (1 if inside) when starting outside and inside quotes,
    and the `check` result for those lines as a split.
    """
    with io.BufferedReader(storage.open_file(uri)) as source:
        source.seek(start - 1)
        buffer = source.read(end - start + 1)
        newline_pos = buffer.find(b"\n", 0, -1)
        if newline_pos < 0:
            return
        content = buffer[newline_pos + 1 :] + (
            b"" if buffer.endswith(b"\n") else source.readline()
        )
    _, state_from_outside = _find_record_ends(content)
    ends, state_from_inside = _find_record_ends(content, starts_inside=True)
    offset = start + newline_pos
    boundaries = (
        offset,
        offset + len(content),
        offset + int(ends[0]) if len(ends) else None,
    )
    yield *boundaries, int(state_from_outside), int(
        state_from_inside
    ), *_validate_content(constant, text, content, names)


def check(
    constant: str | None, text: str, uri: str, start: int, end: int, names: list[str]
) -> Iterator[tuple[bool, bool, int]]:
    """Validate a split, yielding (well-formed, `constant` always equals `text`, record count)."""
    yield _validate_content(constant, text, storage.read_range(uri, start, end), names)


def columns(
    aliases: Sequence[Sequence[str]], uri: str, start: int, end: int, names: list[str]
) -> Iterator[list[pa.ChunkedArray]]:
    """For each list in `aliases`, read the first column present in the file, or nulls if none."""
    present = set(names)
    selected = [
        next(filter(present.__contains__, choices), choices[0]) for choices in aliases
    ]
    yield _decode_and_parse(
        storage.read_range(uri, start, end), names, selected
    ).select(selected).columns


def joined(
    key: str, compared: list[str], uri: str, start: int, end: int, names: list[str]
) -> Iterator[list[pa.ChunkedArray]]:
    """Yield the `key` column and the `compared` columns concatenated into one string column."""
    table = _decode_and_parse(
        storage.read_range(uri, start, end), names, [key, *compared]
    )
    parts = [
        pa.repeat("", len(table)),
        *(table[name].fill_null(_NULL) for name in compared),
    ]
    yield [table[key], compute.binary_join_element_wise(*parts, _SEPARATOR)]


def cells(
    key: str, prefixes: tuple[str, ...], ranges: list[dict], header: str
) -> Iterator[list[pa.ChunkedArray]]:
    """Yield `key` and packed names and values of non-null cells in columns matching `prefixes`."""
    names = header.split(";")
    selected = [name for name in names if name.startswith(prefixes)]
    # The last range also needs a trailing newline, or Arrow reads a final `"a";` as `"a";""`.
    parts = (storage.read_range(r["uri"], r["start"], r["end"]) + b"\n" for r in ranges)
    table = _decode_and_parse(b"".join(parts), names, [key, *selected])
    for batch in (
        table.to_batches(_CELLS_PER_BATCH // len(names) + 1) if selected else ()
    ):
        values = pa.concat_arrays(batch.select(selected).columns)
        row, col = np.nonzero(
            np.reshape(values.is_valid(), (len(selected), len(batch))).T
        )
        offsets = pa.array(
            np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
        )
        non_null = pa.array(selected, pa.string()).take(col), values.take(
            col * len(batch) + row
        )
        lists = (pa.ListArray.from_arrays(offsets, array) for array in non_null)
        yield [batch[key], *(compute.binary_join(array, _SEPARATOR) for array in lists)]


def unpack_cells(packed: pa.Array) -> pa.ListArray:
    """Split the names or values packed by `cells`. Each record must have at least one cell."""
    return compute.split_pattern(packed, _SEPARATOR)


def bad_records(uri: str, start: int, end: int, names: list[str]) -> Iterator[tuple]:
    """Yield each malformed record's number, field count and text, then the total record count."""
    content = storage.read_range(uri, start, end)
    unclosed = b""
    invalid_rows = []
    ends, is_unclosed = _find_record_ends(content)
    if is_unclosed:
        last_end = ends.max(initial=0)
        content, unclosed = content[:last_end], content[last_end:]

    def collect_invalid_row(row: csv.InvalidRow) -> str:
        invalid_rows.append((row.number, row.actual_columns, row.text))
        return "skip"

    count = len(
        _decode_and_parse(content, names, names[:1], collect_invalid_row)
    ) + len(invalid_rows)
    yield from invalid_rows
    if unclosed:
        count += 1
        line_ending = b"\r\n" if unclosed.endswith(b"\r\n") else b"\n"
        yield count, None, unclosed.removesuffix(line_ending).decode(ENCODING)
    yield count, None, None


def _validate_content(
    constant: str | None, text: str, content: bytes, names: list[str]
) -> tuple[bool, bool, int]:
    """Validate undecoded bytes by parsing a single column, at a fraction of a full load's cost."""
    column = constant or names[0]
    try:
        values = _parse(content, names, [column])[column].cast("binary")
    except pa.ArrowInvalid:
        return False, False, 0
    matches_constant = not constant or values.unique().to_pylist() in (
        [],
        [text.encode(ENCODING)],
    )
    return not _find_record_ends(content)[1], matches_constant, len(values)


def _find_record_ends(
    content: bytes, starts_inside: bool = False
) -> tuple[np.ndarray, bool]:
    """Return the offsets after unquoted newlines, and whether the content ends inside quotes.

    An even-length run of quotes leaves the quote state unchanged. An odd-length run closes an open
    quoted field, or otherwise opens one if it is at the start of a field. It therefore toggles the
    state at a field boundary and resets it anywhere else.
    """
    data = np.frombuffer(content, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    is_flip = (odd_runs == 0) | np.isin(data[odd_runs - 1], list(b";\r\n"))
    flips = starts_inside + np.cumsum(is_flip)
    flips_since_reset = flips - np.maximum.accumulate(np.where(is_flip, 0, flips))
    in_quotes = np.append(starts_inside, flips_since_reset % 2 == 1)
    newlines = np.flatnonzero(data == ord("\n"))
    return newlines[~in_quotes[np.searchsorted(odd_runs, newlines)]] + 1, bool(
        in_quotes[-1]
    )


def _decode_and_parse(content: bytes, *args) -> pa.Table:
    return _parse(content.decode(ENCODING).encode(), *args)


def _parse(
    content: bytes,
    names: list[str],
    include_columns: Sequence[str],
    on_bad_record: Callable[[csv.InvalidRow], str] | None = None,
) -> pa.Table:
    # Prepend an empty line so Arrow does not mistake a record's first bytes for a byte order mark.
    text = b"\n" + content
    return csv.read_csv(
        pa.BufferReader(text),
        csv.ReadOptions(column_names=names, use_threads=False, block_size=len(text)),
        csv.ParseOptions(
            delimiter=";", newlines_in_values=True, invalid_row_handler=on_bad_record
        ),
        csv.ConvertOptions(
            include_columns=list(dict.fromkeys(include_columns)),
            include_missing_columns=True,
            column_types=dict.fromkeys(include_columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
            check_utf8=False,
        ),
    )

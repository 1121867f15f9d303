"""String helpers for normalizing names, validating years and building delimited lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_name(name: str) -> str:
    """Lowercase a name and join its words with `_`, preserving accented letters."""
    return "_".join(re.findall(r"[^\W_]+", name.lower()))


def snake_case(text: Column) -> Column:
    """Apply `snake_name` normalization to column values, such as headers read from many files."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "_"), F.lit("_"))


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Avoids `$`, which would accept a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_valid_year(text: Column | str) -> Column:
    """Check whether the string is exactly four ASCII digits."""
    return matches(text, "[0-9]{4}")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in `columns` per row. The expression stays flat for very wide tables."""
    values = F.array(*columns)
    return F.size(values) - F.size(F.array_compact(values))

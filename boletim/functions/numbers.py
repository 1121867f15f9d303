"""Parsing and exact decimal arithmetic for numeric strings.

Catalog views are defined in SQL, so each rule is written once in SQL and wrapped as a Column.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional surrounding spaces and sign, up to 14 integer digits and 4 decimals. Fits decimal(18,4).
NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,14}(?:\.[0-9]{1,4})? *\z"


def number_sql(column: str) -> str:
    """Build the SQL for `number`. Most values are short integers, so a fast path skips the regex."""
    return f"""CASE
        WHEN length({column}) BETWEEN 1 AND 9 AND btrim({column}, '0123456789') = ''
            THEN CAST(int({column}) AS DECIMAL(18, 4))
        WHEN {column} RLIKE r'{NUMBER_PATTERN}' THEN CAST({column} AS DECIMAL(18, 4))
    END"""


def number(column: str) -> Column:
    """Parse a string as an exact decimal. Return null if empty or malformed (`1,5`, `1e3`)."""
    return F.expr(number_sql(column))


def parse_arrow_numbers(strings: pa.Array) -> pa.Array:
    """Parse an Arrow array in a task like `number`, with enough precision for sums."""
    valid = compute.if_else(
        compute.match_substring_regex(strings, NUMBER_PATTERN), strings, None
    )
    return compute.utf8_trim(valid, " ").cast(pa.decimal128(38, 4))


def rounded_ratio_sql(dividend: str, divisor: str) -> str:
    """Build the SQL for `rounded_ratio`.

    Spark rounds a high-precision decimal quotient to six places, so double rounding would turn
    1.0049996 into 1.01. Subtracting the remainder first truncates it to three places instead.
    """
    scaled_dividend = f"(CAST({dividend} AS DECIMAL(34, 4)) * 1000)"
    safe_divisor = f"nullif(CAST({divisor} AS DECIMAL(34, 4)), 0)"
    return f"round(({scaled_dividend} - {scaled_dividend} % {safe_divisor}) / {safe_divisor} / 1000, 2)"


def rounded_ratio(dividend: str, divisor: str) -> Column:
    """Round the exact quotient to two places, ties away from zero; null for a zero divisor."""
    return F.expr(rounded_ratio_sql(dividend, divisor))


def percentage_sql(part: str, total: str) -> str:
    """Build the SQL for `percentage`."""
    return rounded_ratio_sql(f"100 * ({part})", total)


def percentage(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded like `rounded_ratio`."""
    return F.expr(percentage_sql(part, total))


def quotient(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null for a zero divisor."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all arithmetic is done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )

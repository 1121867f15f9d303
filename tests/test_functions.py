from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boletim.census import DEPENDENCY
from boletim.functions.dates import utc_date, utc_month
from boletim.functions.numbers import (
    parse_arrow_numbers,
    number,
    percentage,
    rounded_ratio,
)
from boletim.functions.text import is_valid_year, snake_case, snake_name
from tests.support.awkward import MALFORMED_NUMBERS, NUMBERS, EDGE_CASE_YEARS
from tests.support.by_hand import as_number
from tests.support.rows import make_string_df


def evaluate(spark, column, values):
    return [
        row[0]
        for row in make_string_df(spark, "text", [[v] for v in values])
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize(
    "raw, name",
    [
        ("CO_ENTIDADE", "co_entidade"),
        ("Região  (UF)", "região_uf"),
        ("__a__b_", "a_b"),
        ("camelCase", "camelcase"),
        ('" ? "', ""),
    ],
)
def test_snake_name(raw, name):
    assert snake_name(raw) == snake_name(name) == name


def test_snake_case_matches_snake_name_for_all_latin_1_characters(spark):
    names = [f"{chr(codepoint)}A{chr(codepoint)}b" for codepoint in range(256)]
    assert evaluate(spark, snake_case(F.col("text")), names) == list(
        map(snake_name, names)
    )


def test_valid_year_is_exactly_four_ascii_digits(spark):
    results = evaluate(spark, is_valid_year("text"), ["2025", *EDGE_CASE_YEARS])
    assert [
        year for year, is_valid in zip(["2025", *EDGE_CASE_YEARS], results) if is_valid
    ] == [
        "2025",
        "0999",
    ]


def test_number_parses_only_documented_format(spark):
    rng = Random(1)
    fuzz_inputs = [
        "".join(rng.choices(" +-.0019", k=rng.randrange(7))) for _ in range(2000)
    ]
    inputs = [*NUMBERS, *MALFORMED_NUMBERS, "٣", "1" * 14, *fuzz_inputs]
    assert evaluate(spark, number("text"), inputs) == list(map(as_number, inputs))
    assert parse_arrow_numbers(pa.array(inputs)).to_pylist() == list(
        map(as_number, inputs)
    )


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = Random(2)
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (10_049_996, 10_000_000),
        ("9" * 20, "0.0001"),
    ]
    pairs += [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 40))
        for _ in range(500)
    ]
    df = make_string_df(spark, "a b", [(str(a), str(b)) for a, b in pairs])
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for a, b in pairs
        ]
    assert [row[0] for row in df.select(rounded_ratio("a", "b")).collect()] == expected


def test_percentage_is_rounded_and_undefined_ratios_are_null(spark):
    columns = (
        percentage("23", "160"),
        rounded_ratio("1", "0"),
        rounded_ratio("NULL", "2"),
    )
    assert spark.range(1).select(*columns).first() == (Decimal("14.38"), None, None)


def test_only_known_codes_have_labels(spark):
    assert evaluate(spark, DEPENDENCY.label("text"), ["2", "02", "", None]) == [
        "estadual",
        *[None] * 3,
    ]


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    midnight = F.expr("timestamp'2026-04-01 00:00:00Z'")
    before_epoch = F.timestamp_micros(F.lit(-1))
    row = (
        spark.range(1)
        .select(utc_date(midnight), utc_month(midnight), utc_date(before_epoch))
        .first()
    )
    assert row == (date(2026, 4, 1), "2026-04", date(1969, 12, 31))

"""Strict type validation and casting for the all-string school table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import (
    DEPENDENCY,
    FACILITIES,
    LOCATION,
    SCHOOL,
    SOURCE_SCHOOL,
    SOURCE_YEAR,
    STATE,
    YEAR,
)
from boletim.functions.text import matches, concat_matching_names
from boletim.operators.joins import union_all
from boletim.plans import job
from boletim.sources.tables import read_table
from boletim.warehouse.table import stored

BAD_COLUMNS = "bad_columns"


@dataclass(frozen=True)
class Conversion:
    """A rule that trims the `source` column and casts it to the SQL type `kind` as `target`.

    `allowed` is a regex or a tuple of valid strings. Blank values become null, or fail if required.
    """

    source: str
    target: str
    kind: str
    allowed: str | tuple[str, ...]
    is_required: bool = False

    def fits(self) -> Column:
        trimmed = F.trim(self.source)
        if isinstance(self.allowed, str):
            return matches(trimmed, self.allowed)
        return trimmed.isin(*self.allowed)

    def value(self) -> Column:
        return F.when(self.fits(), F.trim(self.source).cast(self.kind))

    def fails(self) -> Column:
        return F.when(F.trim(self.source) != "", ~self.fits()).otherwise(
            self.is_required
        )


KEY_CONVERSIONS = (
    Conversion(SOURCE_YEAR, YEAR, "int", "[0-9]{4}", is_required=True),
    Conversion(SOURCE_SCHOOL, SCHOOL, "bigint", "[0-9]{1,18}", is_required=True),
)
ATTRIBUTE_CONVERSIONS = (
    Conversion("tp_dependencia", DEPENDENCY.code, "int", tuple(DEPENDENCY.labels)),
    Conversion("tp_localizacao", LOCATION.code, "int", tuple(LOCATION.labels)),
    *(
        Conversion(f"in_{name}", f"possui_{name}", "boolean", ("0", "1"))
        for name in FACILITIES
    ),
)


@job
def typed_school_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the school table with strict types and quarantine the rows that fail validation.

    Returns both the valid and the quarantined rows, with nulls in place of invalid values.
    """
    valid_df, invalid_df = split_by_type_validity(read_table(spark, data_dir, "escola"))
    typed_df = stored(cast_columns(valid_df), "typed_schools", [YEAR])
    return union_all(
        [typed_df, cast_columns(stored(invalid_df, "untyped_schools"), BAD_COLUMNS)]
    )


def split_by_type_validity(escola: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and invalid rows tagged with `bad_columns`, without casting either."""
    failures = {
        conversion.source: conversion.fails()
        for conversion in (*KEY_CONVERSIONS, *ATTRIBUTE_CONVERSIONS)
    }
    is_invalid = reduce(or_, failures.values())
    return escola.filter(~is_invalid), escola.filter(is_invalid).withColumn(
        BAD_COLUMNS, concat_matching_names(failures)
    )


def cast_columns(escola: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the typed columns, with nulls for invalid values, followed by `passthrough_cols`."""
    state = F.trim("sg_uf")
    return escola.select(
        *(
            conversion.value().alias(conversion.target)
            for conversion in KEY_CONVERSIONS
        ),
        F.when(state != "", F.upper(state)).alias(STATE),
        *(
            conversion.value().alias(conversion.target)
            for conversion in ATTRIBUTE_CONVERSIONS
        ),
        *passthrough_cols,
    )

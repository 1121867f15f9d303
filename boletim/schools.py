"""Aggregate staging tables to one row per school and year, the grain that most analyses share.

A school-year needs a valid year and a non-null school code. Aggregating each table to this grain
before joining prevents fan-out from duplicate keys and reduces skewed keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boletim.census import (
    FACT_MEASURES,
    NOT_COUNTED_SENTINEL,
    SCHOOL,
    SOURCE_SCHOOL,
    SOURCE_YEAR,
    YEAR,
)
from boletim.functions.numbers import number
from boletim.functions.text import is_valid_year


def select_school_year_rows(staged: DataFrame) -> DataFrame:
    """Keep rows with a valid school-year key and rename the key columns to star schema names."""
    valid_df = staged.filter(
        is_valid_year(SOURCE_YEAR) & F.col(SOURCE_SCHOOL).isNotNull()
    )
    return valid_df.withColumnsRenamed({SOURCE_YEAR: YEAR, SOURCE_SCHOOL: SCHOOL})


def aggregate_school_years(staged: DataFrame, **columns: Column | str) -> DataFrame:
    """Group by school-year. `columns` are aggregate expressions or names to take the max of."""
    df = select_school_year_rows(staged)
    if not columns:
        return df.select(YEAR, SCHOOL).distinct()
    return df.groupBy(YEAR, SCHOOL).agg(
        *(
            (F.max(c) if isinstance(c, str) else c).alias(name)
            for name, c in columns.items()
        )
    )


def total(column: str) -> Column:
    """Return the exact sum of the numeric values, or null if there are none."""
    return F.sum(number(column))


def school_quantity(column: str) -> Column:
    """Parse a school-level count (e.g. rooms); null if non-numeric or the not-counted sentinel."""
    return F.nullif(number(column), F.lit(NOT_COUNTED_SENTINEL))


def answer(flag: str) -> Column:
    """Aggregate a flag to true if any value is `1`, else false if any is `0`, else null."""
    return F.expr(f"max(CASE {flag} WHEN '1' THEN true WHEN '0' THEN false END)")


def has_facility(flag: str) -> Column:
    """Return whether `flag` is `1` in any row of the group."""
    return F.expr(f"bool_or({flag} <=> '1')")


def enrolments(matricula: DataFrame) -> DataFrame:
    return aggregate_school_years(
        matricula, enrolment=total(FACT_MEASURES["matricula"])
    )


def classes(turma: DataFrame) -> DataFrame:
    return aggregate_school_years(turma, classes=total(FACT_MEASURES["turma"]))


def teachers(docente: DataFrame) -> DataFrame:
    return aggregate_school_years(docente, teachers=total(FACT_MEASURES["docente"]))


def year_number() -> Column:
    return F.col(YEAR).try_cast("int")


def latest_year(staged: DataFrame) -> Column:
    """Return the latest year among a table's school-years, as a scalar subquery."""
    return select_school_year_rows(staged).agg(F.max(year_number())).scalar()


def school_year_window() -> WindowSpec:
    """Return a per-school window ordered by year. Partition size is bounded by the year count."""
    return Window.partitionBy(SCHOOL).orderBy(year_number())


def value_at_year_offset(value: Column | str, offset: int) -> Column:
    """Return the school's `value` `offset` calendar years later (earlier if negative), or null."""
    return F.first(value).over(school_year_window().rangeBetween(offset, offset))

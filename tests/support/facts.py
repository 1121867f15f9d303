"""Expected school-year groupings and enrolment totals, computed in plain Python."""

from __future__ import annotations

import re
from functools import cache

from tests.support.by_hand import as_number, group_by
from tests.support.rows import read_table_rows


@cache
def school_years(data_dir, table="escola"):
    """Group rows by (year, school code), dropping invalid years and null codes."""
    rows = (
        row
        for row in read_table_rows(data_dir, table)
        if re.fullmatch("[0-9]{4}", row["nu_ano_censo"] or "")
        and row["co_entidade"] is not None
    )
    return group_by(rows, lambda row: (row["nu_ano_censo"], row["co_entidade"]))


def load_schools_for_year(data_dir, year):
    return {
        code: rows
        for (row_year, code), rows in school_years(data_dir).items()
        if row_year == year
    }


@cache
def enrolments(data_dir):
    """Return total enrolment for each (year, school code) with at least one numeric value."""
    totals = {}
    for key, rows in school_years(data_dir, "matricula").items():
        if counts := [
            n for row in rows if (n := as_number(row["qt_mat_bas"])) is not None
        ]:
            totals[key] = float(sum(counts))
    return totals


def greatest(rows, column):
    return max((row[column] for row in rows if row[column] is not None), default=None)

"""Tests for constraint checks on tables with too many keys for a single task."""

import pytest

from boletim.operators.constraints import Constraint
from boletim.session import materialize
from tests.support.rows import assert_same_rows, make_string_df
from tests.support.stages import recorded_stages

TASK_ROWS_SETTING = "spark.boletim.constraint.taskRows"


def test_task_memory_does_not_grow_with_table_size(spark, settings):
    def measure_task_memory(row_count):
        df = spark.range(0, row_count, 1, 1).selectExpr(
            "string(greatest(id, 1)) AS code"
        )
        with settings({TASK_ROWS_SETTING: "50000"}), recorded_stages(spark) as stages:
            assert_same_rows(
                Constraint(("code",)).violations(df), [("1", "duplicate_key", 2)]
            )
        return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)

    assert measure_task_memory(2_000_000) < 1.2 * measure_task_memory(200_000)


@pytest.mark.parametrize("task_rows", ["20", "150", "1000"])
def test_skewed_key_counts_are_exact_for_any_task_size(spark, settings, task_rows):
    rows = [("2025", str(code), "name") for code in range(60)]
    rows += [
        ("2025", "7", None),
        ("2025", "", None),
        (None, "7", "name"),
        ("7", None, "name"),
    ]
    rows += [("2025", "hot", "name"), ("2025", "hot", None), (None, None, None)] * 50
    df = materialize(make_string_df(spark, "year code label", rows).repartition(4))
    with settings({TASK_ROWS_SETTING: task_rows}):
        violations_df = Constraint(("year", "code"), ("label",)).violations(df)
    assert_same_rows(
        violations_df,
        [
            ("2025", "7", "duplicate_key", 2),
            ("2025", "7", "null_label", 1),
            ("2025", "", "null_label", 1),
            (None, "7", "null_key", 1),
            ("7", None, "null_key", 1),
            ("2025", "hot", "duplicate_key", 100),
            ("2025", "hot", "null_label", 50),
            (None, None, "null_key", 50),
            (None, None, "null_label", 50),
        ],
    )

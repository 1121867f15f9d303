"""Tests for sparse attribute aggregation using synthetic snapshots."""

import pytest

from boletim.plans.ingest.attributes import attribute_totals
from boletim.sources import landing
from tests.support.files import csv_bytes, write_files
from tests.support.rows import assert_same_rows
from tests.support.stages import recorded_stages


def snapshot(columns, *records):
    return csv_bytes(
        f"NU_ANO_CENSO;CO_ENTIDADE;{columns}", *(f"2025;{line}" for line in records)
    )


def make_valid_snapshots(spark, root, csv_files):
    files = {
        f"{name}/2025/{name.split('/')[1]}_1.csv": content
        for name, content in csv_files.items()
    }
    manifest = landing.read_manifest(spark, write_files(root, files))
    return landing.filter_valid_files(
        landing.validate_snapshots(landing.get_latest_snapshots(manifest), {})
    )


def test_cells_are_aggregated_before_shuffle(spark, tmp_path):
    codes = range(500)
    columns = [f"qt_{i}" for i in range(100)]
    csv_files = {
        "a/escola": snapshot("SG_UF", *(f"{code};AA" for code in codes)),
        "a/turma": snapshot(
            ";".join(columns), *(f"{code}{';2' * len(columns)}" for code in codes)
        ),
    }
    snapshots = make_valid_snapshots(spark, tmp_path, csv_files)
    with recorded_stages(spark) as stages:
        expected = [
            ("turma", column, "2025", "AA", 500, 0, 1000, 500) for column in columns
        ]
        assert_same_rows(attribute_totals(snapshots), expected)
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < len(codes) * len(columns) / 5
    )


@pytest.mark.parametrize("batch_rows", ["1", "4", "10000"])
def test_counts_distinct_schools_across_files_tasks_and_batches(
    spark, tmp_path, settings, as_if_large, batch_rows
):
    codes = range(10, 30)
    csv_files = {
        "a/escola": snapshot(
            "SG_UF", "2;AA", "2;BB", "3;", *(f"{code};BB" for code in codes)
        ),
        "a/turma": snapshot(
            "QT_A;IN_B", *["2;2;0"] * 40, '3;"";2', "3;;", "9;1;1", ";1;1"
        ),
        "b/turma": snapshot("IN_B;QT_A", "2;1; -0.5"),
        **{
            f"{code}/turma": snapshot("QT_A", f"{code};1", f"{code};3")[:-1]
            for code in codes
        },
    }
    snapshots = make_valid_snapshots(spark, tmp_path, csv_files)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_same_rows(
            attribute_totals(snapshots),
            [
                ("turma", "qt_a", "2025", "BB", 81, 0, 159.5, 21),
                ("turma", "in_b", "2025", "BB", 41, 0, 1, 1),
                ("turma", "qt_a", "2025", None, 0, 1, None, 0),
                ("turma", "in_b", "2025", None, 0, 1, None, 0),
            ],
        )


def test_totals_are_empty_without_schools(spark, tmp_path):
    snapshots = make_valid_snapshots(
        spark, tmp_path, {"a/turma": snapshot("QT_A", "1;1")}
    )
    assert_same_rows(attribute_totals(snapshots), [])


def test_empty_last_field_is_null_without_trailing_newline(spark, tmp_path):
    escola_csv = snapshot("QT_A;SG_UF;QT_B", '1;4;"AA";')[:-1]
    totals_df = attribute_totals(
        make_valid_snapshots(spark, tmp_path, {"a/escola": escola_csv})
    )
    assert_same_rows(totals_df, [("escola", "qt_a", "2025", "AA", 1, 0, 4, 1)])

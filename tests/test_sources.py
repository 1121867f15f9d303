"""Tests for storage, CSV files and archives. All files, including corrupt ones, are synthetic."""

import os
import zipfile
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from boletim.errors import MissingInputError, SettingError
from boletim.sources import landing, storage
from boletim.sources.csv_files import (
    SPLIT_SIZE_SETTING,
    bad_records,
    validate_files,
    read_columns,
)
from boletim.sources.files import list_files_recursive, require_shared_storage
from tests.support.by_hand import Snapshot
from tests.support.files import csv_bytes, read_files, write_files
from tests.support.rows import assert_same_rows, to_tuples


def test_failed_write_leaves_no_partial_file(tmp_path):
    def generate_interrupted_chunks():
        yield b"half"
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        storage.write_if_absent(f"{tmp_path}/a/file.csv", generate_interrupted_chunks())
    assert read_files(tmp_path) == {}


def test_write_if_absent_writes_raw_bytes_and_never_overwrites(tmp_path):
    location = f"file:{tmp_path}/50% of #1.gz"
    assert storage.write_if_absent(
        location, [b"fir", b"st"]
    ) and not storage.write_if_absent(location, [b"2"])
    assert read_files(tmp_path) == {"50% of #1.gz": b"first"}


def test_storage_join_rejects_path_traversal():
    with pytest.raises(ValueError):
        storage.join("file:/landing", "a/../../b")


def test_listing_includes_hidden_empty_and_nested_files(spark, tmp_path):
    files = {"top": b"1", "_a/.b": b"", "a/b/c/d/e/f.csv": b"123", "a/[x]*/y z": b"12"}
    (tmp_path / "empty folder").mkdir()
    files_df = list_files_recursive(spark, write_files(tmp_path, files)).select(
        "file_path", "size_bytes"
    )
    assert_same_rows(
        files_df, [(name, len(content)) for name, content in files.items()]
    )


def test_listing_missing_root_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        list_files_recursive(spark, str(tmp_path / "absent"))


def test_cluster_rejects_path_not_visible_to_executors(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("boletim.sources.files.is_local", lambda spark: False)
    require_shared_storage(spark, f"file:{tmp_path}")
    with pytest.raises(SettingError, match="executors"):
        require_shared_storage(spark, f"file:{tmp_path}/on another machine")


def test_latest_snapshot_has_highest_epoch_even_if_empty(spark, tmp_path):
    files = {
        "d/escola/2025/escola_999.csv": b"A\n",
        "d/escola/2025/escola_1000.csv": b"",
    }
    latest_df = landing.get_latest_snapshots(
        landing.read_manifest(spark, write_files(tmp_path, files))
    )
    assert to_tuples(latest_df.select("table_name", "epoch_seconds")) == [
        ("escola", 1000)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_csv_parsing_is_independent_of_split_size(
    spark, settings, tmp_path, piece_bytes
):
    valid_csv = (
        'B;"A";C\r\nSão;;""\r\n\r\n"x;\n\n""y""\r\n";\\; z \n"""";"\n";last'.encode(
            "latin-1"
        )
    )
    malformed_csv = csv_bytes(
        "A;B", "1;2", "", '"a\nb";2;3', "1", "4;5", '6;"open', "7;8"
    )
    files_df = list_files_recursive(
        spark,
        write_files(
            tmp_path, {"good": valid_csv, "bad": malformed_csv, "header": b"A;B"}
        ),
    )
    with settings({SPLIT_SIZE_SETTING: str(piece_bytes)}):
        validated_df = validate_files(files_df)
        assert_same_rows(
            validated_df.select("file_path", "fault"),
            [("good", None), ("bad", "bad_record"), ("header", None)],
        )
        assert_same_rows(
            read_columns(
                landing.filter_valid_files(validated_df),
                ["a", "b", "c", "absent"],
                carried=[],
            ),
            [
                (None, "São", "", None),
                ("\\", 'x;\n\n"y"\r\n', " z ", None),
                ("\n", '"', "last", None),
            ],
        )
        assert_same_rows(
            bad_records(files_df).drop("file_path", "expected_fields"),
            [
                (2, "too_many_fields", 3, '"a\nb";2;3'),
                (3, "too_few_fields", 1, "1"),
                (5, "unclosed_quote", None, '6;"open\n7;8'),
            ],
        )


@pytest.mark.parametrize("piece_bytes", [1, 23, 1 << 20])
def test_unescaped_quote_parsing_is_independent_of_split_size(
    spark, settings, tmp_path, piece_bytes
):
    raw_to_parsed = {
        'TV 32" sala': 'TV 32" sala',
        '"a\n;""b\n"': 'a\n;"b\n',
        'x""': 'x""',
        '"\n"': "\n",
    }
    raw_to_parsed |= {'"q"r"': 'qr"', '";"': ";", "\xef\xbb\xbf": "\xef\xbb\xbf"}
    rng = Random(3)
    records = [rng.choices(list(raw_to_parsed), k=2) for _ in range(60)]
    lines = ["A;B", *map(";".join, records)]
    files = {"stray": csv_bytes(*lines), "open": csv_bytes(*lines, '1";"never closed')}
    with settings({SPLIT_SIZE_SETTING: str(piece_bytes)}):
        validated_df = validate_files(
            list_files_recursive(spark, write_files(tmp_path, files))
        )
    assert_same_rows(
        validated_df["file_path", "fault"], [("stray", None), ("open", "bad_record")]
    )
    parsed_df = read_columns(
        landing.filter_valid_files(validated_df), ["a", "b"], carried=[]
    )
    assert_same_rows(parsed_df, [map(raw_to_parsed.get, record) for record in records])


def test_unescaped_quote_does_not_prevent_splitting(spark, settings, tmp_path):
    content = csv_bytes("A;B", 'TV 32";1', *["plain;2"] * 1000)
    with settings({SPLIT_SIZE_SETTING: "100"}):
        split_offsets = (
            validate_files(
                list_files_recursive(spark, write_files(tmp_path, {"f": content}))
            )
            .first()
            .cuts
        )
    assert max(end - start for start, end in pairwise(split_offsets)) < 120


def test_large_multiline_csv_is_read_by_multiple_tasks(spark, settings, tmp_path):
    note = 'a "long" note;\n' * 1400
    quoted = '"' + note.replace('"', '""') + '"'
    content = csv_bytes("ID;NOTE", *(f"{number};{quoted}" for number in range(600)))
    with settings({SPLIT_SIZE_SETTING: str(1 << 20)}):
        files_df = validate_files(
            list_files_recursive(spark, write_files(tmp_path, {"large.csv": content}))
        )
    records_df = read_columns(files_df, ["id", "note"]).withColumn(
        "task", F.spark_partition_id()
    )
    intact_count, id_count, task_count = records_df.agg(
        F.count_if(F.col("note") == note),
        F.count_distinct("id"),
        F.count_distinct("task"),
    ).first()
    assert intact_count == id_count == 600 and task_count > 1


def test_reads_csv_with_1000_columns(spark, tmp_path):
    columns = [f"in_{number}" for number in range(1000)]
    content = csv_bytes(";".join(reversed(columns)), ";".join(map(str, range(1000))))
    files_df = validate_files(
        list_files_recursive(spark, write_files(tmp_path, {"wide.csv": content}))
    )
    assert to_tuples(read_columns(files_df, columns, carried=[])) == Snapshot(
        "", content
    ).cells(columns)

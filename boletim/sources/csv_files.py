"""Parallel reader for semicolon-delimited Latin-1 files of any size and with any header.

`spark.read.csv` is unsuitable here: it needs one scan per distinct header, reads each multiline
file in a single task, and does not report the field count of a malformed record. Instead, files are
divided into record-aligned splits that are distributed across tasks and parsed with Arrow. Each
split includes its file's header, so records are never shuffled.

These functions take DataFrames with one row per file, including `file_path`, `uri` and `size_bytes`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.text import snake_case
from boletim.operators.joins import union_all
from boletim.session import materialize
from boletim.sources import csv_pieces
from boletim.sources.files import (
    Workload,
    measure_workload,
    scan_files,
    spread,
    materialize_with_workload,
    visit_files,
)

SPLIT_SIZE_SETTING = "spark.boletim.csv.pieceBytes"
DEFAULT_SPLIT_BYTES = 8 << 20

EMPTY = "empty"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"

_SPLIT_COLUMNS = ["uri", "start", "end", "column_names"]
_VALIDATION_SCHEMA = {"is_sound": "boolean", "agrees": "boolean", "records": "bigint"}
_BLOCK_BOUNDARY_SCHEMA = dict.fromkeys(
    ["first", "last", "cut_if_in", "ends_if_out", "ends_if_in"], "bigint"
)
_RUNS_PER_TASK = 4
_BUNDLE_BYTES = 1 << 20


def with_headers(files: DataFrame) -> DataFrame:
    """Read each file's header and add `raw_names`, `column_names`, `body_start` and `fault`."""
    lines = visit_files(
        spread(files, "uri"), csv_pieces.first_line, ["uri"], {"line": "string"}
    )
    valid_names = F.array_remove(F.array_distinct("column_names"), "")
    has_invalid_name = F.size(valid_names) < F.size("column_names")
    return (
        lines.withColumn(
            "raw_names", F.split(F.regexp_replace("line", r"\r?\n\z", ""), ";")
        )
        .withColumn("column_names", F.transform("raw_names", snake_case))
        .withColumn("body_start", F.length("line").cast("bigint"))
        .withColumn(
            "fault",
            F.when(F.col("line") == "", EMPTY).when(has_invalid_name, BAD_HEADER),
        )
        .drop("line")
    )


def validate_files(
    files: DataFrame, constant: tuple[str, Column] | None = None
) -> DataFrame:
    """Validate files in full, adding header columns, `records` and `fault` (null if well-formed).

    `constant` is a pair of a column name and the value expected there in every record of a file.
    `has_constant` indicates whether the file has that column and all of its values match.
    """
    constant_col, expected = constant or (None, F.lit(""))
    files, workload = materialize_with_workload(with_headers(files).drop("raw_names"))
    files = files.withColumns(
        {"cuts": F.array("body_start", "size_bytes"), "text": expected}
    )
    split_bytes = int(
        files.sparkSession.conf.get(SPLIT_SIZE_SETTING, str(DEFAULT_SPLIT_BYTES))
    )

    def map_ranges(
        ranges: DataFrame, func: Callable, schema: Mapping[str, str]
    ) -> DataFrame:
        return visit_files(
            _distribute_ranges(ranges, workload),
            partial(func, constant_col),
            ["text", *_SPLIT_COLUMNS],
            schema,
        )

    def get_splits() -> DataFrame:
        return _to_byte_ranges(files.filter("fault IS NULL"), "file_path", "text")

    results, pending_splits = [], get_splits()
    if workload.largest_file > split_bytes:
        blocks = _split_into_blocks(files, split_bytes)
        block_stats = materialize(
            map_ranges(
                blocks,
                csv_pieces.scout_block,
                _BLOCK_BOUNDARY_SCHEMA | _VALIDATION_SCHEMA,
            )
        )
        files = materialize(_with_split_offsets(files, block_stats))
        # A block matches a split, which is then already validated, unless a quoted field crosses
        # one of its boundaries.
        join_keys = ["file_path", "start", "end"]
        block_results = block_stats.selectExpr(
            "file_path", "first AS start", "last AS end", *_VALIDATION_SCHEMA
        )
        results.append(block_results.join(get_splits(), join_keys, "left_semi"))
        pending_splits = get_splits().join(block_results, join_keys, "left_anti")
    file_results = (
        union_all(
            [*results, map_ranges(pending_splits, csv_pieces.check, _VALIDATION_SCHEMA)]
        )
        .groupBy("file_path")
        .agg(F.bool_and("is_sound"), F.bool_and("agrees"), F.sum("records"))
        .toDF("file_path", *_VALIDATION_SCHEMA)
    )
    has_column = (
        F.array_contains("column_names", constant_col) if constant_col else F.lit(True)
    )
    return materialize(
        files.join(file_results, "file_path", "left")
        .withColumn(
            "fault", F.coalesce("fault", F.when(~F.col("is_sound"), BAD_RECORD))
        )
        .withColumn("has_constant", has_column & F.coalesce("agrees", F.lit(True)))
        .fillna(0, "records")
        .drop("text", "is_sound", "agrees")
    )


def read_columns(
    valid_files: DataFrame,
    columns: Sequence[str] | Mapping[str, Sequence[str]],
    carried: Sequence[str] = ("file_path",),
    workload: Workload | None = None,
    together: Sequence[Column | str] = (),
) -> DataFrame:
    """Read `columns` by name from well-formed files, preceded by each file's `carried` columns.

    Missing columns and unquoted empty fields are read as null. If `columns` is a mapping, it lists
    each column's snake_case source names in priority order. Files with the same `together` values
    are co-located in as few tasks as their size allows, for partitioned writes.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: [name] for name in columns}
    )
    splits = _pieces(
        valid_files,
        workload or measure_workload(valid_files),
        *carried,
        together=together,
    )
    reader = partial(csv_pieces.columns, list(aliases.values()))
    return scan_files(splits, reader, _SPLIT_COLUMNS, carried, list(aliases))


def read_concatenated_columns(
    valid_files: DataFrame, key: str, names_col: str, carried: Sequence[str]
) -> DataFrame:
    """Read `key` from well-formed files, plus a concatenated `joined` string for comparing records.

    The array column `names_col` lists the columns to concatenate for each file. Two `joined`
    strings are equal only if all of those column values are equal.
    """
    splits = _pieces(valid_files, measure_workload(valid_files), names_col, *carried)
    reader = partial(csv_pieces.joined, key)
    return scan_files(
        splits, reader, [names_col, *_SPLIT_COLUMNS], carried, [key, "joined"]
    )


def read_cells(
    valid_files: DataFrame, key: str, prefixes: tuple[str, ...], carried: Sequence[str]
) -> DataFrame:
    """Read well-formed files of any schema into `key`, `names` and `values` for each record.

    `names` and `values` are packed strings of the non-null cells in columns matching `prefixes`;
    decode them with `csv_pieces.unpack_cells`. Records with no such cells are dropped.
    """
    bundles = _bundle_ranges(valid_files, measure_workload(valid_files), *carried)
    reader = partial(csv_pieces.cells, key, prefixes)
    records = scan_files(
        bundles, reader, ["ranges", "header"], carried, [key, "names", "values"]
    )
    return records.filter(F.col("names") != "")


def bad_records(files: DataFrame) -> DataFrame:
    """Return each malformed record with its record number in the file and the failure reason."""
    invalid_files = validate_files(files).filter(F.col("fault") == BAD_RECORD)
    splits = _pieces(invalid_files, measure_workload(invalid_files), "file_path")
    result_schema = {"number": "bigint", "found_fields": "int", "raw_record": "string"}
    results = materialize(
        visit_files(
            splits, csv_pieces.bad_records, _SPLIT_COLUMNS, result_schema
        ).select(
            "file_path",
            "start",
            F.size("column_names").alias("expected_fields"),
            *result_schema,
        )
    )
    is_count_row = F.col("raw_record").isNull()
    offsets = results.filter(is_count_row).select(
        "file_path",
        "start",
        _aggregate_preceding_ranges(F.sum("number")).alias("records_before"),
    )
    reason = (
        F.when(F.col("found_fields").isNull(), "unclosed_quote")
        .when(F.col("found_fields") < F.col("expected_fields"), "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        results.filter(~is_count_row)
        .join(offsets, ["file_path", "start"])
        .withColumns(
            {"record_no": F.col("records_before") + F.col("number"), "reason": reason}
        )
        .select(
            "file_path",
            "record_no",
            "reason",
            "expected_fields",
            "found_fields",
            "raw_record",
        )
    )


def _split_into_blocks(files: DataFrame, block_size: int) -> DataFrame:
    """Return fixed-size byte ranges for the files that span more than one block."""
    start_expr = (
        f"explode(sequence(body_start, size_bytes - 1, {block_size}L)) AS start"
    )
    return (
        files.filter(f"fault IS NULL AND size_bytes - body_start > {block_size}")
        .selectExpr(
            "file_path", "text", "uri", "column_names", "size_bytes", start_expr
        )
        .withColumn("end", F.least(F.col("start") + block_size, "size_bytes"))
    )


def _with_split_offsets(files: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Add each file's inner split offsets to `cuts` without reading any file sequentially.

    `block_stats` holds each block's first record offset and final quote state for both possible
    initial states, outside and inside quotes. A prefix scan resolves the actual state. Each file
    collects one offset per block, about a millionth of its size. The block size affects neither
    validation results nor records.
    """
    # If a block's final quote state is the same in both cases, earlier blocks no longer matter.
    flips_at_reset = F.when(F.col("ends_if_out") == F.col("ends_if_in"), F.col("flips"))
    inner_offsets = (
        block_stats.withColumn(
            "flips", _aggregate_preceding_ranges(F.sum("ends_if_out"))
        )
        .withColumn(
            "is_inside",
            (F.col("flips") - _aggregate_preceding_ranges(F.max(flips_at_reset))) % 2
            == 1,
        )
        .groupBy("file_path")
        .agg(
            F.expr("collect_list(if(is_inside, cut_if_in, first)) AS inner_cuts"),
            F.expr(
                "max_by(if(is_inside, ends_if_in, ends_if_out), start) = 1 AS is_unclosed"
            ),
        )
    )
    return (
        files.join(inner_offsets, "file_path", "left")
        .withColumn(
            "cuts",
            F.coalesce(F.array_sort(F.array_union("cuts", "inner_cuts")), "cuts"),
        )
        .withColumn(
            "fault", F.coalesce("fault", F.when(F.col("is_unclosed"), BAD_RECORD))
        )
        .drop("inner_cuts", "is_unclosed")
    )


def _to_byte_ranges(files: DataFrame, *carried: Column | str) -> DataFrame:
    bounds = F.expr(
        "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (start, end)"
    )
    projected = files.select("uri", "column_names", "cuts", *carried)
    return projected.select("*", bounds).filter("start < end").drop("cuts")


def _pieces(
    files: DataFrame,
    workload: Workload,
    *carried: Column | str,
    together: Sequence[Column | str] = (),
) -> DataFrame:
    routing_cols = []
    if together:
        group_bytes = F.sum("size_bytes").over(Window.partitionBy(*together))
        num_partitions = F.ceil(_RUNS_PER_TASK * group_bytes / workload.task_bytes)
        routing_cols = [
            F.hash(*together).alias("first_lane"),
            num_partitions.alias("lanes"),
        ]
    return _distribute_ranges(_to_byte_ranges(files, *carried, *routing_cols), workload)


def _bundle_ranges(files: DataFrame, workload: Workload, *carried: str) -> DataFrame:
    """Group small byte `ranges` with the same `header` so they can be parsed in a single call.

    Initializing hundreds of columns takes longer than parsing the records of a small file.
    """
    salt = F.pmod(F.xxhash64("uri", "start"), _RUNS_PER_TASK * workload.tasks)
    group_keys = ["lane", *carried, "header"]
    total_bytes = F.sum(F.col("end") - F.col("start"))
    cumulative_bytes = total_bytes.over(
        Window.partitionBy(group_keys).orderBy("uri", "start")
    )
    return (
        _to_byte_ranges(files, *carried)
        .withColumns({"header": F.array_join("column_names", ";"), "lane": salt})
        .repartition(workload.tasks, *group_keys)
        .withColumn("bundle", F.floor(cumulative_bytes / _BUNDLE_BYTES))
        .groupBy(*group_keys, "bundle")
        .agg(F.collect_list(F.struct("uri", "start", "end")).alias("ranges"))
    )


def _distribute_ranges(ranges: DataFrame, workload: Workload) -> DataFrame:
    """Assign contiguous runs of each file's byte ranges to partitions in round-robin order.

    If a `lanes` column is present, a file uses only that many partitions, starting at `first_lane`.
    """
    bucket = F.expr(f"hash(uri) + start div {workload.task_bytes // _RUNS_PER_TASK}")
    if "lanes" in ranges.columns:
        bucket = F.col("first_lane") + F.pmod(bucket, "lanes")
    return ranges.repartitionById(
        workload.tasks, F.pmod(bucket, workload.tasks).cast("int")
    )


def _aggregate_preceding_ranges(aggregate: Column) -> Column:
    """Evaluate `aggregate` over a file's preceding byte ranges, returning zero for the first."""
    window = Window.partitionBy("file_path").orderBy("start")
    return F.zeroifnull(
        aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))
    )

"""Directory trees as DataFrames. Listing, reading and writing all run on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from boletim.errors import MissingInputError, SettingError
from boletim.session import default_task_count, is_local, materialize, get_parallelism
from boletim.sources import storage

MAX_TASK_BYTES = 256 << 20
MIN_TASK_BYTES = 4 << 20
FILE_OPEN_COST_BYTES = 8 << 10

_BATCH_ROWS = 10_000
_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "int": "int32",
    "boolean": "bool",
}


def visit_files(
    files: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_schema: Mapping[str, str],
) -> DataFrame:
    """Call `func` with the `input_cols` values of each row, and emit a row per tuple it yields.

    The output has all columns of `files`, followed by those in `result_schema` (name to SQL type).
    """
    types = [_ARROW_TYPES[dtype] for dtype in result_schema.values()]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (i, *result)
                for i, row in _rows(batch, input_cols)
                for result in func(*row)
            )
            while chunk := list(islice(results, _BATCH_ROWS)):
                row_indices, *values = zip(*chunk)
                columns = batch.take(list(row_indices)).columns + list(
                    map(pa.array, values, types)
                )
                yield pa.record_batch(
                    columns, names=[*batch.schema.names, *result_schema]
                )

    new_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in result_schema.items())
    )
    return files.mapInArrow(map_batches, StructType([*files.schema, *new_fields]))


def scan_files(
    files: DataFrame,
    reader: Callable[..., Iterable[Sequence[pa.ChunkedArray]]],
    input_cols: Sequence[str],
    passthrough: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Like `visit_files`, for bulk data: `reader` yields `output_cols` as Arrow string arrays.

    Spark estimates the result's size from the much smaller file listing. Materialize or aggregate
    it before a join to avoid an unintended broadcast.
    """

    def read_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for i, row in _rows(batch, input_cols):
                for values in reader(*row):
                    repeated = [
                        pa.repeat(batch[name][i], len(values[0]))
                        for name in passthrough
                    ]
                    yield pa.table(
                        [*repeated, *values], names=[*passthrough, *output_cols]
                    )

    new_fields = (StructField(name, StringType()) for name in output_cols)
    schema = StructType([*(files.schema[name] for name in passthrough), *new_fields])
    return files.mapInArrow(lambda batches: _rebatch(read_tables(batches)), schema)


@dataclass(frozen=True)
class Workload:
    """File statistics and task sizing for reading a set of files."""

    files: int
    largest_file: int
    tasks: int
    task_bytes: int


def plan_workload(
    spark: SparkSession, files: int, size: float, largest: int
) -> Workload:
    """Size tasks by total file size. Spark would size them by the much smaller file listing."""
    cost = int(size) + files * FILE_OPEN_COST_BYTES
    task_bytes = min(
        max(cost // get_parallelism(spark), MIN_TASK_BYTES), MAX_TASK_BYTES
    )
    return Workload(files, largest, max(round(cost / task_bytes), 1), task_bytes)


def size_aggregates() -> list[Column]:
    """Return the aggregates over `size_bytes` that `plan_workload` expects."""
    size = F.col("size_bytes")
    return [
        F.count("*").alias("files"),
        F.zeroifnull(F.sum(size.cast("double"))).alias("size"),
        F.zeroifnull(F.max(size)).alias("largest"),
    ]


def measure_workload(files: DataFrame) -> Workload:
    return plan_workload(files.sparkSession, *files.agg(*size_aggregates()).first())


def materialize_with_workload(files: DataFrame) -> tuple[DataFrame, Workload]:
    """Materialize a file listing and compute its workload in the same pass."""
    observation = Observation()
    materialized = materialize(files.observe(observation, *size_aggregates()))
    return materialized, plan_workload(files.sparkSession, **observation.get)


def spread(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition files evenly, for operations whose cost does not depend on file size."""
    return files.repartition(default_task_count(files.sparkSession), *keys)


def resolve_uri(root: str, path: Column | str) -> Column:
    """Return the URI for a path relative to `root`."""
    return F.concat(F.lit(f"{storage.to_uri(root)}/"), path)


def require_shared_storage(spark: SparkSession, directory: str) -> None:
    """On a cluster, raise if an existing local path is not also mounted on the executors."""
    if is_local(spark) or not directory.startswith("file:"):
        return
    probes = spark.range(get_parallelism(spark)).select(F.lit(directory).alias("uri"))
    results = visit_files(
        probes, lambda uri: [(storage.exists(uri),)], ["uri"], {"seen": "boolean"}
    )
    if not results.filter("NOT seen").isEmpty():
        raise SettingError(
            f"Not all executors see {directory}; give a location that they share."
        )


def list_files_recursive(
    spark: SparkSession, root: str, fan_out_levels: int = 2
) -> DataFrame:
    """Return one row per file under `root`: `file_path`, `size_bytes`, `modified_at` and `uri`.

    Spark's built-in file sources skip empty files and names starting with `_`, and keep the whole
    listing on the driver. This distributes the directories in the top levels across tasks instead.
    """
    root = storage.to_uri(root)
    if not storage.exists(root):
        raise MissingInputError(f"The folder {root} does not exist.")
    require_shared_storage(spark, root)
    listing = spark.range(0, 1, 1, 1).selectExpr(
        "'' AS file_path", "bigint(NULL) AS size_bytes", "bigint(NULL) AS modified_at"
    )
    columns = listing.columns
    child_schema = {
        "child_path": "string",
        "child_size": "bigint",
        "child_time": "bigint",
    }
    for level in range(fan_out_levels + 1):
        expand = partial(_expand_path, root, level == fan_out_levels)
        listing = visit_files(
            spread(listing, "file_path") if level else listing,
            expand,
            columns,
            child_schema,
        )
        listing = listing.select(*child_schema).toDF(*columns)
    return listing.filter(F.col("size_bytes").isNotNull()).withColumns(
        {
            "modified_at": F.timestamp_seconds("modified_at"),
            "uri": resolve_uri(root, "file_path"),
        }
    )


def write_tree(files: DataFrame, root: str, path: str, content: str) -> None:
    """Write each row's `content` to its relative `path` under `root`, skipping existing files."""
    root = storage.to_uri(root)
    storage.make_folder(root)
    written = visit_files(
        files.select(path, content),
        partial(_write, root),
        [path, content],
        {"size": "bigint"},
    )
    written.write.format("noop").mode("append").save()


def _rows(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple[int, tuple]]:
    return enumerate(zip(*(batch[name].to_pylist() for name in columns)))


def _rebatch(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Split large tables and coalesce small ones, since each batch has a fixed overhead."""
    for first in tables:
        buffered = [first]
        size = first.get_total_buffer_size()
        while size < storage.CHUNK_BYTES and (table := next(tables, None)) is not None:
            buffered.append(table)
            size += table.get_total_buffer_size()
        yield from pa.concat_tables(buffered).combine_chunks().to_batches(_BATCH_ROWS)


def _expand_path(
    root: str, recursive: bool, path: str, size: int | None, modified_at: int | None
) -> Iterator[tuple]:
    """Yield a file unchanged, or expand a directory (`size` is None) into its entries."""
    if size is not None:
        yield path, size, modified_at
        return
    for name, info in storage.entries(storage.join(root, path), recursive).items():
        mtime_seconds = info.mtime_ns // 10**9 if info.is_file else None
        yield f"{path}/{name}".lstrip("/"), info.size, mtime_seconds


def _write(root: str, path: str, content: bytes) -> Iterable[tuple]:
    storage.write_if_absent(storage.join(root, path), [content])
    return ()

"""Per-document token counts for flat, unindexed files of token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.frames import cap_task_count
from boletim.session import materialize, get_parallelism
from boletim.sources import storage

_BLOCKS_PER_TASK = 32


def count_tokens(
    files: DataFrame, end_id: int, id_dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count the tokens per document in token id files, where `end_id` terminates each document.

    `files` has `uri` and `size_bytes` columns, as returned by `list_files_recursive`. `id_dtype` is
    the NumPy dtype of a token id. Tasks scan blocks of `block_tokens` for separators, so large
    files are read in parallel and a document may span any number of blocks. A prefix scan over
    per-block summaries then computes the index and start offset of each block's first document.

    Returns `uri`, `document` (zero-based per file), `start`, `n_tokens` (including the separator)
    and `is_closed`, which is false for tokens after a file's last separator. A lone separator is
    an empty document. Trailing bytes of an incomplete id are ignored. Empty files, rows with nulls
    and empty input produce no documents. Duplicate files are read once. Other columns are ignored.
    """
    spark = files.sparkSession
    dtype = np.dtype(id_dtype)
    if not np.iinfo(dtype).min <= end_id <= np.iinfo(dtype).max or block_tokens < 1:
        raise ValueError(
            f"`end_id` must be a {dtype.name}, and `block_tokens` at least 1."
        )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                start = block["first"]
                total_tokens = block["file_tokens"]
                end = min(start + block_tokens, total_tokens)
                raw = storage.read_range(
                    block["uri"], start * dtype.itemsize, end * dtype.itemsize
                )
                is_end = np.frombuffer(raw, dtype) == end_id
                is_unterminated = bool(end == total_tokens and not is_end[-1])
                is_end[-1] |= is_unterminated
                block_row = batch.slice(i, 1).append_column(
                    "ends_open", [is_unterminated]
                )
                yield block_row.append_column(
                    "ends", [start + 1 + np.flatnonzero(is_end)]
                )

    file_tokens = F.expr(f"max(size_bytes) div {dtype.itemsize}").alias("file_tokens")
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    file_sizes = (
        files.groupBy("uri")
        .agg(file_tokens)
        .filter("uri IS NOT NULL AND file_tokens > 0")
    )
    blocks = materialize(file_sizes.withColumn("first", F.explode(block_starts)))
    num_tasks = cap_task_count(
        spark, max(blocks.count() // _BLOCKS_PER_TASK, get_parallelism(spark))
    )
    schema = (
        "uri string, file_tokens long, first long, ends_open boolean, ends array<long>"
    )
    scanned = materialize(
        blocks.repartition(num_tasks, "uri", "first").mapInArrow(
            find_document_ends, schema
        )
    )

    starts = F.array_prepend("ends", F.col("carried_start")).alias("starts")
    bounds = F.posexplode(F.slice(F.arrays_zip(starts, "ends"), 1, F.size("ends")))
    return (
        scanned.join(_prefix_scan_separators(scanned), ["uri", "first"])
        .select(
            "uri",
            "file_tokens",
            "ends_open",
            "documents_before",
            bounds.alias("at", "bounds"),
        )
        .selectExpr(
            "uri",
            "documents_before + at AS document",
            "bounds.starts AS start",
            "bounds.ends - bounds.starts AS n_tokens",
            "NOT (ends_open AND bounds.ends = file_tokens) AS is_closed",
        )
    )


def _prefix_scan_separators(scanned: DataFrame) -> DataFrame:
    """For each block, count the file's preceding separators and find the offset after the last."""
    window = (
        Window.partitionBy("uri")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned.selectExpr(
        "uri", "first", "size(ends) AS found", "array_max(ends) AS last"
    )
    return summaries.select(
        "uri",
        "first",
        F.coalesce(F.sum("found").over(window), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(window), F.lit(0)).alias("carried_start"),
    )

"""Parquet storage for token ids, laid out for column pruning and predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.llm.arrays import rebatch_by_text_size
from boletim.llm.frames import broadcast_if_small, lean_steps
from boletim.llm.tokenizer import BATCH_BYTES, BroadcastTokenizer
from boletim.session import materialize

_STORE_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"
)

# Parquet writer version that selects each encoding for integer columns.
_FORMAT_VERSIONS = {"dictionary": "v1", "delta": "v2"}


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding, row group size and page size settings for a token store.

    Use `dictionary` encoding for natural text and `delta` for steadily increasing ids. A row group
    is the unit that a writer buffers and a task reads. The page index stores each page's `doc_id`
    range and first row, so a filter on `doc_id` decodes only the token pages that it needs.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in _FORMAT_VERSIONS:
            raise ValueError(f"The encoding must be one of {list(_FORMAT_VERSIONS)}.")

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "parquet.writer.version": _FORMAT_VERSIONS[self.encoding],
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Each row is a whole document, so check sizes much more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    end_id: int = 0,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize `text`, append `end_id`, and write the ids to a new directory, sorted by `doc_id`.

    Each file is a shard covering a `doc_id` range and is committed atomically. Null text is treated
    as empty, and a document is never split across rows. Rows with duplicate ids are all written,
    in an order determined by their text, to support data mixes that repeat documents. Null ids
    sort first. Other columns are ignored, and empty input produces an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            tokens = tokenizer.encode(batch["text"], end_id)
            offsets = tokens.offsets.to_numpy().astype("int64") + tokens_written
            spans = {
                "shard_start": offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
            }
            keys = {name: batch[name] for name in ("doc_id", "shard")}
            yield pa.record_batch({**keys, **spans, "tokens": tokens})
            tokens_written = offsets[-1]

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode, _STORE_SCHEMA
    )
    with lean_steps(docs.sparkSession):
        encoded.write.options(**layout.writer_options()).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and `tokens`.

    Token pages are read only if `tokens` is selected, and filters on `doc_id` are pushed down.
    """
    stored = spark.read.schema(_STORE_SCHEMA).parquet(path)
    shard_sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    preceding_tokens = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_offsets = materialize(
        shard_sizes.select("shard", preceding_tokens.alias("base"))
    )
    start = (F.col("base") + F.col("shard_start")).alias("start")
    joined = stored.join(broadcast_if_small(shard_offsets), "shard")
    return joined.select("doc_id", start, "n_tokens", "tokens")

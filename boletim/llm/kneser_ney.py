"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) of UTF-8 bytes.

A byte-level model needs no vocabulary or language-specific rules, and no context has more than 256
continuations. Each n-gram is encoded as one long: a sentinel bit followed by its bytes.

The counts stay in a distributed table. To score a corpus, each block of text emits one lookup
request per distinct n-gram. Requests are joined to the counts in shards, keyed on the two bytes
before the predicted one, which co-locates all orders from three up (Brants et al., 2007).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm import arrays
from boletim.llm.frames import lean_steps, cap_task_count
from boletim.llm.packing import PACKED_SCHEMA, pack, to_blobs, unpack
from boletim.session import materialize, get_parallelism, new_scratch_path
from boletim.sources import storage

BLOCK_SETTING = "spark.boletim.llm.scoringBlockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20
SHARD_SETTING = "spark.boletim.llm.ngramsPerShard"
DEFAULT_SHARD_SIZE = 500_000

# Start and end markers for a text. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFE, 0xFF
# Discounts for counts of 0, 1, 2 and 3 or more, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_STRIP_BYTES = 1 << 19
_REQUEST_DTYPE = np.dtype("i8")
_RESPONSE_DTYPE = np.dtype([("gram", "i8"), ("bits", "f4")])
_PACKED_BLOCK_SCHEMA = f"{PACKED_SCHEMA}, block string"
_SCORE_SCHEMA = "doc_id long, n_bytes long, perplexity double"


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model whose `counts` (`gram`, `length`, `count`) can be saved like any table.

    The highest order stores occurrence counts. Lower orders store continuation counts: the number
    of distinct bytes that precede the n-gram.
    """

    order: int
    counts: DataFrame

    @classmethod
    def train(cls, texts: DataFrame, order: int = 5) -> KneserNeyModel:
        """Train on every `text` in full. Null counts as empty; empty input gives a uniform model."""
        if not 1 <= order <= 7:
            raise ValueError("`order` must be from 1 to 7.")
        count_ngrams = partial(_count_ngrams, order, _get_block_bytes(texts))
        partial_counts = texts.select("text").mapInArrow(
            count_ngrams, "gram long, count long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        with lean_steps(texts.sparkSession):
            counts = order_counts = materialize(
                totals.withColumn("length", F.lit(order))
            )
        for length in range(order - 1, 0, -1):
            suffix = _suffix(F.col("gram"), length).alias("gram")
            order_counts = (
                order_counts.groupBy(suffix).count().withColumn("length", F.lit(length))
            )
            counts = counts.unionByName(order_counts)
        return cls(order, materialize(counts))

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3 or more, indexed by n-gram length."""
        counts_of_counts = np.zeros((self.order + 1, 5))
        histogram = (
            self.counts.where("count <= 4").groupBy("length", "count").agg(F.count("*"))
        )
        for length, count, num_ngrams in histogram.collect():
            counts_of_counts[length, count] = num_ngrams
        return np.array([_estimate_discounts(row) for row in counts_of_counts])

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Compute `n_bytes` and per-byte `perplexity` for each (`doc_id`, `text`) row.

        The end marker counts as one extra byte. Texts are never shuffled: each block is staged as a
        compressed scratch file while its n-grams are looked up, and the file is removed afterwards.
        """
        spark = texts.sparkSession
        shard_size = int(spark.conf.get(SHARD_SETTING, str(DEFAULT_SHARD_SIZE)))
        shards = max(
            math.ceil(self.counts.count() / shard_size), get_parallelism(spark)
        )
        folder = new_scratch_path(spark, "scoring")
        build_requests = partial(
            _build_shard_requests, self.order, _get_block_bytes(texts), shards, folder
        )
        try:
            with lean_steps(spark):
                requests = materialize(
                    texts.select("doc_id", "text").mapInArrow(
                        build_requests, _PACKED_BLOCK_SCHEMA
                    )
                )
                # Size tasks by block count, since responses are far smaller than the text to score.
                num_tasks = cap_task_count(
                    spark, requests.select("block").distinct().count()
                )
                responses = self._answers(requests, shards, shard_size).repartition(
                    num_tasks, "block"
                )
                return materialize(
                    responses.groupBy("block").applyInArrow(_score_block, _SCORE_SCHEMA)
                )
        finally:
            storage.remove_folder(folder)

    def _answers(self, requests: DataFrame, shards: int, size: int) -> DataFrame:
        """Score requests against their shard, which is replicated once per `size` requests."""
        order, discounts = self.order, self.discounts()
        # Broadcast the unigrams and bigrams: every shard needs them, and there are at most 65,792.
        low_order_counts = self.counts.where("length <= 2").toArrow()
        broadcast_counts = requests.sparkSession.sparkContext.broadcast(
            low_order_counts
        )

        def score_requests(
            shard_requests: pa.Table, shard_counts: pa.Table
        ) -> pa.Table:
            tables = (broadcast_counts.value, shard_counts)
            model_counts = {
                c: np.concatenate([t[c] for t in tables])
                for c in ("gram", "count", "length")
            }
            ngrams = unpack(shard_requests, _REQUEST_DTYPE)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            responses = np.empty(len(ngrams), _RESPONSE_DTYPE)
            responses["gram"] = ngrams
            responses["bits"] = -np.log2(
                _interpolate_probabilities(
                    unique_ngrams, order, model_counts, discounts
                )
            )[inverse]
            record_counts = (
                pc.binary_length(shard_requests["records"]).to_numpy()
                // _REQUEST_DTYPE.itemsize
            )
            blobs = to_blobs(responses, record_counts)
            return pa.table(
                {
                    "bucket": shard_requests["bucket"],
                    "records": blobs,
                    "block": shard_requests["block"],
                }
            )

        load_factor = F.sum(F.octet_length("records")) / (
            size * _REQUEST_DTYPE.itemsize
        )
        # The shard key is two bytes, so this has at most 65,536 rows.
        salt_counts = F.broadcast(
            materialize(requests.groupBy("bucket").agg(F.ceil(load_factor)))
        )
        salted_requests = requests.join(
            salt_counts.toDF("bucket", "salts"), "bucket"
        ).select(*requests.columns, F.pmod(F.xxhash64("block"), "salts").alias("salt"))
        replicated_counts = (
            self.counts.where("length > 2")
            .withColumn("shard", _shard(F.shiftright("gram", 8), shards).cast("int"))
            .join(salt_counts.toDF("shard", "copies"), "shard")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        )
        # A cogroup does not cast its keys, so both sides must have the same types.
        cogrouped = salted_requests.groupBy("bucket", "salt").cogroup(
            replicated_counts.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(score_requests, _PACKED_BLOCK_SCHEMA)


def _get_block_bytes(texts: DataFrame) -> int:
    return int(texts.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _suffix(ngrams: np.ndarray | Column, length: int) -> np.ndarray | Column:
    return ngrams % 256**length + 256**length


def _shard(contexts: np.ndarray | Column, shards: int) -> np.ndarray | Column:
    return contexts % 65_536 * 40_503 % 65_537 % shards


def _estimate_discounts(counts_of_counts: np.ndarray) -> tuple[float, ...]:
    """Estimate discounts, where `counts_of_counts[k]` is the number of n-grams with count k."""
    if not counts_of_counts[1:].all():
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k + 1] / counts_of_counts[k]
        for k in (1, 2, 3)
    ]
    return (0.0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _iter_ngrams(texts: pa.Array | pa.ChunkedArray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each byte and at each end marker, one chunk at a time."""
    data, offsets = arrays.flatten_text_bytes(texts)
    markers = np.tile([BEGIN] * (order - 1) + [END], len(offsets) - 1)
    marker_positions = np.column_stack(
        [*[offsets[:-1]] * (order - 1), offsets[1:]]
    ).ravel()
    padded = np.insert(data, marker_positions, markers)
    for start in range(0, len(padded) - order + 1, _STRIP_BYTES):
        chunk = padded[start : start + _STRIP_BYTES + order - 1]
        ngrams = np.ones(len(chunk) - order + 1, np.int64)
        for i in range(order):
            ngrams <<= 8
            ngrams |= chunk[i : i + len(ngrams)]
        yield ngrams[chunk[order - 1 :] != BEGIN]


def _count_ngrams(
    order: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch_by_text_size(batches, size):
        chunk_counts = (
            np.unique(ngrams, return_counts=True)
            for ngrams in _iter_ngrams(block["text"], order)
        )
        counts = pa.concat_tables(
            pa.table(list(chunk), ["gram", "count"]) for chunk in chunk_counts
        )
        totals = counts.group_by("gram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _build_shard_requests(
    order: int, size: int, shards: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each block of texts to `folder` and yield its distinct n-grams, grouped by shard."""
    for block in arrays.rebatch_by_text_size(batches, size):
        uri = storage.join(folder, f"{uuid.uuid4().hex}.parquet")
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table(block), buffer, compression="zstd", use_dictionary=False
        )
        storage.write_if_absent(uri, [buffer.getvalue()])
        chunks = pa.chunked_array(map(pc.unique, _iter_ngrams(block["text"], order)))
        ngrams = np.sort(chunks.unique())
        requests = pack(ngrams, _shard(ngrams >> 8, shards))
        yield from requests.append_column(
            "block", pa.repeat(uri, len(requests))
        ).to_batches()


def _interpolate_probabilities(
    ngrams: np.ndarray,
    order: int,
    model_counts: dict[str, np.ndarray],
    discounts: np.ndarray,
) -> np.ndarray:
    """Return the probability of each n-gram's last byte, interpolated from uniform up to `order`."""
    ngram_discounts = discounts[
        model_counts["length"], np.minimum(model_counts["count"], 3)
    ]
    context_ids, contexts = pd.factorize(model_counts["gram"] >> 8)
    # Unseen keys (index -1) get the appended entry: zero count, and full weight on the lower order.
    discounted_counts = np.append(model_counts["count"] - ngram_discounts, 0)
    backoff_mass = np.append(np.bincount(context_ids, ngram_discounts), 1)
    context_totals = np.append(np.bincount(context_ids, model_counts["count"]), 1)
    ngram_index = pd.Index(model_counts["gram"])
    context_index = pd.Index(contexts)
    probs = np.full(len(ngrams), 1 / 256)
    for length in range(1, order + 1):
        suffixes = _suffix(ngrams, length)
        ngram_pos = ngram_index.get_indexer(suffixes)
        context_pos = context_index.get_indexer(suffixes >> 8)
        probs = (
            discounted_counts[ngram_pos] + backoff_mass[context_pos] * probs
        ) / context_totals[context_pos]
    return probs


def _score_block(rows: pa.Table) -> pa.Table:
    with storage.open_file(rows["block"][0].as_py()) as file:
        block = pq.ParquetFile(file).read(use_threads=False)
    responses = unpack(rows, _RESPONSE_DTYPE)
    order = int(responses["gram"][0]).bit_length() // 8
    ngram_index = pd.Index(responses["gram"].copy())
    bits = responses["bits"].astype(np.float64)
    byte_lengths = (
        pc.binary_length(block["text"]).fill_null(0).to_numpy().astype(np.int64)
    )
    offsets = arrays.lengths_to_offsets(byte_lengths + 1)
    total_bits = np.zeros(len(block))
    for ngrams in _iter_ngrams(block["text"], order):
        chunk_offsets = offsets.clip(0, len(ngrams))
        doc_indices = np.flatnonzero(np.diff(chunk_offsets))
        total_bits[doc_indices] += np.add.reduceat(
            bits[ngram_index.get_indexer(ngrams)], chunk_offsets[doc_indices]
        )
        offsets -= len(ngrams)
    perplexity = np.exp2(total_bits / (byte_lengths + 1))
    return pa.table(
        {"doc_id": block["doc_id"], "n_bytes": byte_lengths, "perplexity": perplexity}
    )

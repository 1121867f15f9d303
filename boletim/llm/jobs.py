"""Jobs that run the operators on a data directory with the project's standard parameters.

The directory contains `documents`, `labels`, `benchmark` and `embeddings`. Jobs that can be written
in plain SQL have an equivalent DuckDB query in `<job>.sql` next to this module.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.chunk_dedup import remove_repeated_chunks
from boletim.llm.decontamination import compute_benchmark_overlap
from boletim.llm.mixing import mix_sources
from boletim.llm.quality import classify_quality, select_trusted_ids
from boletim.llm.simhash import simhash_groups
from boletim.llm.suffix_dedup import remove_repeated_strings
from boletim.llm.token_store import read_tokens, write_tokens
from boletim.llm.tokenizer import broadcast_tokenizer
from boletim.llm.vector_search import quantize, top_inner_products
from boletim.session import materialize, new_scratch_path
from boletim.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 100


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token ids, then read back each one's offset, length and CRC-32."""
    tokens_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"), tokens_dir, broadcast_tokenizer(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_tokens(spark, tokens_dir).mapInArrow(_with_checksums, schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 100, find the top 10 others by inner product."""
    vectors = materialize(quantize(read_table(spark, data_dir, "embeddings")))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in earlier documents.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunk sequences that also occur in an earlier document."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model of the trusted documents."""
    trusted_ids = select_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_quality(read_table(spark, data_dir, "documents"), trusted_ids)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with sources weighted 5, 2 and 1 in turn."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).summary()


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        token_ids, offsets = (
            tokens.values.to_numpy().view("<u4"),
            tokens.offsets.to_pylist(),
        )
        checksums = pa.array(
            [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )
        yield batch.drop_columns("tokens").append_column("ids_crc32", checksums)

"""From raw documents to the token ids that a model is trained on.

Each stage consumes the previous stage's output. Results are materialized as Parquet, so losing an
executor only reruns tasks of the current stage.

Every stage handles texts of any length without truncation, and returns empty output for empty
input. All but the last preserve every column regardless of its name, drop rows with a null id, and
deduplicate their input by id. A null `lang` or `source` is treated as its own group.

    python corpus_pipeline.py --data DATA --output OUTPUT
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from boletim.errors import BoletimError
from boletim.llm.decontamination import drop_contaminated
from boletim.llm.jobs import SOURCE_WEIGHTS
from boletim.llm.mixing import mix_sources
from boletim.llm.progress import StageCheckpoints
from boletim.llm.quality import drop_low_quality, select_trusted_ids
from boletim.llm.simhash import drop_near_duplicates
from boletim.llm.token_store import read_tokens, write_tokens
from boletim.llm.tokenizer import broadcast_tokenizer
from boletim.session import (
    build_session,
    remove_scratch_root,
    materialize,
    new_scratch_path,
    short_lived_steps,
)
from boletim.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the trusted documents.

    Null and empty texts are also dropped. A text exactly at its language's threshold is kept.
    """
    return drop_low_quality(
        docs, select_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight.

    Upsampled copies keep their id. Null and blank texts are dropped, and ties go to the smaller id.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and store every row, and return `doc_id`, `start`, `n_tokens` and `tokens`.

    Duplicate rows and rows with a null id are all stored. A null text yields only the EOS token.
    """
    tokens_path = new_scratch_path(spark, "tokens")
    write_tokens(docs, tokens_path, broadcast_tokenizer(spark))
    return read_tokens(spark, tokens_path)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def prepare(spark: SparkSession, data_dir: str, output: str) -> str:
    """Like `run`, but checkpoint each stage under `output`. Returns the token store path.

    An interrupted run resumes after its last completed stage (see `StageCheckpoints`).
    """
    docs, tokenizer = read_table(spark, data_dir, "documents"), broadcast_tokenizer(
        spark
    )
    checkpoints = StageCheckpoints(output, data_dir)
    *selection_stages, (final_stage_name, _) = STAGES
    for name, stage in selection_stages:
        with short_lived_steps(spark):
            checkpoint_path = checkpoints.once(
                name, lambda path: stage(spark, docs, data_dir).write.parquet(path)
            )
        docs = spark.read.parquet(checkpoint_path)
    return checkpoints.once(
        final_stage_name, lambda path: write_tokens(docs, path, tokenizer)
    )


def main() -> None:
    """Run the pipeline and print the token store path, or exit with status 1 on failure."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder, or that of a run to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    try:
        print(prepare(spark, args.data, args.output))
    except (BoletimError, AnalysisException) as error:
        sys.exit(str(error))
    finally:
        remove_scratch_root(spark)


if __name__ == "__main__":
    main()

import pytest

import corpus_pipeline
from boletim.errors import WriteConflictError
from boletim.llm.progress import StageCheckpoints
from boletim.llm.token_store import read_tokens
from boletim.session import materialize
from tests.llm.corpora import documents, odd_rows, generate_text
from tests.support.rows import assert_same_rows

BENCHMARK_ITEM = generate_text(999, 40)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = spark.range(30).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, side_tables, encode):
    rows = [(i, generate_text(i + 10, 400), "pt", "ab"[i % 2]) for i in range(50)]
    # Synthetic cases: low-quality text, a duplicate with different whitespace, and a benchmark leak.
    bad_texts = [
        "#$% " * 99,
        rows[7][1].replace(" ", "\n", 2),
        f"{generate_text(500, 200)} {BENCHMARK_ITEM}",
    ]
    rows += [
        (100 + i, text, "pt", "a") for i, text in enumerate(bad_texts)
    ] + odd_rows()
    results = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], side_tables)))

    *filtered, mixed, tokenized = results[1:]
    for i, stage_output in enumerate(filtered):
        ids = [
            row.doc_id
            for row in stage_output.filter("lang = 'pt'").sort("doc_id").collect()
        ]
        assert ids == [*range(50), *range(101 + i, 103)]
    assert all(docs.dtypes == results[0].dtypes for docs in [*filtered, mixed])
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts["a"] > 25 and source_counts["a"] > 1.5 * source_counts["b"]
    expected = [(row.doc_id, [*encode(row.text), 0]) for row in mixed.collect()]
    assert_same_rows(tokenized.select("doc_id", "tokens"), expected)


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.filter_quality, [3, 4]),
        (corpus_pipeline.deduplicate, [1, 4]),
        (corpus_pipeline.decontaminate, [1, 2, 3, 4]),
        (corpus_pipeline.mix, [4]),
        (corpus_pipeline.encode, [None, 1, 2, 3, 4, 4]),
    ],
)
def test_standalone_stage_handles_nulls_and_duplicates(spark, side_tables, stage, ids):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        *[(4, generate_text(4, 50))] * 2,
        (None, "no id"),
    ]
    assert_same_rows(
        stage(spark, documents(spark, rows), side_tables)[["doc_id"]], zip(ids)
    )


def test_pipeline_handles_empty_corpus(spark, side_tables):
    result = corpus_pipeline.run(spark, side_tables)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "tokens"]
        and result.count() == 0
    )


def test_resumed_run_skips_completed_stages(spark, monkeypatch, tmp_path, encode):
    documents(spark, enumerate(["a", "b", "c"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise InterruptedError
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    stages = [make_drop_stage(0), make_drop_stage(1), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    args = spark, str(tmp_path), f"{tmp_path}/output"
    with pytest.raises(InterruptedError):
        corpus_pipeline.prepare(*args)
    store_path = corpus_pipeline.prepare(*args)
    assert corpus_pipeline.prepare(*args) == store_path and calls == [0, 1, 1]
    assert_same_rows(
        read_tokens(spark, store_path)["doc_id", "tokens"], [(2, [*encode("c"), 0])]
    )


def test_rejects_checkpoints_from_different_input(tmp_path):
    StageCheckpoints(f"{tmp_path}/output", f"{tmp_path}/one")
    with pytest.raises(WriteConflictError):
        StageCheckpoints(f"{tmp_path}/output", f"{tmp_path}/another")

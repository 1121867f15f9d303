import re

from boletim.llm import jobs
from boletim.llm.decontamination import compute_benchmark_overlap
from boletim.plans import get_job_sql
from tests.llm.corpora import (
    documents,
    odd_rows,
    generate_text,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, run_sql


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered))


def reference_overlap(text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        n = min(len(item_words), 13)
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1)}
        for i in (i for i in range(len(doc_words)) if doc_words[i : i + n] in ngrams):
            matched_positions.update(range(i, i + n))
            matched_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        doc_words
    )
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(get_job_sql(jobs.benchmark_contamination), corpus_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, corpus_dir), expected)


def test_handles_varying_ngram_sizes_and_edge_cases(spark, in_small_parts):
    item_words = generate_text(3, 30).split()
    ngram = " ".join(item_words[:13])
    items = [
        (9, " ".join(item_words)),
        (10, ngram),
        (10, ngram),
        (2, "Two words"),
        (3, "word"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
        (6, "x " * 20),
        (7, "É ç a b c d e"),
    ]
    texts = [
        f"{ngram} {generate_text(4, 247)}",
        f"{generate_text(4, 248)} {ngram}",
        " ".join(item_words[:12]),
        " ".join(item_words[5:11] + item_words[12:25]),
        " ".join(item_words[12::-1]),
        "--".join(item_words).title(),
        "TWO, words; two words. Nameless item",
        "x " * 15,
        "é ç a b c d e, É ç a b c d e",
    ]
    rows = [*enumerate(texts), *odd_rows()]
    expected = [
        (i, *reference_overlap(text, items)) for i, text in texts_by_id(rows).items()
    ]
    assert [row[-1] for row in expected if row[0] in (0, 1)] == [True, False]
    assert_same_rows(
        compute_benchmark_overlap(documents(spark, rows), benchmark(spark, items)),
        expected,
    )


def test_empty_benchmark_has_no_overlap(spark):
    overlap = compute_benchmark_overlap(
        documents(spark, [(1, "some words")]), benchmark(spark, [])
    )
    assert_same_rows(overlap, [(1, 2, 0, [], False)])


def test_saturated_filter_does_not_change_results(spark, monkeypatch, corpus_dir):
    monkeypatch.setattr("boletim.llm.decontamination.MAX_FILTER_CELLS", 16)
    expected = run_sql(get_job_sql(jobs.benchmark_contamination), corpus_dir)
    assert_same_rows(jobs.benchmark_contamination(spark, corpus_dir), expected)

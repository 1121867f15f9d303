from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from boletim.llm import jobs
from boletim.llm.mixing import mix_sources
from tests.llm.corpora import documents, odd_rows, generate_text, texts_by_id
from tests.support.rows import assert_same_rows, read_table_rows


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(summary, rows):
    texts = texts_by_id(rows)
    sources = {row[0]: row[3] if row[3:] else None for row in rows}
    assert sorted(row.doc_id for row in summary) == list(texts)
    by_source = defaultdict(list)
    for row in summary:
        assert row.size == len(texts[row.doc_id].encode().split())
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        by_source[sources[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    assert sum(row.taken for row in summary) <= sum(sizes.values())


def test_job_meets_source_targets_within_tolerance(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_table_rows(corpus_dir, "documents")]
    assert_near_targets(jobs.source_mix(spark, corpus_dir).collect(), rows)


def test_handles_upsampling_caps_source_skew_and_edge_cases(spark, in_small_parts):
    sources = ["Z"] * 2 + ["a"] * 300 + ["", "é", "￿"] * 20 + ["😀"] * 90
    rows = [
        (i, generate_text(i, 20 + i % 3), "pt", source)
        for i, source in enumerate(sources)
    ]
    rows += [(1000, " ", "pt", "blank"), *odd_rows()]
    summary = mix_sources(documents(spark, rows), (5, 2, 1)).summary().collect()
    assert_near_targets(summary, rows)
    assert_same_rows(
        mix_sources(documents(spark, rows[::-1]), (5, 2, 1)).summary(), summary
    )


def test_schedule_interleaves_sources_proportionally(spark):
    sources = ["web", "books", None, "unlisted"]
    docs = documents(spark, [(i, "one two", "en", sources[i % 4]) for i in range(400)])
    mix = mix_sources(docs, {"web": 3, "books": 1, None: 1}, share=0.5)
    schedule = mix.schedule.sort("start").collect()
    assert [row.start for row in schedule] == list(accumulate([2] * 199, initial=0))
    for i in range(0, 200, 20):
        assert Counter(row.doc_id % 4 for row in schedule[i : i + 20]) == {
            0: 12,
            1: 4,
            2: 4,
        }
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.select("doc_id"), [(row.doc_id,) for row in schedule])

import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from boletim.llm import jobs
from boletim.llm.arrays import flatten_text_bytes
from boletim.llm.chunk_dedup import GEAR, find_chunk_boundaries, remove_repeated_chunks
from tests.llm.corpora import (
    documents,
    load_document_texts,
    odd_rows,
    generate_text,
    texts_by_id,
)
from tests.support.rows import assert_same_rows

NO_CUT = 2**32 - 1


def reference_chunk_boundaries(data):
    rolling_hash, gear, hashes = 0, GEAR.tolist(), []
    for i, byte in enumerate(data):
        rolling_hash = ((rolling_hash << 2) + gear[byte]) & NO_CUT
        hashes.append(NO_CUT if i < 16 or 0x80 <= byte < 0xC0 else rolling_hash)
    positions = range(16, len(data))
    boundaries = [
        i for i in positions if NO_CUT > hashes[i] == min(hashes[i - 16 : i + 17])
    ]
    return sorted({0, *boundaries, len(data)})


def reference_chunk_dedup(texts, min_bytes=100):
    """Remove byte windows seen in earlier documents, extending each to character boundaries."""
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        char_offsets = accumulate((len(char.encode()) for char in text), initial=0)
        char_spans = [(a, b) for a, b in pairwise(char_offsets) for _ in range(a, b)]
        spans = [
            (a, b) for (a, _), (_, b) in zip(char_spans, char_spans[min_bytes - 1 :])
        ]
        removed = {i for a, b in spans if data[a:b] in seen for i in range(a, b)}
        seen.update(data[a:b] for a, b in spans)
        deduplicated = bytes(byte for i, byte in enumerate(data) if i not in removed)
        yield doc_id, len(data), len(removed), deduplicated.decode()


def test_insertion_changes_only_nearby_chunks():
    def get_chunks(text):
        data, offsets = flatten_text_bytes(pa.array([text]))
        return {
            data[a:b].tobytes()
            for a, b in pairwise(find_chunk_boundaries(data, offsets, 16))
        }

    text = generate_text(0, 2000)
    assert (
        len(get_chunks(text)) > 300
        and len(get_chunks(text) - get_chunks(f"{text[:99]}!{text[99:]}")) <= 3
    )


def test_chunk_boundaries_match_reference():
    text = generate_text(0, 20_000)
    assert find_chunk_boundaries(
        *flatten_text_bytes(pa.array([text])), 16
    ).tolist() == reference_chunk_boundaries(text.encode())


def test_fully_removes_repeated_passages_of_51_short_words(spark):
    rng = random.Random(0)
    passages = [" ".join(rng.choices("0123456789", k=51)) for _ in range(100)]
    rows = [
        (i, f"{generate_text(i, 20)}({passage}){generate_text(i, 5)}")
        for i, passage in enumerate(passages)
    ]
    rows += [(100 + i, f"{i}[{passage}]") for i, passage in enumerate(passages)]
    rows += [(200 + i, f"{i}<{passage[:99]}>") for i, passage in enumerate(passages)]
    actual = remove_repeated_chunks(documents(spark, rows)).filter("n_removed > 0")
    assert dict(actual["doc_id", "text"].collect()) == {
        100 + i: f"{i}[]" for i in range(100)
    }


@pytest.mark.parametrize(
    ("min_bytes", "radius"), [(100, 16), (100, 2), (100, 30), (20, 16)]
)
def test_removes_overlapping_excerpts_regardless_of_radius(
    spark, in_small_parts, min_bytes, radius
):
    rng = random.Random(1)
    source = "".join(rng.choices("ab 1çã€₭😀😁", k=9000))
    starts = rng.choices(range(len(source)), k=200)
    rows = [
        (i, source[start : start + rng.randint(0, 150)])
        for i, start in enumerate(starts)
    ]
    actual = remove_repeated_chunks(documents(spark, rows), min_bytes, radius).drop(
        "spans"
    )
    assert_same_rows(actual, reference_chunk_dedup(texts_by_id(rows), min_bytes))


def test_job_matches_reference(spark, corpus_dir):
    actual = jobs.repeated_passage_removal(spark, corpus_dir).drop("spans")
    assert_same_rows(actual, reference_chunk_dedup(load_document_texts(corpus_dir)))


def test_removes_shifted_duplicates_and_preserves_other_text(spark, in_small_parts):
    originals = [(i, generate_text(i, 300)) for i in range(100, 160)]
    partial_copies = [
        (
            i + 100,
            " ".join(
                [
                    generate_text(i + 100, i),
                    *text.split()[70:121],
                    generate_text(i + 200, 30),
                ]
            ),
        )
        for i, text in originals
    ]
    exact_copies = [(i, originals[0][1]) for i in range(300, 340)]
    partial_copies += [(299, originals[1][1] * 3), odd_rows()[6]]
    rows = (
        originals
        + partial_copies
        + exact_copies
        + [(400, generate_text(400, 99) * 3), *odd_rows()]
    )
    actual = remove_repeated_chunks(documents(spark, rows)).drop("spans").collect()
    assert_same_rows(actual, reference_chunk_dedup(texts_by_id(rows)))
    assert {row.doc_id for row in actual if row.n_removed} == dict(
        partial_copies + exact_copies
    ).keys()
    assert all(row.text == "" for row in actual if row.doc_id in dict(exact_copies))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0

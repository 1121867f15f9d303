import hashlib
import random
import re
from itertools import compress

import pyarrow as pa
import pytest

from boletim.llm import jobs
from boletim.llm.arrays import flatten_text_bytes
from boletim.llm.suffix_dedup import remove_repeated_strings
from boletim.llm.suffix_sorting import build_suffix_arrays
from tests.llm.corpora import (
    documents,
    load_document_texts,
    odd_rows,
    generate_text,
    texts_by_id,
)
from tests.support.rows import assert_same_rows


def reference_suffix_dedup(texts, length):
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        substrings = [data[i : i + length] for i in range(len(data) - length + 1)]
        keep_mask = bytearray([1]) * len(data)
        for i in (i for i, substring in enumerate(substrings) if substring in seen):
            keep_mask[i : i + length] = bytes(length)
        seen.update(substrings)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        yield doc_id, len(data), keep_mask.count(0), spans, bytes(
            compress(data, keep_mask)
        )


def test_suffix_arrays_match_sorted_suffixes():
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"ab\0\xffc"[: i % 5 + 1], k=i % 70)) for i in range(2000)
    ]
    texts += [
        b"graindraining",
        b"mississippi",
        b"abaab" * 200,
        generate_text(0, 300).encode(),
    ]
    data, offsets = flatten_text_bytes(pa.array(texts))
    expected = [
        offset + i
        for offset, text in zip(offsets, texts)
        for _, i in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_job_matches_reference(spark, corpus_dir):
    expected = [
        (*fields, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *fields, spans, deduplicated in reference_suffix_dedup(
            load_document_texts(corpus_dir), 50
        )
    ]
    assert_same_rows(jobs.repeated_string_removal(spark, corpus_dir), expected)


@pytest.mark.parametrize("length, crowd", [(50, 32), (50, 2), (12, 5), (1, 32)])
def test_handles_frequent_substrings_overlaps_and_edge_cases(
    spark, in_small_parts, length, crowd
):
    rng = random.Random(0)
    passage = generate_text(5, 40)
    texts = [
        f"{generate_text(i, 150)} {passage[i % 9 :]} {generate_text(-i, 3)}"
        for i in range(100, 180)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=400)) for _ in range(20)]
    texts += [passage[:30], passage[30:60], "x" * 49, "x" * 50, "x" * 50]
    texts.append(generate_text(1, 30_000)[999:70_000])
    rows = [*zip(rng.sample(range(10_000, 2**62), len(texts)), texts), *odd_rows()]
    actual = remove_repeated_strings(documents(spark, rows), length, crowd)
    assert_same_rows(actual, reference_suffix_dedup(texts_by_id(rows), length))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(i, "short") for i in range(50)]])
def test_handles_empty_corpus_and_texts_below_min_length(spark, rows):
    actual = remove_repeated_strings(documents(spark, rows))
    assert_same_rows(actual, reference_suffix_dedup(texts_by_id(rows), 50))

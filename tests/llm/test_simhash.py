import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from boletim.llm import jobs
from boletim.llm.gray_index import find_near_duplicate_edges
from boletim.llm.simhash import simhash_groups
from tests.llm.corpora import (
    documents,
    load_document_texts,
    odd_rows,
    generate_text,
    texts_by_id,
)
from tests.support.rows import assert_same_rows, to_tuples

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def find_close_pairs(codes, max_distance):
    pairs = ((a, b) for a in codes for b in codes if a < b)
    return [
        (a, b)
        for a, b in pairs
        if ((codes[a] ^ codes[b]) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    return [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    ]


def test_job_matches_all_pairs_reference(spark, corpus_dir):
    groups = reference_groups(load_document_texts(corpus_dir))
    expected = [
        (doc_id, f"{simhash:016x}", component) for doc_id, simhash, component in groups
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)


def test_handles_duplicates_near_duplicates_and_edge_cases(spark, in_small_parts):
    base_text = generate_text(2, 600)
    rows = [
        (i, f"{base_text} {generate_text(i, i % 7)}") for i in range(30)
    ] + odd_rows()
    groups = to_tuples(simhash_groups(documents(spark, rows)))
    actual = [
        (doc_id, simhash & ALL_BITS, component) for doc_id, simhash, component in groups
    ]
    assert_same_rows(actual, reference_groups(texts_by_id(rows)))
    assert sum(component == 0 for *_, component in actual) > 20


@pytest.mark.parametrize("distance", [1, 4])
def test_index_components_match_all_pairs_reference(spark, in_small_parts, distance):
    rng, codes = random.Random(distance), [0, ALL_BITS]
    for _ in range(300):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance + 1, 30])
        )
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes = np.unique(np.array(codes, np.uint64)).view(np.int64).tolist()
    edges = to_tuples(
        find_near_duplicate_edges(
            spark.createDataFrame(zip(codes), "code long"), distance
        )
    )
    expected = find_close_pairs({code: code for code in codes}, distance)
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, expected)


def test_dense_cluster_produces_linear_edge_count(spark):
    codes = [1 << a | 1 << b for a in range(50) for b in range(a)]
    edges = find_near_duplicate_edges(spark.createDataFrame(zip(codes), "code long"), 4)
    assert len(codes) - 1 <= edges.count() < 5 * len(codes)

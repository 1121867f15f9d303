import math

import numpy as np
import pytest

from boletim.llm import jobs
from boletim.llm.cover_tree import CoverTree, DualTreeSearch
from boletim.llm.vector_search import quantize, top_inner_products
from boletim.plans import get_job_sql
from tests.llm.corpora import with_conflicting_columns
from tests.support.rows import assert_same_rows, run_sql


def reference_top_k(vectors, query_id, k):
    query_vector = vectors[query_id]
    candidate_ids = vectors.keys() - {query_id}
    scores = [
        (-sum(a * b for a, b in zip(query_vector, vectors[i])), i)
        for i in candidate_ids
    ]
    return [
        (query_id, rank + 1, i, -score)
        for rank, (score, i) in enumerate(sorted(scores)[:k])
    ]


def make_quantized_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(df))


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(get_job_sql(jobs.best_matching_vectors), corpus_dir)
    assert_same_rows(jobs.best_matching_vectors(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "width, spread, most_scored", [(3, 1000, 0.3), (4, 2, 0.5), (40, 2**27, 1.2)]
)
def test_tree_pruning_preserves_exact_top_k(width, spread, most_scored):
    points = np.random.default_rng(0).integers(-spread, spread + 1, (4000, width))
    ids = np.arange(len(points))[::-1]
    search = DualTreeSearch(points[::8], ids[::8], 5)
    search.visit(CoverTree(points), ids)
    actual = search.matches().T.tolist()
    expected = [
        (query_id, ids[i], scores[i])
        for query_id, scores in zip(ids[::8], points[::8] @ points.T)
        for i in [i for i in np.lexsort((ids, -scores))[:6] if ids[i] != query_id][:5]
    ]
    assert_same_rows(actual, expected)
    assert search.scored_pairs < most_scored * 500 * 4000


@pytest.mark.parametrize("width, spread", [(3, 1000), (4, 2), (40, 2**27)])
def test_multi_tree_search_matches_single_tree_search(width, spread):
    rng = np.random.default_rng(2)
    points = rng.integers(-spread, spread + 1, (1500, width))
    ids = rng.permutation(1500)
    single_tree_search, multi_tree_search = (
        DualTreeSearch(points[::8], ids[::8], 5) for _ in range(2)
    )
    single_tree_search.visit(CoverTree(points), ids)
    for indices in np.split(np.arange(1500), [2, 400, 900]):
        multi_tree_search.visit(CoverTree(points[indices]), ids[indices])
    assert multi_tree_search.matches().tolist() == single_tree_search.matches().tolist()


def test_existing_matches_prune_lower_scoring_tree():
    points = np.random.default_rng(3).integers(900, 1000, (500, 8))
    ids = np.arange(500)
    search = DualTreeSearch(points[:100], ids[:100], 5)
    search.visit(CoverTree(points), ids)
    scored_pairs_before = search.scored_pairs
    search.visit(CoverTree(points // 2), ids + 500)
    assert search.scored_pairs == scored_pairs_before


@pytest.mark.parametrize("k", [3, 100])
def test_handles_multiple_blocks_ties_and_edge_cases(spark, in_small_parts, k):
    valid = dict(
        enumerate((np.random.default_rng(1).integers(-2, 3, (50, 3)) / 3).tolist())
    )
    valid |= {-1: [], -2: [0.5], -3: [1e5, -1e5, 1e5, 7.0], -4: [0.0, 0.0, 0.0]}
    invalid = [None, [None, 1.0], [math.nan], [math.inf], [1e30]]
    rows = [*valid.items(), (0, valid[0]), (None, [1.0]), *enumerate(invalid, 100)]
    quantized = {
        i: [math.floor(1024 * x) for x in vector] for i, vector in valid.items()
    }
    vectors = make_quantized_df(spark, rows)
    expected = [row for i in quantized for row in reference_top_k(quantized, i, k)]
    assert_same_rows(top_inner_products(vectors, vectors, k), expected)


def test_returns_no_matches_without_candidate_pairs(spark):
    single_df = make_quantized_df(spark, [(1, [1.0])])
    empty_df = make_quantized_df(spark, [])
    for inputs in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert top_inner_products(*inputs).count() == 0

"""Compare each operator with a brute-force reference implementation on skewed data."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim.errors import ConstraintError
from boletim.operators.constraints import Constraint, enforce_constraints
from boletim.operators.graph import connected_components, find_roots
from boletim.operators.joins import salted_join
from boletim.operators.ordering import with_preceding, with_running_total
from boletim.operators.percentiles import exact_percentiles
from boletim.operators.similarity import find_nearest_texts, find_similar_texts
from tests.support.by_hand import group_by
from tests.support.rows import assert_same_rows, make_string_df, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def events():
    rng = Random(3)
    groups = ["hot"] * 12 + ["a", "z", None]
    return [
        (rng.choice(groups), i, rng.choice([None, None, 1, 2, 7])) for i in range(300)
    ]


def largest_task_share(df):
    counts = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(counts.values()) / counts.total()


def test_running_total(spark, events):
    events = [(group, i, value or 0) for group, i, value in events]
    expected = [
        (*row, running_total, sum(r[2] for r in rows))
        for rows in group_by(events, lambda row: row[0]).values()
        for row, running_total in zip(rows, accumulate(r[2] for r in rows))
    ]
    df = spark.createDataFrame(events, "g string, at int, weight int")
    assert_same_rows(with_running_total(df, ["g"], ["at"], "weight"), expected)


def test_preceding_value_is_forward_filled_across_all_null_partitions(
    spark, settings, events
):
    events = [(group, i, None if 60 < i < 250 else value) for group, i, value in events]
    last_non_null, expected = {}, []
    for group, i, value in events:
        expected.append((group, i, value, last_non_null.get(group)))
        last_non_null[group] = value or last_non_null.get(group)
    df = spark.createDataFrame(events, "g string, at int, value int")
    with settings({"spark.sql.shuffle.partitions": "16"}):
        result_df = with_preceding(df, ["g"], ["at"], "value")
        assert_same_rows(result_df, expected)
        assert largest_task_share(result_df) < 0.3


def test_exact_percentiles_match_numpy(spark, events):
    rows = [(group, value and float(value * (i % 9))) for group, i, value in events] + [
        ("one", 5.0),
    ]
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    non_null_by_group = group_by(
        (row for row in rows if row[1] is not None), lambda row: row[0]
    )
    expected = [
        (
            group,
            len(group_rows),
            *np.quantile([value for _, value in group_rows], list(quantiles.values())),
        )
        for group, group_rows in non_null_by_group.items()
    ]
    df = spark.createDataFrame(rows, "g string, value double")
    assert_same_rows(exact_percentiles(df, ["g"], "value", quantiles), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    left_df = spark.createDataFrame(events, "g string, at int, value int")
    right_df = make_string_df(
        spark, "g label", [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "n")]
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["g"], how), left_df.join(right_df, ["g"], how)
    )


def test_salted_join_reduces_partition_skew(spark, settings, events):
    left_df = spark.createDataFrame(events, "g string, at int, value int")
    right_df = make_string_df(spark, "g label", [("hot", "x")])
    with settings({"spark.sql.shuffle.partitions": "16"}):
        assert largest_task_share(left_df.join(right_df, "g", "left")) > 0.7
        assert largest_task_share(salted_join(left_df, right_df, ["g"], "left")) < 0.2


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_find_roots_resolves_chains_and_stars_and_excludes_cycles(spark):
    chain = {f"c{n + 1}": f"c{n}" for n in range(40)}
    star = {f"s{n}": "c3" for n in range(50)}
    cycles = {"x": "y", "y": "z", "z": "x", "tail": "x", "p": "q", "q": "p"}
    edges_df = make_string_df(
        spark, "node parent", list((chain | star | cycles).items())
    )
    expected = [(node, "c0", int(node[1:])) for node in chain] + [
        (node, "c0", 4) for node in star
    ]
    assert_same_rows(find_roots(edges_df), expected)


def test_connected_components_match_naive_union_find(spark):
    rng = Random(4)
    edges = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(70)]
    edges += [(f"c{n}", f"c{n + 1}") for n in range(30)] + [
        ("hub", f"s{n}") for n in range(40)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    labels_df = connected_components(
        make_string_df(spark, "x y", [*edges, ("alone", None), ("s", "s")])
    )
    actual = group_by(to_tuples(labels_df), lambda row: row[1]).values()
    assert {frozenset(node for node, _ in rows) for rows in actual} == {
        component for component in components.values() if len(component) > 1
    }


def test_graph_operators_handle_empty_input(spark):
    empty_df = make_string_df(spark, "node parent", [])
    assert find_roots(empty_df).isEmpty() and connected_components(empty_df).isEmpty()


def edit_distance(a, b):
    row = range(len(b) + 1)
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for i, y in enumerate(b):
            row.append(min(prev_row[i] + (x != y), prev_row[i + 1] + 1, row[i] + 1))
    return row[-1]


@pytest.mark.parametrize("max_distance, pairs_per_entry", [(1, 16), (3, 4)])
def test_find_similar_texts_matches_all_pairs_comparison(
    spark, max_distance, pairs_per_entry
):
    rng = Random(5)

    def generate_rows():
        return [
            (
                rng.choice("AAAB"),
                rng.choice(["", "escola "])
                + "".join(rng.choices("abç😀", k=rng.randrange(9))),
            )
            for _ in range(120)
        ]

    left = generate_rows()
    right = generate_rows()
    null_rows = [("A", None), (None, "a")]
    expected = {
        (left_block, a, b, edit_distance(a, b))
        for left_block, a in left
        for right_block, b in right
        if left_block == right_block and edit_distance(a, b) <= max_distance
    }
    input_dfs = (
        make_string_df(spark, "town name", rows + null_rows) for rows in (left, right)
    )
    assert_same_rows(
        find_similar_texts(*input_dfs, ["town"], "name", max_distance, pairs_per_entry),
        expected,
    )


def test_numbered_names_match_only_at_minimum_edit_distance(spark, monkeypatch):
    monkeypatch.setattr("boletim.operators.similarity.ENTRIES_PER_TASK", 1000)
    right = [("A", f"escola {number:04d}") for number in range(0, 6000, 2)]
    left = [("A", f"escola {number:04d}") for number in range(3000)] + [
        ("A", "escola 77x")
    ]
    input_dfs = (make_string_df(spark, "town name", rows) for rows in (left, right))
    pairs = to_tuples(find_nearest_texts(*input_dfs, ["town"], "name", 3))
    assert len({pair[1] for pair in pairs}) == len(left) and len(pairs) < 4 * len(left)
    for _, name in left[::333] + left[-1:]:
        distances = {other: edit_distance(name, other) for _, other in right}
        min_dist = min(distances.values())
        expected = [
            ("A", name, other, min_dist)
            for other, d in distances.items()
            if d == min_dist
        ]
        assert_same_rows([pair for pair in pairs if pair[1] == name], expected)


def test_constraint_violations(spark):
    rows = [("1", "a"), ("1", None), (None, "b"), (None, "b"), ("", "c"), ("2", "d")]
    df = make_string_df(spark, "code label", rows)
    constraint = Constraint(("code",), ("label",))
    assert_same_rows(
        constraint.violations(df),
        [("1", "duplicate_key", 2), ("1", "null_label", 1), (None, "null_key", 2)],
    )
    with pytest.raises(ConstraintError):
        enforce_constraints(df, [constraint])
    enforce_constraints(make_string_df(spark, "code label", rows[-2:]), [constraint])

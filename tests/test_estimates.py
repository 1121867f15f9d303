"""Tests that sketches and samples stay within bounds and models beat baselines on a holdout year."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim.census import FACT_MEASURES, FLAGS
from boletim.plans.estimates import predictions, profiles, sampling, sketches
from boletim.sources.tables import read_table, read_tables
from tests.support.by_hand import group_by
from tests.support.facts import (
    enrolments,
    greatest,
    school_years,
    load_schools_for_year,
)
from tests.support.rows import (
    assert_same_rows,
    make_staging_df,
    read_table_rows,
    to_tuples,
)

MIN_SAMPLE_SIZE = 500


def test_approx_school_counts_are_within_five_percent(spark, data_dir):
    codes_by_state = {}
    for (year, code), rows in school_years(data_dir).items():
        for row in rows:
            codes_by_state.setdefault(row["sg_uf"], {}).setdefault(
                int(year), set()
            ).add(code)
    exact = {
        (state, first, last): len(
            set().union(*(years[y] for y in years if first <= y <= last))
        )
        for state, years in codes_by_state.items()
        for first, last in combinations_with_replacement(sorted(years), 2)
    }
    rows = to_tuples(sketches.approx_school_counts(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], exact)
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]]) for row in rows
    )


def test_size_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sizes = {}
    for key, rows in school_years(data_dir).items():
        if key in enrolments(data_dir):
            sizes.setdefault((key[0], greatest(rows, "sg_uf")), []).append(
                enrolments(data_dir)[key]
            )
    rows = to_tuples(sketches.approx_school_size_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in sizes.items()]
    )
    for year, state, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, size in enumerate(sorted(sizes[year, state]), 1)
                if size == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_schools_and_exclude_rare_ones(
    spark, data_dir
):
    reported = group_by(
        to_tuples(sketches.approx_heavy_schools(spark, data_dir)), lambda row: row[0]
    )
    for table_name in FACT_MEASURES:
        counts = Counter(
            row["co_entidade"] for row in read_table_rows(data_dir, table_name)
        )
        del counts[None]
        heavy_hitters = {
            code for code, count in counts.items() if count >= 0.01 * counts.total()
        }
        assert heavy_hitters <= {row[1] for row in reported[table_name]}
        for _, code, estimate, total in reported[table_name]:
            assert total == counts.total() and counts[code] >= 0.005 * total
            assert abs(estimate - counts[code]) <= 0.005 * total


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 100 = 0, 'heavy', string(id)) AS co_entidade"
    )
    ((_, code, estimate, _),) = to_tuples(
        sketches.find_heavy_hitter_schools({"turma": df})
    )
    assert code == "heavy" and abs(estimate - 2000) <= 200


def test_sample_takes_five_percent_of_each_stratum(spark, data_dir):
    schools = load_schools_for_year(data_dir, "2025")
    strata = group_by(
        schools, lambda code: tuple(greatest(schools[code], c) for c in sampling.STRATA)
    )
    expected = []
    for stratum, codes in strata.items():
        sample_size = math.ceil(len(codes) / 20)
        expected += [
            (*stratum, i + 1, len(codes), len(codes) / sample_size)
            for i in range(sample_size)
        ]
    rows = to_tuples(sampling.stratified_audit_sample(spark, data_dir))
    assert_same_rows([(*row[:3], *row[4:]) for row in rows], expected)
    assert len({row[3] for row in rows}) == len(rows)
    assert all(row[3] in strata[row[:2]] for row in rows)

    escola_df = read_table(spark, data_dir, "escola")
    assert_same_rows(
        sampling.sample_schools(escola_df.union(escola_df).repartition(5)), rows
    )
    assert set(to_tuples(sampling.sample_schools(escola_df, seed="another"))) != set(
        rows
    )


def test_profile_clusters_have_low_inertia_and_correct_centroid_distances(
    spark, data_dir
):
    features = {
        code: (
            *(float(any(row[flag] == "1" for row in rows)) for flag in FLAGS),
            math.log10(1 + max(enrolments(data_dir).get(("2025", code), 0), 0)),
        )
        for code, rows in load_schools_for_year(data_dir, "2025").items()
    }
    rows = to_tuples(profiles.school_profile_clusters(spark, data_dir))
    expected = []
    assignments = {row[0]: row[2] for row in rows}
    for cluster, codes in group_by(features, assignments.get).items():
        points = np.array([features[code] for code in codes])
        distances = ((points - points.mean(axis=0)) ** 2).sum(axis=1)
        expected += [(c, features[c][-1], cluster, d) for c, d in zip(codes, distances)]
    assert_same_rows(rows, expected)
    assert set(assignments.values()) <= set(range(6))
    assert len({(features[c], assignments[c]) for c in features}) == len(
        set(features.values())
    )
    if len(rows) >= MIN_SAMPLE_SIZE:
        total_sum_of_squares = np.var(list(features.values()), axis=0).sum() * len(rows)
        assert sum(row[3] for row in rows) <= 0.55 * total_sum_of_squares


def test_internet_imputation_beats_base_rate(spark, data_dir):
    labels = {}
    for key, rows in school_years(data_dir).items():
        flag_values = {row["in_internet"] for row in rows}
        labels[key] = (
            True if "1" in flag_values else False if "0" in flag_values else None
        )
    rows = to_tuples(predictions.internet_flag_imputation(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(c, v) for (y, c), v in labels.items() if y == "2025"],
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    y_true, y_prob = np.array([row[1:] for row in rows if row[1] is not None]).T
    if len(y_true) >= MIN_SAMPLE_SIZE:
        base_rate = np.mean(
            [v for (year, _), v in labels.items() if year < "2025" and v is not None]
        )
        assert np.mean((y_true - y_prob) ** 2) <= 0.8 * np.mean(
            (y_true - base_rate) ** 2
        )


def test_closure_risk_ranks_closed_schools_higher(spark, data_dir):
    open_schools = load_schools_for_year(data_dir, "2025")
    rows = to_tuples(predictions.school_closure_risk(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(c, c not in open_schools) for c in load_schools_for_year(data_dir, "2024")],
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    if len(rows) >= MIN_SAMPLE_SIZE:
        closed_scores, open_scores = (
            np.array([r[2] for r in rows if r[1] == is_closed])
            for is_closed in (True, False)
        )
        assert (
            np.mean(np.sign(np.subtract.outer(closed_scores, open_scores)) + 1) / 2
            >= 0.62
        )


def test_forecast_beats_previous_year_baseline(spark, data_dir):
    totals = enrolments(data_dir)
    rows = to_tuples(predictions.enrolment_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (c, n, totals.get(("2025", c)))
            for (y, c), n in totals.items()
            if y == "2024" and n > 0
        ],
    )
    assert all(0 < row[3] < math.inf for row in rows)
    baseline, actual, forecast = np.log(
        [row[1:] for row in rows if (row[2] or 0) > 0]
    ).T
    if len(actual) >= MIN_SAMPLE_SIZE:
        assert np.median(abs(forecast - actual)) < 0.9 * np.median(
            abs(baseline - actual)
        )


MODELS = {
    predictions.impute_internet: ("escola", "matricula"),
    predictions.closure_risk: ("escola", "matricula"),
    predictions.forecast_enrolment: ("matricula",),
}


@pytest.mark.parametrize("model", MODELS)
def test_predictions_have_no_target_leakage(spark, awkward_dir, model):
    tables = read_tables(spark, awkward_dir, *MODELS[model])
    is_training_year = F.col("nu_ano_censo") < "2025"
    masked_tables = {name: df.filter(is_training_year) for name, df in tables.items()}
    if model is predictions.impute_internet:
        masked_escola_df = tables["escola"].withColumn(
            "in_internet", F.when(is_training_year, F.col("in_internet"))
        )
        masked_tables = tables | {"escola": masked_escola_df}
    full_predictions, masked_predictions = (
        {row[0]: row[-1] for row in model(**inputs).collect()}
        for inputs in (tables, masked_tables)
    )
    assert full_predictions == pytest.approx(masked_predictions, rel=1e-6)


@pytest.mark.parametrize("model", [*MODELS, profiles.cluster_schools])
@pytest.mark.parametrize("years", [[], ["2024", "2025"]])
def test_models_handle_insufficient_training_data(spark, model, years):
    rows = [(year, "1", "10") for year in years]
    tables = {
        name: make_staging_df(spark, name, "nu_ano_censo co_entidade qt_mat_bas", rows)
        for name in MODELS.get(model, ("escola", "matricula"))
    }
    results = model(**tables).collect()
    assert len(results) == bool(years) and all(row[-1] is not None for row in results)

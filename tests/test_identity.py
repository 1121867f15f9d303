"""Entity resolution tests using synthetic schools and school-reported code changes."""

import random

import pytest

from boletim.census import FLAGS
from boletim.plans.identity.entities import (
    MatchRules,
    resolve_schools,
    school_entity_resolution,
)
from tests.support.by_hand import group_by
from tests.support.facts import greatest, school_years
from tests.support.rows import make_staging_df

TABLES = ("escola", "matricula")


def test_disambiguates_same_name_schools_by_size_and_keeps_unrelated_ones_separate(
    spark,
):
    rows = [
        ("2022", "small", "Escola São João", "10", "50"),
        ("2022", "large", "Escola São João", "10", "900"),
        ("2023", "small 2", "ESCOLA  SAO JOAO - SEDE NOVA", "10", "52"),
        ("2023", "large 2", "Escola São Joõa", "10", "880"),
        ("2025", "large 3", "Escola São João", "10", "870"),
        ("2023", "elsewhere", "Escola São João", "20", "50"),
        ("2023", "unlike", "Colégio Ipê Amarelo", "10", "50"),
        ("2023", "nameless", None, "10", "50"),
    ]
    columns = "nu_ano_censo co_entidade no_entidade co_municipio qt_mat_bas"
    resolved_df = resolve_schools(
        *(make_staging_df(spark, t, columns, rows) for t in TABLES)
    )
    assert {row.id_escola: row.entity_id for row in resolved_df.collect()} == {
        row[1]: row[1].split()[0] for row in rows
    }


def run_predecessor_matching(spark, schools, rules=MatchRules()):
    """Return a mapping from each matched school code to its predecessor's code.

    Each school is (year, code, name, enrolment, value), where value is `1` or `0` and
    determines all other compared attributes.
    """
    attributes = ["tp_dependencia", "tp_localizacao", *FLAGS]
    columns = "nu_ano_censo co_entidade no_entidade qt_mat_bas co_municipio qt_salas "
    rows = [
        (*school, "10", f"{value}2", *[value] * len(attributes))
        for *school, value in schools
    ]
    tables = (
        make_staging_df(spark, t, columns + " ".join(attributes), rows) for t in TABLES
    )
    resolved_df = resolve_schools(*tables, rules).dropna(subset="previous_code")
    return dict(resolved_df["id_escola", "previous_code"].collect())


def test_matches_on_full_name_and_attributes_and_falls_back_to_next_best_candidate(
    spark,
):
    schools = [
        ("2022", "rui", "EMEF - Rui Barbosa", "300", "1"),
        ("2023", "santos", "EMEF - Santos Dumont", "300", "1"),
        ("2022", "rich", "Colégio Ipê", "100", "1"),
        ("2023", "poor", "Colégio Ipê", "100", "0"),
        ("2022", "first", "Escola do Campo", "100", "1"),
        ("2022", "second", "Escola do Campo", "120", "1"),
        ("2023", "winner", "Escola do Campo", "100", "1"),
        ("2023", "loser", "Escola do Campo", "101", "1"),
    ]
    assert run_predecessor_matching(spark, schools) == {
        "winner": "first",
        "loser": "second",
    }


def test_school_with_null_name_fills_gap_year_in_match(spark):
    schools = [
        ("2022", "old", "Escola Rural", "100", "1"),
        ("2023", "between", None, "100", "1"),
        ("2023", "stranger", None, "100", "0"),
        ("2024", "new", "Escola Rural", "100", "1"),
    ]
    assert run_predecessor_matching(spark, schools) == {
        "new": "between",
        "between": "old",
    }


@pytest.mark.parametrize("crowd", [2, 100])
def test_prefers_same_name_candidate_with_matching_attributes_over_closer_size(
    spark, crowd
):
    schools = [
        ("2022", str(size), "Escola Rural", str(size), "0") for size in range(60, 104)
    ]
    schools += [("2022", "true", "Escola Rural", "104", "1")]
    schools += [("2023", "new", "Escola Rural", "100", "1")]
    assert run_predecessor_matching(spark, schools, MatchRules(crowd=crowd)) == {
        "new": "true"
    }


def run_record_linkage(spark, schools, block_threshold):
    """Return a mapping from each matched school code to (predecessor code, match score).

    Each school is (year, code, name, enrolment, rooms, attributes), where attributes holds
    one value per category and flag column.
    """
    columns = "nu_ano_censo co_entidade no_entidade qt_mat_bas qt_salas co_municipio "
    columns += " ".join(["tp_dependencia", "tp_localizacao", *FLAGS])
    rows = [(*school, "10", *attributes) for *school, attributes in schools]
    tables = (make_staging_df(spark, t, columns, rows) for t in TABLES)
    resolved_df = resolve_schools(*tables, MatchRules(crowd=block_threshold)).dropna(
        subset="previous_code"
    )
    return {
        row.id_escola: (row.previous_code, row.match_score)
        for row in resolved_df.collect()
    }


@pytest.mark.parametrize("crowd", [2, 1000])
def test_finds_predecessor_with_one_changed_flag_in_large_block(spark, crowd):
    schools = [
        ("2022", "true", "Escola Rural", "100", "9", "11111110"),
        ("2023", "new", "Escola Rural", "100", "9", "11111111"),
        ("2019", "before", "Colégio Ipê", "500", "20", "11111111"),
        ("2020", "between", None, "500", "20", "11111110"),
        ("2021", "after", "Colégio Ipê", "500", "20", "11111111"),
    ]
    for i in range(33):
        schools.append(
            ("2022", f"namesake {i}", "Escola Rural", str(20 + i), "5", "11110000")
        )
        schools.append(("2020", f"nameless {i}", None, str(20 + i), "5", "11110000"))
    assert run_record_linkage(spark, schools, crowd) == {
        "new": ("true", 0.975),
        "after": ("between", 0.775),
        "between": ("before", 0.775),
    }


def test_block_threshold_does_not_affect_matches_with_conflicts_ties_and_nulls(spark):
    rng = random.Random(0)
    schools = [
        (
            rng.choice(["2021", "2021", "2022", "2023"]),
            str(code),
            rng.choice(["Escola Rural", "Escola Rural", "Escola Rurau", None]),
            rng.choice(["40", "90", "100", "110", None]),
            rng.choice(["4", "5", "12", None]),
            rng.choices(["1", "0", None], [12, 1, 1], k=8),
        )
        for code in range(50)
    ]
    all_pairs_matches = run_record_linkage(spark, schools, 1000)
    assert (
        len(all_pairs_matches) > 10
        and run_record_linkage(spark, schools, 2) == all_pairs_matches
    )


def test_entities_form_code_chains_and_recover_reported_code_changes(spark, data_dir):
    rows = school_entity_resolution(spark, data_dir).collect()
    by_code = {row.id_escola: row for row in rows}
    assert len(by_code) == len(rows) and by_code.keys() == {
        code for _, code in school_years(data_dir)
    }
    sorted_rows = sorted(rows, key=lambda row: row.first_year)
    for entity_id, chain in group_by(sorted_rows, lambda row: row.entity_id).items():
        assert chain[0].id_escola == entity_id and chain[0].entity_codes == len(chain)
        assert [row.previous_code for row in chain] == [
            None,
            *(row.id_escola for row in chain[:-1]),
        ]

    reported = {
        code: previous_code
        for (_, code), records in school_years(data_dir).items()
        if (previous_code := greatest(records, "co_entidade_anterior")) in by_code
        and by_code[previous_code].last_year + 1 == by_code[code].first_year
    }
    if len(reported) >= 30:
        matched = [code for code in reported if by_code[code].previous_code is not None]
        correct = [
            code for code in matched if by_code[code].previous_code == reported[code]
        ]
        assert len(correct) >= 0.85 * len(reported) and len(correct) >= 0.97 * len(
            matched
        )

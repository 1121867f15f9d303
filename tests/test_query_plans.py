"""Tests for the physical plan properties that determine whether jobs scale to large data."""

import re

import pytest

from boletim.plans import all_jobs

# Jobs that run as a single query, so one physical plan covers the whole job.
SINGLE_QUERIES = [
    "escolas_por_uf_dependencia",
    "escolas_por_uf_localizacao",
    "percentual_escolas_infraestrutura",
    "turmas_por_escola_uf",
    "matriculas_por_uf_dependencia",
    "razao_alunos_por_turma",
    "school_year_summary",
    "municipality_indicators",
    "enrolment_cube",
    "enrolment_year_over_year",
    "enrolment_composition",
    "most_crowded_schools",
    "students_per_teacher",
    "students_without_infrastructure",
    "grade_cohort_retention",
    "fact_join_reconciliation",
]


@pytest.fixture
def plan_of(spark, given_tables, capsys):
    def explain(name, mode):
        all_jobs()[name](spark, str(given_tables / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_QUERIES)
def test_scans_are_pruned_and_aggregated_before_any_shuffle(as_if_large, plan_of, name):
    tree, _, details = plan_of(name, "formatted").partition("\n\n")
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", tree)
    assert not re.search("ds_observacao|co_unidade", details)

    nodes = re.findall(r"Exchange|Aggregate|Scan parquet", tree)
    scan_parents = {
        parent for parent, node in zip(nodes, nodes[1:]) if node == "Scan parquet"
    }
    assert scan_parents and "Exchange" not in scan_parents


def test_most_crowded_schools_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* 10, Partial", plan_of("most_crowded_schools", "simple")
    )

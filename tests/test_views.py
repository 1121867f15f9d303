"""Tests for the six metric views on a small dataset, with hand-calculated expected results."""

import pytest
from pyspark.errors import PySparkException

from boletim.census import FLAGS
from boletim.functions.numbers import cast_decimals_to_double
from boletim.plans.model.metrics import publish_views, schools_ranked
from boletim.warehouse import views
from boletim.warehouse.catalog import create_scratch_warehouse
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.star import load_star, reload_years
from tests.support.rows import assert_same_rows, make_staging_df

KEY_COLUMNS = "nu_ano_censo co_entidade"

# School 4 is duplicated and has an unknown dependency code, school 5 has a null state,
# school 6 has zero classes, and school 99 appears only in the fact tables.
SCHOOLS = [
    ("2025", "1", "SP", "2", "1", *"111011"),
    ("2025", "2", "SP", "3", "2", "0", None, *"0011"),
    ("2025", "3", "SP", "3", "1", *"109010"),
    ("2025", "4", "RJ", "9", "1", *"111111"),
    ("2025", "4", "RJ", "9", "1", *"011111"),
    ("2025", "5", None, "4", None, *"100000"),
    ("2025", "6", "AC", "1", "2", *"000000"),
    ("2024", "1", "SP", "2", "1", *"010011"),
]
CLASSES = {"1": "120", "2": "80", "4": "2", "5": "1", "6": "0", "99": "no number"}
ENROLMENTS = {
    "1": "150",
    "2": None,
    "3": "51",
    "4": "25",
    "5": "10",
    "6": "5",
    "99": "70",
}

EXPECTED = {
    views.SCHOOLS_BY_DEPENDENCY: [
        ("2025", "SP", "estadual", 1),
        ("2025", "SP", "municipal", 2),
        ("2025", "RJ", None, 1),
        ("2025", None, "privada", 1),
        ("2025", "AC", "federal", 1),
        ("2024", "SP", "estadual", 1),
    ],
    views.SCHOOLS_BY_LOCATION: [
        ("2025", "SP", "urbana", 2),
        ("2025", "SP", "rural", 1),
        ("2025", "RJ", "urbana", 1),
        ("2025", None, None, 1),
        ("2025", "AC", "rural", 1),
        ("2024", "SP", "urbana", 1),
    ],
    views.COVERAGE: [
        ("2025", "SP", 3, 66.67, 33.33, 33.33, 0, 100, 66.67),
        ("2025", "RJ", 1, 50, 100, 100, 100, 100, 100),
        ("2025", None, 1, 100, 0, 0, 0, 0, 0),
        ("2025", "AC", 1, 0, 0, 0, 0, 0, 0),
        ("2024", "SP", 1, 0, 100, 0, 0, 100, 100),
    ],
    views.CLASSES_PER_SCHOOL: [
        ("2025", "SP", 200, 2, 100),
        ("2025", "RJ", 4, 1, 4),
        ("2025", None, 1, 1, 1),
        ("2025", "AC", 0, 1, 0),
        ("2024", "SP", None, 1, None),
    ],
    views.ENROLMENTS_BY_DEPENDENCY: [
        ("2025", "SP", "estadual", 150),
        ("2025", "SP", "municipal", 51),
        ("2025", "RJ", None, 50),
        ("2025", None, "privada", 10),
        ("2025", "AC", "federal", 5),
        ("2024", "SP", "estadual", 90),
    ],
    views.STUDENTS_PER_CLASS: [
        ("2025", "SP", 201, 200, 1.01),
        ("2025", "RJ", 50, 4, 12.5),
        ("2025", "AC", 5, 0, None),
        ("2024", "SP", 90, None, None),
    ],
}


def facts(spark, table, measure, values_2025, value_2024):
    rows = [("2025", *pair) for pair in values_2025.items()] + [
        ("2024", "1", value_2024)
    ]
    return make_staging_df(spark, table, f"{KEY_COLUMNS} {measure}", rows)


def publish(spark):
    warehouse = create_scratch_warehouse(spark)
    columns = f"{KEY_COLUMNS} sg_uf tp_dependencia tp_localizacao {' '.join(FLAGS)}"
    staging_dfs = {
        "escola": make_staging_df(spark, "escola", columns, SCHOOLS),
        "turma": facts(spark, "turma", "qt_tur_bas", CLASSES, None),
        "matricula": facts(spark, "matricula", "qt_mat_bas", ENROLMENTS, "90"),
        "docente": make_staging_df(spark, "docente", KEY_COLUMNS, []),
    }
    load_star(warehouse, star_mappings().values(), staging_dfs)
    for _ in range(2):
        views.create_views(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def published(spark):
    return publish(spark)


@pytest.mark.parametrize("metric", views.METRICS, ids=lambda metric: metric.name)
def test_view_returns_expected_rows(published, metric):
    assert_same_rows(
        cast_decimals_to_double(views.read_view(published, metric)), EXPECTED[metric]
    )


def test_year_filter_prunes_partitions(published, capsys):
    view_df = views.read_view(published, views.STUDENTS_PER_CLASS)
    view_df.filter("ano_censo = '2024'").explain("formatted")
    filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert len(filters) == 3 and all("= 2024" in line for line in filters)


def test_views_reflect_reloads_and_raise_on_non_numeric_joined_quantity(spark):
    warehouse = publish(spark)

    def reload_and_read_2024_class_count(quantity):
        turma_df = facts(spark, "turma", "qt_tur_bas", {}, quantity)
        reload_years(warehouse, star_mappings()["turma"], turma_df, [2024])
        view_df = views.read_view(warehouse, views.CLASSES_PER_SCHOOL)
        return view_df.filter("ano_censo = '2024'").first().quantidade_turmas

    assert reload_and_read_2024_class_count(" 4.5 ") == 4.5
    for malformed in ("1,5", ""):
        with pytest.raises(PySparkException, match="no number"):
            reload_and_read_2024_class_count(malformed)


def test_schools_ranked_sorts_by_count_descending(spark, data_dir):
    counts = [
        row.quantidade_escolas for row in schools_ranked(spark, data_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)

"""End-to-end job tests on a synthetic two-school census, with hand-calculated expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.feeds import ENROLMENT_FEED, SCHOOL_FEED
from boletim.plans import all_jobs
from tests.support.rows import assert_same_rows, make_staging_df

_ = None

# Each row starts with the census year and school code. In escola, school 1 has a duplicate key
# in 2024 and school 9 is missing.
STAGED = {
    "escola": (
        "no_entidade sg_uf co_municipio tp_dependencia tp_localizacao in_internet"
        " co_escola_sede co_entidade_anterior",
        ("2023", "1", "Ipê", "SP", "10", "3", "1", "0"),
        ("2024", "1", "Ipê", "SP", "10", "3", "1", "1"),
        ("2024", "1", "Ipé", "SP", "10", "3", "1", _),
        ("2024", "2", "Sol", "SP", "10", "3", "2", "9", "1", "1"),
    ),
    "matricula": (
        "co_unidade tp_serie qt_mat_bas qt_mat_fem qt_mat_masc",
        ("2023", "1", "1", "1", "20", "10", "10"),
        ("2024", "1", "1", "2", "30", "10", "15"),
        ("2024", "2", "1", "2", " 10 "),
        ("2024", "2", "1", "2", "N/D"),
        ("2024", "9", "1", "2", "60"),
    ),
    "turma": (
        "co_unidade qt_tur_bas",
        ("2024", "1", "1", "2"),
        ("2024", "2", "1", "2"),
    ),
    "docente": ("co_unidade qt_doc_bas", ("2024", "1", "1", "4")),
}

# Change records for 2024: change ID, change type, timestamp in seconds, school code and state.
CHANGES = {
    SCHOOL_FEED: [
        (1, "U", 10, "1", "RJ"),
        (2, "D", 20, "1", _),
        *[(3, "U", 5, "3", "MG")] * 2,
    ],
    ENROLMENT_FEED: [
        (ts, "U", ts, school, _) for ts, school in zip((5, 10, 25, 30), "1117")
    ],
}

# For each job: a SQL fragment that selects from its output, followed by the expected rows.
EXPECTED = {
    "most_crowded_schools": (
        "* FROM {r}",
        ("2024", "SP", 1, "1", "Ipê", 30, 2, 15),
        ("2024", "SP", 2, "2", "Sol", 10, 2, 5),
    ),
    "class_size_percentiles": ("* FROM {r}", ("2024", "municipal", 2, 6, 10, 14)),
    "students_per_teacher": ("* FROM {r}", ("2024", "SP", "municipal", 1, 30, 4, 7.5)),
    "school_year_summary": (
        "* FROM {r} WHERE ano_censo = '2024'",
        ("2024", "1", True, "SP", 30, 2, 4, 15),
        ("2024", "2", True, "SP", 10, 2, _, 5),
        ("2024", "9", False, _, 60, _, _, _),
    ),
    "municipality_indicators": (
        "* FROM {r}",
        ("2023", "10", 1, 0, 20, _, _),
        ("2024", "10", 2, 1, 40, 4, 10),
    ),
    "enrolment_cube": (
        "* FROM {r} WHERE ano_censo = '2024' AND rolled_up >= 6",
        ("2024", 6, _, _, "urbana", 1, 30),
        ("2024", 6, _, _, "rural", 1, 10),
        ("2024", 7, _, _, _, 2, 40),
    ),
    "enrolment_star_flat": (
        "nome_escola, localizacao, quantidade_matriculas FROM {r} WHERE ano_censo = '2024'",
        *[
            ("Ipê", "urbana", 30),
            ("Ipé", "urbana", 30),
            ("Sol", "rural", 10),
            ("Sol", "rural", _),
        ],
    ),
    "infrastructure_transitions": (
        "* FROM {r} WHERE flag_name IN ('in_internet', 'in_biblioteca')",
        ("2024", "SP", "in_internet", 1, 0, 0, 0, 0),
        ("2024", "SP", "in_biblioteca", 0, 0, 0, 0, 1),
    ),
    "students_without_infrastructure": (
        "* FROM {r} WHERE flag_name = 'in_internet'",
        ("2023", "SP", "in_internet", 1, 20, 20, 100),
        ("2024", "SP", "in_internet", 1, 10, 40, 25),
    ),
    "sparse_flag_coverage": (
        "* FROM {r} WHERE flag_name = 'in_internet'",
        ("2023", "urbana", "in_internet", 0, 1, 0, 0, 0),
        ("2024", "urbana", "in_internet", 1, 0, 1, 0, 100),
        ("2024", "rural", "in_internet", 0, 0, 0, 1, _),
    ),
    "enrolment_year_over_year": (
        "* FROM {r} WHERE id_escola < '9'",
        ("2023", "1", 20, _, _, 20, 1),
        ("2024", "1", 30, 20, 0.5, 25, 0.3),
        ("2024", "2", 10, _, _, 10, 0.1),
    ),
    "school_openings_closures": (
        "* FROM {r}",
        ("2023", "SP", 1, 1, 0, 0, 0),
        ("2024", "SP", 2, 1, 1, 0, _),
    ),
    "grade_cohort_retention": (
        "* FROM {r}",
        ("2023", "10", 1, 20, 40, 2),
        ("2024", "10", 2, 40, _, _),
    ),
    "school_identity_groups": ("* FROM {r}", ("1", "1", 2), ("2", "1", 2)),
    "head_school_hierarchy": (
        "* FROM {r}",
        ("2023", "1", "1", 0, 1, 20),
        ("2024", "1", "1", 0, 2, 40),
        ("2024", "2", "1", 1, 2, 40),
    ),
    "constraint_check": (
        "* FROM {r}",
        ("escola", "duplicate_key", "2024", "1", _, _, 2),
        ("matricula", "duplicate_key", "2024", "2", "1", "2", 2),
    ),
    "duplicate_school_audit": (
        "* FROM {r}",
        ("2024", "1", 2, 2, "in_internet,no_entidade", 30),
    ),
    "fact_join_reconciliation": (
        "* FROM {r} WHERE ano_censo = '2024'",
        ("matricula", "2024", 4, 100, 1, 60, 30, 70, 0),
        ("turma", "2024", 2, 4, 0, 0, 2, 6, 0),
        ("docente", "2024", 1, 4, 0, 0, 4, 8, 1),
    ),
    "typed_school_table": (
        "* FROM {r} WHERE bad_columns IS NOT NULL",
        (2024, 2, "SP", 3, 2, _, _, _, _, _, _, "in_internet"),
    ),
    "numeric_cast_audit": (
        "* FROM {r} WHERE malformed_count > 0",
        ("matricula", "qt_mat_bas", "2024", 0, 3, 1, 100, 10, 60, "N/D"),
    ),
    "staging_column_profile": (
        "* FROM {r} WHERE column_name IN ('no_entidade', 'qt_salas')",
        ("escola", "no_entidade", 4, 0, 0, 3, 3, "Ipê", 2),
        ("escola", "qt_salas", 4, 4, 0, 0, _, _, 0),
    ),
    "subtotal_consistency": ("* FROM {r}", ("matricula", "2024", "1", 1, 1, 5)),
    "school_changes_dedup": (
        "co_entidade, change_id, change_kind, version_count FROM {r}",
        *[("1", 2, "D", 2), ("3", 3, "U", 1)],
    ),
    "school_changes_merge": (
        "ano_censo, id_escola, sigla_uf, change_id FROM {r}",
        *[("2023", "1", "SP", _), ("2024", "2", "SP", _), ("2024", "3", "MG", 3)],
    ),
    "corrections_as_of": (
        "* FROM {r}",
        (5, _, "staging", "SP", "3"),
        (10, 1, "change", "RJ", _),
        (25, 2, "deleted", _, _),
        (30, _, "unknown", _, _),
    ),
    "incremental_metric_refresh": (
        "* FROM {r} WHERE ano_censo = '2024'",
        ("1970-01", "2024", "SP", "municipal", 1),
        ("1970-01", "2024", "MG", _, 1),
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tiny")
    for name, (columns, *rows) in STAGED.items():
        staging_df = make_staging_df(
            spark, name, f"nu_ano_censo co_entidade {columns}", rows
        )
        staging_df.write.parquet(f"{input_dir}/{name}.parquet")
    for feed, rows in CHANGES.items():
        schema = "change_id long, change_kind string, second int, co_entidade string, sg_uf string"
        timestamps = dict.fromkeys(
            ["last_modified", "received_at"], F.timestamp_seconds("second")
        )
        changes_df = spark.createDataFrame(rows, schema).withColumns(timestamps)
        feed_df = changes_df.withColumn("nu_ano_censo", F.lit("2024"))
        feed_df.to(StructType.fromDDL(feed.schema)).write.parquet(
            f"{input_dir}/{feed.name}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tiny_dir, name):
    sql_fragment, *expected_rows = EXPECTED[name]
    assert_same_rows(
        spark.sql(f"SELECT {sql_fragment}", r=all_jobs()[name](spark, tiny_dir)),
        expected_rows,
    )

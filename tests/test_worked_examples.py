"""Analysis tests on a few synthetic schools, with hand-calculated expected results."""

from boletim.plans.analysis.composition import (
    STUDENT_SUBSETS,
    TEACHER_SUBSETS,
    subset_shares,
)
from boletim.plans.history.school_versions import school_versions
from boletim.plans.identity.recodings import match_recodings
from boletim.plans.quality.blind_spots import compare_class_sizes, find_unknown_codes
from tests.support.rows import assert_same_rows, make_staging_df


def make_staging_df_2025(spark, table, columns, *rows):
    """Build a staging DataFrame for census year 2025 from rows that start with the school code."""
    all_columns = f"nu_ano_censo co_entidade {columns}"
    return make_staging_df(spark, table, all_columns, [("2025", *row) for row in rows])


def test_unknown_codes_count_each_school_once(spark):
    schools = [
        ("a", " 02", "1"),
        ("a", " 02", "1"),
        ("b", " 02", "9"),
        ("c", "4", None),
    ]
    escola_df = make_staging_df_2025(
        spark, "escola", "tp_dependencia tp_localizacao", *schools
    )
    matricula_df = make_staging_df_2025(
        spark, "matricula", "qt_mat_bas", ("a", "10"), ("a", "5"), ("b", "7")
    )
    assert_same_rows(
        find_unknown_codes(escola_df, matricula_df),
        [
            ("dim_dependencia_administrativa", "2025", " 02", "estadual", 2, 22.0),
            ("dim_localizacao", "2025", "9", None, 1, 7.0),
            ("dim_localizacao", "2025", None, None, 1, None),
        ],
    )


def test_unmatched_enrolment_and_class_rows_bias_class_size(spark):
    escola_df = make_staging_df_2025(
        spark, "escola", "sg_uf", *((code, "SP") for code in "abcd")
    )
    matricula_df = make_staging_df_2025(
        spark, "matricula", "qt_mat_bas", ("a", "100"), ("b", "60"), ("z", "999")
    )
    turma_df = make_staging_df_2025(
        spark, "turma", "qt_tur_bas", ("a", "3"), ("c", "1")
    )
    comparison_df = compare_class_sizes(escola_df, matricula_df, turma_df)
    assert_same_rows(comparison_df, [("2025", "SP", 4, 1, 1, 40.0, 33.33)])


def test_student_shares_exclude_null_and_invalid_subset_counts(spark):
    escola_df = make_staging_df_2025(
        spark, "escola", "sg_uf tp_localizacao", ("a", "SP", "2"), ("b", "SP", "2")
    )
    fact_rows = [
        ("a", "30", "10", "31", "0"),
        ("a", "10", None, "5", "0"),
        ("b", "20", "15", "x", "0"),
    ]
    columns = "qt_mat_bas qt_mat_fem qt_mat_integral qt_mat_transporte"
    matricula_df = make_staging_df_2025(spark, "matricula", columns, *fact_rows)
    shares_df = subset_shares(escola_df, matricula_df, "qt_mat_bas", STUDENT_SUBSETS)
    assert_same_rows(shares_df, [("2025", "SP", "rural", 60.0, 50.0, 50.0, 0.0, None)])


def test_teacher_shares_do_not_double_count_duplicate_schools(spark):
    escola_df = make_staging_df_2025(
        spark, "escola", "sg_uf tp_localizacao", ("a", "RJ", "1"), ("a", "RJ", "1")
    )
    columns = "qt_doc_bas qt_doc_superior qt_doc_efetivo"
    docente_df = make_staging_df_2025(
        spark, "docente", columns, ("a", "2", "1", "2"), ("a", "1", "1", "-1")
    )
    shares_df = subset_shares(escola_df, docente_df, "qt_doc_bas", TEACHER_SUBSETS)
    assert_same_rows(shares_df, [("2025", "RJ", "urbana", 3.0, 66.67, 100.0)])


def test_attribute_change_or_year_gap_starts_new_version(spark):
    rows = [
        ("2020", "a", "Ipê"),
        ("2021", "a", "Ipê"),
        ("2022", "a", None),
        ("2024", "a", None),
    ]
    escola_df = make_staging_df(
        spark, "escola", "nu_ano_censo co_entidade no_entidade", rows
    )
    assert_same_rows(
        school_versions(escola_df)[
            "version_no", "valid_from", "valid_to", "is_current"
        ],
        [(1, 2020, 2021, False), (2, 2022, 2022, False), (3, 2024, 2024, True)],
    )


def test_recoding_matches_closest_name_and_breaks_ties_by_lowest_code(spark):
    rows = [
        ("2022", "1", "Escola Sole", "10"),
        ("2022", "3", "escola sul", "10"),
        ("2022", "2", "escola sal", "10"),
        ("2022", "0", "escola sil", "20"),
        ("2023", "tie", " ESCOLA SIL ", "10"),
        ("2023", "exact", "escola sul", "10"),
        ("2025", "late", "escola sul", "10"),
    ]
    columns = "nu_ano_censo co_entidade no_entidade co_municipio"
    escola_df = make_staging_df(spark, "escola", columns, rows)
    assert_same_rows(
        match_recodings(escola_df), [("tie", "2023", "2", 1), ("exact", "2023", "3", 0)]
    )

"""Tests for star schema mappings, surrogate keys and persistent dimensions."""

import re

import pytest
from pyspark import TaskContext

from boletim.census import CODE_LISTS, LOCATION
from boletim.errors import ConstraintError, SettingError
from boletim.plans import get_job_sql
from boletim.plans.history.keyed_facts import KeyedEnrolments, fact_key_resolution
from boletim.plans.history.school_versions import school_history_scd2
from boletim.plans.model import dimensions, star
from boletim.warehouse.catalog import ANALYTICS, Warehouse
from boletim.warehouse.dimensions import lookup_dimension
from boletim.warehouse.keys import generate_surrogate_key
from boletim.warehouse.mapping import parse_mappings, star_mappings
from boletim.warehouse.star import load_star, reload_years, seed_lookup
from tests.support.by_hand import load_snapshots, staged_rows
from tests.support.rows import (
    assert_same_rows,
    assert_unique_positive,
    run_sql,
    make_staging_df,
    read_table_rows,
    make_string_df,
    to_tuples,
)


def read_rows_with_valid_year(data_dir, table_name):
    rows = read_table_rows(data_dir, table_name)
    return [row for row in rows if re.fullmatch("[0-9]{4}", row["nu_ano_censo"] or "")]


def assert_rows_with_surrogate_keys(rows, records, columns):
    assert_unique_positive([row[0] for row in rows])
    assert_same_rows(
        (row[1:] for row in rows), (map(record.get, columns) for record in records)
    )


@pytest.mark.parametrize("source", ["escola", "docente", "turma", "matricula"])
def test_mapped_tables_contain_all_rows_with_valid_year(spark, data_dir, source):
    mapping = star_mappings()[source]
    mapped_df = getattr(star, mapping.target)(spark, data_dir)
    assert mapped_df.columns == [f"sk_{source}", *mapping.columns.values()]
    assert_rows_with_surrogate_keys(
        to_tuples(mapped_df),
        read_rows_with_valid_year(data_dir, source),
        mapping.columns,
    )


def test_mapping_normalizes_column_names(spark, data_dir):
    mapped_df = star.mapped_projection(spark, data_dir)
    expected_columns = (
        "sk_corpo_docente ano_censo id_escola quantidade_docentes comdiploma"
    )
    assert mapped_df.columns == expected_columns.split()
    records = [
        row
        for row in read_table_rows(data_dir, "docente")
        if row["nu_ano_censo"] == "2025"
    ]
    assert_rows_with_surrogate_keys(
        to_tuples(mapped_df),
        records,
        ["nu_ano_censo", "co_entidade", "qt_doc_bas", "qt_doc_superior"],
    )


def test_reloading_replaces_one_year_and_clears_another(spark, data_dir):
    rows = to_tuples(star.analytics_reload_year(spark, data_dir))
    first_load = read_rows_with_valid_year(data_dir, "matricula")
    records = [row for row in first_load if row["nu_ano_censo"] not in ("2019", "2025")]
    records += staged_rows(load_snapshots(data_dir), "matricula", "2025")
    assert_rows_with_surrogate_keys(rows, records, star_mappings()["matricula"].columns)
    assert min(r[0] for r in rows if r[1] == "2025") > max(
        r[0] for r in rows if r[1] != "2025"
    )


def test_surrogate_keys_are_not_reused_after_purge_or_in_new_session(spark, warehouse):
    mapping = star_mappings()["docente"]
    columns = "nu_ano_censo co_entidade"
    rows = [("2024", "a"), ("2025", "b"), ("2025", "b")]
    initial_rows = to_tuples(
        reload_years(warehouse, mapping, make_string_df(spark, columns, rows)).read()
    )
    retained_rows = [row for row in initial_rows if row[1] == "2024"]
    purged_table = reload_years(
        warehouse, mapping, make_string_df(spark, columns, []), [2025]
    )
    assert to_tuples(purged_table.read()) == retained_rows

    session = spark.newSession()
    reopened = Warehouse(session, warehouse.root, warehouse.prefix)
    reloaded_rows = to_tuples(
        reload_years(
            reopened, mapping, make_string_df(session, columns, rows), [2025]
        ).read()
    )
    new_rows = set(reloaded_rows) - set(retained_rows)
    assert (
        len(reloaded_rows) == 3
        and len(new_rows) == 2
        and min(new_rows)[0] > max(initial_rows)[0]
    )


def test_surrogate_keys_stay_unique_when_write_has_more_partitions_than_planned(
    spark, warehouse
):
    key_expr = generate_surrogate_key(
        warehouse.table(ANALYTICS, "any"), spark.range(0, 90, 1, 2)
    )
    assert_unique_positive(
        [row[0] for row in spark.range(0, 90, 1, 5).select(key_expr).collect()]
    )


def test_facts_reference_scd2_version_valid_in_their_year(spark, data_dir):
    versions = run_sql(get_job_sql(school_history_scd2), data_dir).to_pylist()
    validity_ranges = {
        (f"{year:04d}", row["id_escola"]): (row["valid_from"], row["valid_to"])
        for row in versions
        for year in range(row["valid_from"], row["valid_to"] + 1)
    }
    columns = star_mappings()["matricula"].columns
    facts = [
        tuple(map(row.get, columns))
        for row in read_rows_with_valid_year(data_dir, "matricula")
    ]
    resolved_df = fact_key_resolution(spark, data_dir)
    expected = [(*fact, *validity_ranges.get(fact[:2], (None, None))) for fact in facts]
    assert_same_rows(resolved_df.drop("sk_escola"), expected)
    keys = to_tuples(resolved_df["sk_escola", "id_escola", "valid_from"].distinct())
    assert_unique_positive(
        [key for key, _, valid_from in keys if valid_from is not None]
    )
    assert all(key == 0 for key, _, valid_from in keys if valid_from is None)


def test_school_version_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    def load(*rows):
        columns = "nu_ano_censo co_entidade no_entidade"
        model = KeyedEnrolments(spark, str(tmp_path))
        model.load(
            *(
                make_staging_df(spark, name, columns, rows)
                for name in ("matricula", "escola")
            )
        )
        history = model.history.read().collect()
        return {
            (row.id_escola, row.valid_from): row.sk_escola for row in history
        }, model.facts

    first_keys, _ = load(("2024", "a", "Ipê"), ("2024", "b", "Rui"))
    second_keys, facts = load(
        ("2024", "a", "Ipê"), ("2025", "a", "Ipê"), ("2025", "c", "Sol")
    )
    assert first_keys[None, None] == 0 and first_keys.items() < second_keys.items()
    assert second_keys["c", 2025] > max(first_keys.values())
    assert_same_rows(
        facts.read()[["sk_escola"]],
        [[first_keys["a", 2024]]] * 2 + [[second_keys["c", 2025]]],
    )


def test_no_mapped_table_is_published_if_any_fails(spark, warehouse):
    df = make_string_df(spark, "nu_ano_censo co_entidade", [("2025", "1")])
    staging_dfs = {"docente": df, "turma": df}
    with pytest.raises(SettingError):
        load_star(
            warehouse, [star_mappings()[source] for source in staging_dfs], staging_dfs
        )
    assert "dim_docente" not in warehouse.tables(ANALYTICS)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A loss that is made up for the test.")

    df = spark.range(50_000).selectExpr(
        "'2025' AS nu_ano_censo", "string(id) AS co_entidade"
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    loaded_df = reload_years(warehouse, star_mappings()["docente"], flaky_df).read()
    counts_df = loaded_df.selectExpr(
        "count(*)", "count(DISTINCT sk_docente)", "count(DISTINCT id_escola)"
    )
    assert (
        set(counts_df.first())
        == {50_000}
        == set(loaded_df.selectExpr("max(sk_docente)").first())
    )


@pytest.mark.parametrize(
    "entry",
    [
        {"target_table": "dim_x", "year": "y"},
        {"target_table": "dim_x", "year": "y", "columns": {"a": "b"}},
        {"target_table": "dim_x", "year": "y", "columns": {"y": "A B", "z": "a_b"}},
        {"target_table": "dim_x", "year": "y", "columns": {"y": "a", "Y": "b"}},
        {"target_table": "dim_x", "year": "y", "columns": {"y": "sk_x"}},
        {"target_table": "dim_x", "year": "y", "columns": {"y": "?"}},
    ],
)
def test_invalid_mappings_are_rejected(entry):
    with pytest.raises(SettingError):
        parse_mappings({"x": entry})


def test_mapping_requires_source_columns(spark):
    with pytest.raises(SettingError, match="qt_tur_bas"):
        star_mappings()["turma"].project(
            make_string_df(spark, "nu_ano_censo co_entidade", [])
        )


def assert_upserted(rows, existing, updates):
    """Assert that `updates` were applied, preserving existing keys and assigning higher new ones.

    Each row is (code, label, key, previous key, outcome). `existing` maps each code to its
    (key, label) before the upsert.
    """
    expected = [
        (code, label, None, "inserted")
        for code, label in updates.items()
        if code not in existing
    ]
    for code, (key, old_label) in existing.items():
        label = updates.get(code, old_label)
        expected.append(
            (code, label, key, "unchanged" if label == old_label else "updated")
        )
    assert_same_rows([(*row[:2], *row[3:]) for row in rows], expected)
    assert_unique_positive([row[2] for row in rows])
    max_key = max((key for key, _ in existing.values()), default=0)
    assert all(
        key > max_key if old_key is None else key == old_key
        for _, _, key, old_key, _ in rows
    )


def test_school_register_upsert(spark, data_dir):
    register = read_table_rows(data_dir, "school_register")
    code_name_pairs = [
        (row["co_entidade"], row["no_entidade"])
        for row in read_table_rows(data_dir, "escola")
        if row["nu_ano_censo"] == "2025"
    ]
    assert_upserted(
        to_tuples(dimensions.dimension_upsert(spark, data_dir)),
        {row["id_escola"]: (row["sk_escola"], row["nome_escola"]) for row in register},
        dict(sorted(pair for pair in code_name_pairs if None not in pair)),
    )


def test_code_lists_upsert(spark, data_dir):
    rows = to_tuples(dimensions.static_dimensions_seed(spark, data_dir))
    for code_list in CODE_LISTS:
        existing_rows = [
            r
            for r in read_table_rows(data_dir, "code_labels")
            if r["dimension_name"] == code_list.table
        ]
        assert_upserted(
            [row[1:] for row in rows if row[0] == code_list.table],
            {
                row["code_value"]: (row["sk_code"], row["code_label"])
                for row in existing_rows
            },
            code_list.labels,
        )


def test_repeated_and_rejected_upserts_leave_dimension_unchanged(spark, warehouse):
    seed_lookup(warehouse, LOCATION)
    lookup = lookup_dimension(warehouse, LOCATION)
    seeded_rows = to_tuples(lookup.read())
    lookup.upsert(LOCATION.rows(spark))
    for updates in (
        [(None, "x")],
        [("1", None)],
        [("1", "x"), ("1", "y")],
        [("7", "x"), ("7", "x")],
    ):
        with pytest.raises(ConstraintError):
            lookup.upsert(
                make_string_df(spark, [LOCATION.code, LOCATION.name], updates)
            )
    assert_same_rows(lookup.read(), seeded_rows)

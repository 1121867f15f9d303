"""The six documented metrics of the star schema, by year and state.

Each is one Spark SQL query, exposed as a catalog view or a DataFrame. `$table` placeholders are
bound to catalog tables or DataFrames. Only the small, fixed code lookup tables are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import DEPENDENCY, FACILITIES, LOCATION, STATE, YEAR, CodeList
from boletim.functions.numbers import number_sql, percentage_sql, rounded_ratio_sql
from boletim.operators.joins import union_all
from boletim.warehouse.catalog import ANALYTICS, Warehouse, to_sql_literal

CLASSES = "quantidade_turmas"
ENROLMENTS = "quantidade_matriculas"
SCHOOLS = "quantidade_escolas"

_FACT_TABLES = {CLASSES: "dim_turma", ENROLMENTS: "fato_matricula"}
_STAR_TABLES = ("dim_escola", *_FACT_TABLES.values(), DEPENDENCY.table, LOCATION.table)

_FACILITY_NAMES = (
    "internet access",
    "a library",
    "a computer lab",
    "a science lab",
    "drinking water",
    "power from the public grid",
)
COVERAGE_COLUMNS = tuple(
    f"percentual_escolas_com_{facility}" for facility in FACILITIES
)

COLUMN_COMMENTS = {
    YEAR: "Year of the census, as four digits.",
    STATE: "State that the school reported, exactly as written.",
    DEPENDENCY.name: "Who runs the school; null for a missing or unknown code.",
    LOCATION.name: "Whether the school is urban or rural; null for a missing or unknown code.",
    SCHOOLS: "How many different school codes the group has.",
    CLASSES: "Classes reported by the group's schools.",
    ENROLMENTS: "Enrolments reported by the group's schools.",
    "media_turmas_por_escola": "Classes per school that has a class record, to two places.",
    "razao_alunos_por_turma": "Enrolments per class, to two places; null without classes.",
    **{
        column: f"School records that report {name}, per 100; a blank answer counts as no."
        for column, name in zip(COVERAGE_COLUMNS, _FACILITY_NAMES)
    },
}


@dataclass(frozen=True)
class Metric:
    """A query over the star schema that returns year and state, followed by `columns`."""

    name: str
    comment: str
    columns: tuple[str, ...]
    query: str

    @property
    def view_name(self) -> str:
        return f"view_{self.name}"

    @property
    def tables(self) -> list[str]:
        return [table for table in _STAR_TABLES if f"${table}" in self.query]

    def evaluate(
        self, spark: SparkSession, star_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Evaluate the metric against DataFrames keyed by star schema table name."""
        escaped_template = Template(self.query.replace("{", "{{").replace("}", "}}"))
        query = escaped_template.substitute(
            {table: "{" + table + "}" for table in self.tables}
        )
        return spark.sql(query, **{table: star_tables[table] for table in self.tables})


def _school_count_sql(codes: CodeList) -> str:
    return f"""
        SELECT /*+ BROADCAST(lookup) */
            ano_censo, sigla_uf, {codes.name}, count(DISTINCT id_escola) AS {SCHOOLS}
        FROM $dim_escola LEFT JOIN ${codes.table} AS lookup USING ({codes.code})
        GROUP BY ALL"""


def _coverage_sql() -> str:
    count_exprs = ", ".join(
        f"count_if(possui_{name} = '1') AS with_{name}" for name in FACILITIES
    )
    percentage_exprs = ", ".join(
        f"{percentage_sql(f'with_{name}', 'records')} AS {column}"
        for name, column in zip(FACILITIES, COVERAGE_COLUMNS)
    )
    return f"""
        SELECT ano_censo, sigla_uf, {SCHOOLS}, {percentage_exprs}
        FROM (
            SELECT ano_censo, sigla_uf, count(DISTINCT id_escola) AS {SCHOOLS},
                count(*) AS records, {count_exprs}
            FROM $dim_escola
            GROUP BY ALL
        )"""


def _school_facts_sql(*measures: str, by: str = STATE) -> str:
    """Build the `facts` CTE: each measure's `amount` per school, year and school columns in `by`.

    Duplicate school rows multiply their facts. Both sides are pre-aggregated to about one row per
    school and the amount is multiplied by the row count, so a hot key cannot skew the join.
    Non-numeric values are only counted here, as they must not fail the query unless they match a school.
    """
    measures_sql = " UNION ALL ".join(
        f"SELECT ano_censo, id_escola, '{measure}' AS measure, {measure} AS written, "
        f"{number_sql(measure)} AS parsed FROM ${_FACT_TABLES[measure]}"
        for measure in measures
    )
    return f"""
        WITH totals AS (
            SELECT ano_censo, id_escola, measure, sum(parsed) AS total,
                count(written) - count(parsed) AS malformed
            FROM ({measures_sql})
            GROUP BY ALL
        ), schools AS (
            SELECT ano_censo, id_escola, {by}, count(*) AS copies FROM $dim_escola GROUP BY ALL
        ), facts AS (
            SELECT ano_censo, id_escola, {by}, measure, total * copies AS amount, malformed
            FROM totals JOIN schools USING (ano_censo, id_escola)
        )"""


def _validated_having_sql(condition: str = "true") -> str:
    message = "'A quantity of ' || ano_censo || ' is empty or no number; see numeric_cast_audit.'"
    return f"HAVING if(sum(malformed) > 0, raise_error({message}), {condition})"


def _measure_total_sql(measure: str) -> str:
    return f"sum(if(measure = '{measure}', amount, NULL))"


SCHOOLS_BY_DEPENDENCY = Metric(
    "escolas_por_uf_dependencia",
    "How many schools each kind of administration runs, per year and state.",
    (DEPENDENCY.name, SCHOOLS),
    _school_count_sql(DEPENDENCY),
)

SCHOOLS_BY_LOCATION = Metric(
    "escolas_por_uf_localizacao",
    "How many schools are urban and how many rural, per year and state.",
    (LOCATION.name, SCHOOLS),
    _school_count_sql(LOCATION),
)

COVERAGE = Metric(
    "percentual_escolas_infraestrutura",
    "How widespread six facilities are among schools, per year and state.",
    (SCHOOLS, *COVERAGE_COLUMNS),
    _coverage_sql(),
)

CLASSES_PER_SCHOOL = Metric(
    "turmas_por_escola_uf",
    "Classes in all and per school, per year and state.",
    (CLASSES, SCHOOLS, "media_turmas_por_escola"),
    f"""{_school_facts_sql(CLASSES)}
        SELECT ano_censo, sigla_uf, sum(amount) AS {CLASSES}, count(*) AS {SCHOOLS},
            {rounded_ratio_sql("sum(amount)", "count(*)")} AS media_turmas_por_escola
        FROM facts
        GROUP BY ano_censo, sigla_uf
        {_validated_having_sql()}""",
)

ENROLMENTS_BY_DEPENDENCY = Metric(
    "matriculas_por_uf_dependencia",
    "How many enrolments each kind of administration has, per year and state.",
    (DEPENDENCY.name, ENROLMENTS),
    f"""{_school_facts_sql(ENROLMENTS, by=f"{STATE}, {DEPENDENCY.code}")}
        SELECT /*+ BROADCAST(lookup) */
            ano_censo, sigla_uf, {DEPENDENCY.name}, sum(amount) AS {ENROLMENTS}
        FROM facts LEFT JOIN ${DEPENDENCY.table} AS lookup USING ({DEPENDENCY.code})
        GROUP BY ano_censo, sigla_uf, {DEPENDENCY.name}
        {_validated_having_sql()}""",
)

_HAS_BOTH_MEASURES = (
    f"bool_or(measure = '{ENROLMENTS}') AND bool_or(measure = '{CLASSES}')"
)

STUDENTS_PER_CLASS = Metric(
    "razao_alunos_por_turma",
    "All enrolments over all classes, per year and state that reports both.",
    (ENROLMENTS, CLASSES, "razao_alunos_por_turma"),
    f"""{_school_facts_sql(ENROLMENTS, CLASSES)}
        SELECT *, {rounded_ratio_sql(ENROLMENTS, CLASSES)} AS razao_alunos_por_turma
        FROM (
            SELECT ano_censo, sigla_uf,
                {_measure_total_sql(ENROLMENTS)} AS {ENROLMENTS}, {_measure_total_sql(CLASSES)} AS {CLASSES}
            FROM facts
            GROUP BY ano_censo, sigla_uf
            {_validated_having_sql(f"sigla_uf IS NOT NULL AND {_HAS_BOTH_MEASURES}")}
        )""",
)

METRICS = (
    SCHOOLS_BY_DEPENDENCY,
    SCHOOLS_BY_LOCATION,
    COVERAGE,
    CLASSES_PER_SCHOOL,
    ENROLMENTS_BY_DEPENDENCY,
    STUDENTS_PER_CLASS,
)


def has_star_tables(warehouse: Warehouse) -> bool:
    """Return whether all tables that the views depend on have been loaded."""
    return warehouse.tables(ANALYTICS).keys() >= set(_STAR_TABLES)


def create_views(warehouse: Warehouse) -> None:
    """Create or replace the metric views. They are computed on read, so they reflect reloads."""
    tables = {table: warehouse.qualified(ANALYTICS, table) for table in _STAR_TABLES}
    for metric in METRICS:
        columns = ", ".join(
            f"{column} COMMENT {to_sql_literal(COLUMN_COMMENTS[column])}"
            for column in (YEAR, STATE, *metric.columns)
        )
        name = warehouse.qualified(ANALYTICS, metric.view_name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns}) COMMENT {to_sql_literal(metric.comment)} "
            f"AS {Template(metric.query).substitute(tables)}"
        )


def read_view(warehouse: Warehouse, metric: Metric) -> DataFrame:
    return warehouse.spark.table(warehouse.qualified(ANALYTICS, metric.view_name))


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata for the views: one row per column, with the view's row count."""

    def describe_view(metric: Metric) -> DataFrame:
        view_df = read_view(warehouse, metric)
        catalog_entry = warehouse.spark.catalog.getTable(
            warehouse.qualified(ANALYTICS, metric.view_name)
        )
        comments = F.lit([column.metadata.get("comment") for column in view_df.schema])
        return (
            view_df.agg(F.count("*").alias("view_rows"))
            .select("view_rows", F.posexplode(F.lit(view_df.columns)))
            .select(
                F.lit(catalog_entry.name).alias("view_name"),
                (F.col("pos") + 1).alias("ordinal"),
                F.col("col").alias("column_name"),
                "view_rows",
                F.lit(catalog_entry.description).alias("view_comment"),
                F.get(comments, "pos").alias("column_comment"),
            )
        )

    return union_all(map(describe_view, METRICS))

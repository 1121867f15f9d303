"""The star schema: mapped tables that are reloaded by year, and two code lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.census import CODE_LISTS, SCHOOL, YEAR, CodeList
from boletim.functions.text import null_count
from boletim.operators.joins import union_all
from boletim.session import run_concurrently
from boletim.warehouse.catalog import ANALYTICS, CatalogTable, Warehouse
from boletim.warehouse.dimensions import lookup_dimension
from boletim.warehouse.keys import generate_surrogate_key, write_with_last_key
from boletim.warehouse.mapping import TableMapping


def reload_years(
    warehouse: Warehouse,
    mapping: TableMapping,
    staged: DataFrame,
    years: Sequence[int] | None = None,
) -> CatalogTable:
    """Overwrite years of a mapped table from staging, with new surrogate keys and no shuffle.

    A requested year with no staging rows is cleared. If `years` is omitted, every valid year in
    `staged` is replaced. All other years keep their rows and keys.
    """
    publish = _write_years(warehouse, mapping, staged, years)
    publish()
    return warehouse.table(ANALYTICS, mapping.target)


def seed_lookup(warehouse: Warehouse, codes: CodeList) -> None:
    """Upsert a code list into its lookup table, unless the table is already up to date."""
    lookup = lookup_dimension(warehouse, codes)
    codes_df = codes.rows(warehouse.spark)
    if not (
        lookup.table.exists
        and codes_df.join(lookup.read(), codes_df.columns, "anti").isEmpty()
    ):
        lookup.upsert(codes_df)


def load_star(
    warehouse: Warehouse,
    mappings: Iterable[TableMapping],
    staged: Mapping[str, DataFrame],
    years: Sequence[int] | None = None,
) -> None:
    """Seed both lookup tables, and reload each mapped table from its source in `staged`.

    All mapped tables are written before any is published, so a failed write leaves them unchanged.
    """
    write_tasks = [
        partial(_write_years, warehouse, m, staged[m.source], years) for m in mappings
    ]
    seed_tasks = [partial(seed_lookup, warehouse, codes) for codes in CODE_LISTS]
    publish_tasks = run_concurrently(
        warehouse.spark, call, [*write_tasks, *seed_tasks]
    )[: len(write_tasks)]
    run_concurrently(warehouse.spark, call, publish_tasks)


def _write_years(
    warehouse: Warehouse,
    mapping: TableMapping,
    staged: DataFrame,
    years: Sequence[int] | None,
) -> Callable[[], None]:
    """Write the years as a pending load, and return a callable that publishes it."""
    table = warehouse.table(ANALYTICS, mapping.target, [mapping.target_year])
    projected_df = mapping.project(staged, years)
    keyed_df = projected_df.select(
        generate_surrogate_key(table, projected_df).alias(mapping.key), "*"
    )
    pending_load, last_key = write_with_last_key(table, keyed_df, mapping.key)
    stale_partitions = [
        partition
        for year in years or ()
        for partition in table.partitions(f"{year:04d}")
    ]
    return partial(table.publish, pending_load, stale_partitions, last_key=last_key)


def describe_star(warehouse: Warehouse, mappings: Iterable[TableMapping]) -> DataFrame:
    """Count rows, schools, keys and null cells per mapped table and year."""
    return union_all(
        warehouse.table(ANALYTICS, mapping.target)
        .read()
        .groupBy(
            F.lit(mapping.target).alias("table_name"),
            F.col(mapping.target_year).alias(YEAR),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(SCHOOL).alias("school_count"),
            F.count_distinct(mapping.key).alias("key_count"),
            F.sum(null_count(mapping.columns.values())).alias("null_cells"),
        )
        for mapping in mappings
    )

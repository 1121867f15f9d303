"""Aggregate the hundreds of sparse attributes delivered alongside the mapped columns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import (
    SCHOOL,
    SCHOOL_YEAR,
    SOURCE_SCHOOL,
    SOURCE_SCHOOL_YEAR,
    STATE,
    YEAR,
)
from boletim.functions.numbers import parse_arrow_numbers, cast_decimals_to_double
from boletim.operators.joins import can_broadcast, salted_join
from boletim.plans import job
from boletim.schools import aggregate_school_years
from boletim.session import materialize, new_scratch_path
from boletim.sources import landing
from boletim.sources.csv_files import read_cells, read_columns
from boletim.sources.csv_pieces import unpack_cells
from boletim.sources.files import measure_workload
from boletim.sources.tables import unpack_manifest
from boletim.warehouse.reports import report_rejects
from boletim.warehouse.table import stored

QUANTITY, FLAG = "qt_", "in_"
# A record carries its column names, so it can be ten times as large as in the source file.
FILE_BYTES_PER_SORT = 64 << 20

_GROUP_KEYS = ["table_name", YEAR, STATE]
_SUM_COLUMNS = ["valid_values", "invalid_values", "total"]
_SUBTOTAL_SCHEMA = (
    f"table_name string, {YEAR} string, {STATE} string, edge_school string, column_name string, "
    "valid_values bigint, invalid_values bigint, total decimal(38, 4), schools_with bigint"
)


@job
def wide_attribute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every delivered quantity and flag by year and state into a long-format table."""
    manifest = unpack_manifest(spark, data_dir, "wide_landing_files")
    validated = landing.validate_snapshots(
        landing.get_latest_snapshots(manifest), layouts={}
    )
    report_rejects(
        landing.get_rejections(validated), new_scratch_path(spark, "rejected_files")
    )
    totals = attribute_totals(landing.filter_valid_files(validated))
    return stored(cast_decimals_to_double(totals), "attribute_totals")


def attribute_totals(files: DataFrame) -> DataFrame:
    """Aggregate valid snapshots of any layout by table, attribute, year and state.

    Only records of schools in that year's `escola` files are included. A quantity is valid if it is
    numeric, and a flag if it is 0 or 1. `schools_with` counts the schools that have a valid value
    above zero.

    Records are joined and sorted whole and only unpivoted for aggregation, which avoids shuffling
    individual cells. A very large school's records can span partitions, so they do not cause skew.
    """
    escola = read_columns(
        files.filter("table_name = 'escola'"), [*SOURCE_SCHOOL_YEAR, "sg_uf"], []
    )
    states = materialize(aggregate_school_years(escola, sigla_uf="sg_uf"))
    files_with_year = files.withColumn(YEAR, landing.filed_year("file_path"))
    records = materialize(
        read_cells(
            files_with_year, SOURCE_SCHOOL, (QUANTITY, FLAG), ["table_name", YEAR]
        )
        .withColumnRenamed(SOURCE_SCHOOL, SCHOOL)
        .withColumn("record_no", F.monotonically_increasing_id())
    )
    if can_broadcast(files.sparkSession, states.count()):
        with_state = records.join(F.broadcast(states), SCHOOL_YEAR)
    else:
        with_state = salted_join(records, states.hint("shuffle_hash"), SCHOOL_YEAR)
    workload = measure_workload(files)
    num_partitions = workload.tasks * math.ceil(
        workload.task_bytes / FILE_BYTES_PER_SORT
    )
    subtotals = (
        with_state.repartitionByRange(num_partitions, *_GROUP_KEYS, SCHOOL, "record_no")
        .sortWithinPartitions(*_GROUP_KEYS, SCHOOL)
        .mapInArrow(lambda batches: map(_compute_subtotals, batches), _SUBTOTAL_SCHEMA)
    )
    is_interior = F.isnull("edge_school")
    school_count = F.col("schools_with")
    return (
        subtotals.groupBy(*_GROUP_KEYS, "column_name", "edge_school")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.when(is_interior, F.sum(school_count))
            .otherwise(F.max(school_count))
            .alias("schools_with"),
        )
        .groupBy("table_name", "column_name", YEAR, STATE)
        .agg(*(F.sum(name).alias(name) for name in [*_SUM_COLUMNS, "schools_with"]))
    )


def _compute_subtotals(records: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate a batch of sorted records by table, year, state and attribute.

    Only the first and last schools can span batch boundaries. They get separate rows, with their
    code in `edge_school`, so the final aggregation does not double-count them.
    """
    school_ids = np.cumsum(
        _is_group_start(*records.select([*_GROUP_KEYS, SCHOOL]).columns)
    )
    edge_school = compute.if_else(
        np.isin(school_ids, school_ids[[0, -1]]), records[SCHOOL], None
    )
    keys = records.select(_GROUP_KEYS).append_column("edge_school", edge_school)
    group_starts = _is_group_start(*keys.columns)

    names = unpack_cells(records["names"])
    values = unpack_cells(records["values"])
    row_indices = names.value_parent_indices().to_numpy()
    names = names.flatten().dictionary_encode()
    values = values.flatten().dictionary_encode()
    is_quantity_or_valid_flag = compute.or_(
        compute.starts_with(names.dictionary, QUANTITY).take(names.indices),
        compute.is_in(values.dictionary, pa.array(["0", "1"])).take(values.indices),
    )
    amount = parse_arrow_numbers(values.dictionary).take(
        compute.if_else(is_quantity_or_valid_flag, values.indices, None)
    )
    cells = {
        "key": np.cumsum(group_starts)[row_indices] - 1,
        "name": names.indices,
        "amount": amount,
        "school": compute.if_else(
            compute.greater(compute.sign(amount), 0), school_ids[row_indices], None
        ),
    }
    count_aggs = [([], "count_all"), ("amount", "count"), ("school", "count_distinct")]
    groups = pa.table(cells).group_by(["key", "name"], use_threads=False)
    sums = groups.aggregate([*count_aggs, ("amount", "sum")])
    columns = {
        "column_name": names.dictionary.take(sums["name"]),
        "valid_values": sums["amount_count"],
        "invalid_values": compute.subtract(sums["count_all"], sums["amount_count"]),
        "total": sums["amount_sum"],
        "schools_with": sums["school_count_distinct"],
    }
    subtotals = keys.filter(group_starts).take(sums["key"].combine_chunks())
    for name, column in columns.items():
        subtotals = subtotals.append_column(name, column.combine_chunks())
    return subtotals


def _is_group_start(*columns: pa.Array) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, treating nulls as equal."""
    codes = [
        column.dictionary_encode("encode").indices.to_numpy() for column in columns
    ]
    return np.diff(codes, prepend=-1).any(axis=0)

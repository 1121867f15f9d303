"""Surrogate keys that are unique, have few gaps and are never reused.

Tasks assign interleaved keys above the table's last key, which needs no sort, shuffle or extra
pass. This high-water mark is published with the data, so it persists across purges and sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from boletim.warehouse.table import PendingLoad, Table

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def last_key(table: Table) -> int:
    return table.get("last_key", 0)


def generate_surrogate_key(table: Table, df: DataFrame) -> Column:
    """Return a column of new surrogate keys for `df`, which should be a scan of stored data.

    Use the column only once in a plan, and write that plan only once. A load consumes a key range
    equal to its partition count times the row count of its largest partition.
    """
    num_partitions = df.rdd.getNumPartitions()
    partition_id = F.spark_partition_id()
    interleaved_id = (
        F.monotonically_increasing_id() % (1 << _ROW_BITS) * num_partitions
        + partition_id
    )
    # If the cluster scales up before the write is planned, extra partitions use much higher keys.
    offset = F.when(partition_id < num_partitions, interleaved_id).otherwise(
        F.monotonically_increasing_id()
    )
    return offset + (last_key(table) + 1)


def write_with_last_key(
    table: Table, df: DataFrame, key_col: str
) -> tuple[PendingLoad, int]:
    """Write a load and return it with the highest key so far, to publish with it as `last_key`."""
    observation = Observation()
    pending_load = table.write(
        df.observe(observation, F.max(key_col).alias("greatest"))
    )
    return pending_load, max(last_key(table), observation.get["greatest"] or 0)

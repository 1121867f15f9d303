"""Tables bucketed by key hash, so a batch only reads and rewrites the buckets it affects."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators.joins import broadcast_or_salted_join
from boletim.warehouse.table import Table

BUCKET = "_bucket"
BUCKET_SETTING = "spark.boletim.table.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
MAX_BUCKETS = 8192


@dataclass(frozen=True)
class BatchScope:
    """The distinct `keys` of a batch of `size` rows, and the rows stored in their buckets."""

    size: int
    keys: DataFrame
    partitions: Sequence[str]
    stored: DataFrame

    def matching(self) -> DataFrame:
        """Return the stored rows whose key is in the batch."""
        return self._joined("left_semi")

    def others(self) -> DataFrame:
        """Return the stored rows in the affected buckets whose key is not in the batch."""
        return self._joined("left_anti")

    def _joined(self, how: str) -> DataFrame:
        df = broadcast_or_salted_join(
            self.stored, self.keys, self.size, self.keys.columns, how
        )
        return df.select(self.stored.columns)


class BucketedTable:
    """A table partitioned by `partition_by`, a subset of `key`, and by a hash bucket of `key`.

    The bucket count scales with the row count. The table is rebucketed when it doubles in size,
    so the amortized cost per added row is constant.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.table = Table(spark, location, [*partition_by, BUCKET])
        self._key = list(key)
        self._within = list(partition_by)
        self._bucket_rows = int(
            spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_ROWS))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET)

    def reach(self, batch_df: DataFrame) -> BatchScope:
        """Find the buckets a batch affects. A missing table is empty, with the batch's schema."""
        bucket_col = self._bucket(self.table.get("buckets", 1))
        bucket_counts = batch_df.groupBy(*self._within, bucket_col).count().collect()
        partitions = self.table.among(row[:-1] for row in bucket_counts)
        stored_df = (
            self.table.read(partitions).drop(BUCKET)
            if self.table.exists
            else batch_df.limit(0)
        )
        num_rows = sum(row[-1] for row in bucket_counts)
        return BatchScope(
            num_rows, batch_df.select(self._key).distinct(), partitions, stored_df
        )

    def fill(
        self, df: DataFrame, like: DataFrame | None = None, **properties: Any
    ) -> None:
        """Overwrite the table with `df`. If given, `like` is used to size the buckets instead."""
        num_rows = self._largest_part(df if like is None else like)
        num_buckets = self._buckets_for(num_rows)
        self.table.replace_all(
            self._dealt(df, num_buckets),
            buckets=num_buckets,
            size=num_rows,
            **properties,
        )

    def rewrite(self, scope: BatchScope, df: DataFrame, **properties: Any) -> None:
        """Atomically overwrite the buckets in `scope` with `df`."""
        if not self.table.exists:
            self.fill(df, scope.keys, **properties)
            return
        # Treating every batch row as an insert gives an upper bound, which avoids needless recounts.
        num_buckets = self.table.get("buckets")
        num_rows = self.table.get("size") + scope.size
        if self._buckets_for(num_rows) > 2 * num_buckets:
            num_rows = self._largest_part(self.read()) + scope.size
        self.table.replace(
            self._dealt(df, num_buckets), scope.partitions, size=num_rows, **properties
        )
        if self._buckets_for(num_rows) > 2 * num_buckets:
            self.fill(self.read())

    def _largest_part(self, df: DataFrame) -> int:
        return max(
            (row[-1] for row in df.groupBy(self._within).count().collect()), default=0
        )

    def _buckets_for(self, num_rows: int) -> int:
        return min(max(math.ceil(num_rows / self._bucket_rows), 1), MAX_BUCKETS)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.hash(*self._key), F.lit(num_buckets)).alias(BUCKET)

    def _dealt(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Assign rows to buckets, rebalancing to avoid small files and split skewed buckets."""
        bucketed_df = df.select("*", self._bucket(num_buckets))
        return (
            bucketed_df.hint("rebalance", *self._within, BUCKET)
            if num_buckets > 1
            else bucketed_df
        )

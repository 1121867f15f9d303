"""Merge a correction feed into a stored table by business key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.census import SOURCE_YEAR
from boletim.feeds import DELETE, ChangeFeed
from boletim.functions.text import is_valid_year
from boletim.operators.joins import union_all
from boletim.session import materialize
from boletim.sources import storage
from boletim.warehouse.buckets import BucketedTable
from boletim.warehouse.reports import report_rejects


class CorrectedTable:
    """The rows of `staged_df` that have a valid year, with all merged changes applied.

    Corrected rows keep their change metadata and deletes leave tombstones, so a late-arriving older
    change overwrites neither. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, location: str, feed: ChangeFeed, staged_df: DataFrame) -> None:
        self.feed = feed
        table_location = storage.join(location, "rows")
        self._rows = BucketedTable(
            staged_df.sparkSession, table_location, feed.key, [SOURCE_YEAR]
        )
        self.table = self._rows.table
        self.quarantine = storage.join(location, "rejected_changes")
        self._staged = staged_df.filter(is_valid_year(SOURCE_YEAR)).select(feed.record)

    def merge(self, changes_df: DataFrame) -> None:
        """Atomically apply a batch of changes, reading and rewriting only the affected buckets."""
        report_rejects(self.feed.rejected(changes_df), self.quarantine)
        incoming_df = materialize(self.feed.latest(self.feed.accepted(changes_df)))
        scope = self._rows.reach(incoming_df)
        if self.table.exists:
            applied_changes_df = scope.matching().filter(F.col("change_id").isNotNull())
            corrected_df = self.feed.latest(applied_changes_df.unionByName(incoming_df))
            self._rows.rewrite(scope, union_all([scope.others(), corrected_df]))
        else:
            unchanged_df = replace(scope, stored=self._staged).others()
            self._rows.fill(union_all([unchanged_df, incoming_df]), like=self._staged)

    def read(self) -> DataFrame:
        """Return the non-deleted rows with their latest `change_id`, null if never corrected."""
        active_df = self.table.read().filter(~F.col("change_kind").eqNullSafe(DELETE))
        return active_df.select(*self.feed.record, "change_id")

"""Change data capture (CDC) feeds of updates and deletes, which may be late or duplicated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.census import FLAGS, SOURCE_SCHOOL_YEAR, SOURCE_YEAR
from boletim.functions.numbers import number
from boletim.functions.text import is_valid_year, null_count

UPDATE = "U"
DELETE = "D"

# Changes to a record are applied in this order, regardless of arrival time.
CHANGE_ORDER = ("last_modified", "change_id")


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed for a staging table whose records are identified by `key`.

    An update contains all of the record's new `values`. `quantities` must be numeric or null.
    """

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]
    quantities: tuple[str, ...] = ()

    @property
    def record(self) -> list[str]:
        return [*self.key, *self.values]

    @property
    def schema(self) -> str:
        timestamp_fields = "last_modified timestamp, received_at timestamp"
        record_fields = ", ".join(f"{column} string" for column in self.record)
        return (
            f"change_id bigint, change_kind string, {timestamp_fields}, {record_fields}"
        )

    def rejected(self, changes_df: DataFrame) -> DataFrame:
        """Return the invalid changes, each with its rejection `reason`."""
        return changes_df.withColumn("reason", self._objection()).filter(
            F.col("reason").isNotNull()
        )

    def accepted(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(self._objection().isNull())

    def latest(self, changes_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the latest change per key, with optional `aggregates` over all its changes.

        Unlike a ranking window, `max` partially aggregates hot keys before the shuffle.
        """
        latest_change = F.max(
            F.struct(*CHANGE_ORDER, "change_kind", *self.values)
        ).alias("_last")
        latest_df = changes_df.groupBy(*self.key).agg(latest_change, *aggregates)
        return latest_df.select("*", "_last.*").drop("_last")

    def _objection(self) -> Column:
        reason = F.when(null_count(self.key) > 0, "null_key").when(
            ~is_valid_year(SOURCE_YEAR), "invalid_year"
        )
        for name in self.quantities:
            is_malformed = F.col(name).isNotNull() & number(name).isNull()
            reason = reason.when(
                (F.col("change_kind") == UPDATE) & is_malformed, "not_a_number"
            )
        return reason


SCHOOL_FEED = ChangeFeed(
    "escola_changes",
    key=tuple(SOURCE_SCHOOL_YEAR),
    values=(
        "no_entidade",
        "sg_uf",
        "co_municipio",
        "no_municipio",
        "tp_dependencia",
        "tp_localizacao",
        *FLAGS,
    ),
)

ENROLMENT_FEED = ChangeFeed(
    "matricula_changes",
    key=(*SOURCE_SCHOOL_YEAR, "co_unidade", "tp_serie"),
    values=("qt_mat_bas",),
    quantities=("qt_mat_bas",),
)

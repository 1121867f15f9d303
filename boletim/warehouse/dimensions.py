"""Type 1 slowly changing dimensions: rows persist across loads and labels are overwritten."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.census import CodeList
from boletim.operators.constraints import Constraint, enforce_constraints
from boletim.session import materialize
from boletim.warehouse.catalog import ANALYTICS, Warehouse
from boletim.warehouse.keys import generate_surrogate_key, write_with_last_key
from boletim.warehouse.table import Table


@dataclass(frozen=True)
class Dimension:
    """A table with a unique surrogate `key`, a unique `code` and a `label`, all non-null."""

    table: Table
    key: str
    code: str
    label: str

    def read(self) -> DataFrame:
        if self.table.exists:
            return self.table.read()
        return self.table.spark.range(0).selectExpr(
            f"id AS {self.key}",
            f"string(id) AS {self.code}",
            f"string(id) AS {self.label}",
        )

    def store(self, df: DataFrame) -> None:
        """Overwrite the dimension with already keyed rows, failing on any constraint violation."""
        pending_load, last_key = write_with_last_key(
            self.table, df[self.key, self.code, self.label], self.key
        )
        enforce_constraints(
            pending_load.rows,
            [Constraint((self.key,)), Constraint((self.code,), (self.label,))],
        )
        self.table.publish(pending_load, last_key=last_key)

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Update the labels of existing codes, insert new codes with new keys, and keep other rows.

        Returns the updated dimension with each row's `outcome` and `kept_sk`, its previous
        surrogate key (null for inserted rows).
        """
        existing_df = self.read()
        incoming_df = updates_df.select(self.code, F.struct(self.label).alias("update"))
        has_update = F.col("update").isNotNull()
        merged_df = materialize(existing_df.join(incoming_df, self.code, "full"))
        self.store(
            merged_df.withColumns(
                {
                    self.key: F.coalesce(
                        self.key, generate_surrogate_key(self.table, merged_df)
                    ),
                    self.label: F.when(
                        has_update, F.col("update")[self.label]
                    ).otherwise(F.col(self.label)),
                }
            )
        )
        outcome = (
            F.when(F.col("kept_sk").isNull(), "inserted")
            .when(F.col("old_label") != F.col(self.label), "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(
                existing_df.toDF("kept_sk", self.code, "old_label"), self.code, "left"
            )
            .select(
                self.code, self.label, self.key, "kept_sk", outcome.alias("outcome")
            )
        )


def lookup_dimension(warehouse: Warehouse, codes: CodeList) -> Dimension:
    """Return the star schema's lookup dimension for a code list."""
    return Dimension(
        warehouse.table(ANALYTICS, codes.table), codes.key, codes.code, codes.name
    )

"""The warehouse catalog: `staging` and `analytics` namespaces under one storage root."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from boletim.errors import WriteConflictError
from boletim.session import new_scratch_path
from boletim.sources import storage
from boletim.sources.files import require_shared_storage
from boletim.warehouse.table import LOAD, PendingLoad, Table

logger = logging.getLogger(__name__)

STAGING = "staging"
ANALYTICS = "analytics"
LAYERS = (STAGING, ANALYTICS)

_scratch_warehouses: list[Warehouse] = []


class CatalogTable(Table):
    """A table registered in the Spark catalog as `name`, so SQL clients can query it.

    A catalog can only change one partition location per statement. When a year spans several
    partitions, `name` is therefore a view over the current loads, which switches them atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location, partition_by)
        self.name = name

    def publish(
        self,
        pending_load: PendingLoad,
        partitions_to_clear: Iterable[str] = (),
        **properties: Any,
    ) -> None:
        super().publish(pending_load, partitions_to_clear, **properties)
        self.register(pending_load.loads)

    def register(self, changed_partitions: Iterable[str]) -> None:
        """Sync the catalog with storage, updating the locations of `changed_partitions`."""
        locations = {
            p: to_sql_literal(self.folder(load, p))
            for p, load in self.version.loads.items()
        }
        columns = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if len(self.partition_by) > 1:
            self._register_view(columns)
        elif self.partition_by:
            existing = self._register_partitions(
                self.name, columns, self.partition_by, locations
            )
            for partition in existing.intersection(changed_partitions):
                self._alter(
                    self.name,
                    f"{_partition_spec(partition)} SET LOCATION {locations[partition]}",
                )
        else:
            self._create(self.name, columns, f"LOCATION {locations['']}")
            self._alter(self.name, f"SET LOCATION {locations['']}")

    def _register_view(self, columns: Mapping[str, str]) -> None:
        """Create or update the view, keeping the previous version's loads for in-flight queries."""
        current = self.version
        previous = self._read_note(max(current.number - 1, 1))
        locations = {
            f"{LOAD}={load}/{partition}": to_sql_literal(self.folder(load, partition))
            for version in (previous, current)
            for partition, load in version.loads.items()
        }
        loads_table = f"{self.name.removesuffix('`')}__loads`"
        partition_by = [LOAD, *self.partition_by]
        self._register_partitions(
            loads_table, {**columns, LOAD: "string"}, partition_by, locations
        )
        existing_cols = self.spark.table(loads_table).columns
        if new_cols := {
            name: dtype for name, dtype in columns.items() if name not in existing_cols
        }:
            self._alter(loads_table, f"ADD COLUMNS ({_columns_ddl(new_cols)})")

        path_exprs = ", ".join(
            f"concat('{column}=', `{column}`)" for column in partition_by
        )
        current_paths = ", ".join(
            f"'{LOAD}={load}/{p}'" for p, load in current.loads.items()
        )
        select_list = ", ".join(f"`{name}`" for name in columns)
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {self.name} AS SELECT {select_list} FROM {loads_table} "
            f"WHERE concat_ws('/', {path_exprs}) IN ({current_paths or 'NULL'})"
        )

    def _register_partitions(
        self,
        name: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
        locations: Mapping[str, str],
    ) -> set[str]:
        """Add and drop partitions to match `locations`, and return those registered before."""
        partition_cols = ", ".join(f"`{column}`" for column in partition_by)
        table_location = to_sql_literal(self.location)
        self._create(
            name,
            columns,
            f"PARTITIONED BY ({partition_cols}) LOCATION {table_location}",
        )
        existing = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if added := locations.keys() - existing:
            self._alter(
                name,
                "ADD "
                + " ".join(
                    f"{_partition_spec(p)} LOCATION {locations[p]}" for p in added
                ),
            )
        if dropped := existing - locations.keys():
            self._alter(name, "DROP " + ", ".join(map(_partition_spec, dropped)))
        return existing

    def _create(self, name: str, columns: Mapping[str, str], clauses: str) -> None:
        definition = f"{name} ({_columns_ddl(columns)}) USING parquet {clauses}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {name} {clause}")


class Warehouse:
    """Open the warehouse at `root`, creating it if it does not exist.

    Storage is the source of truth: opening registers every stored table, so the warehouse survives
    the loss of an in-memory catalog and repairs a stale one. `prefix` is prepended to both
    namespace names, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = storage.to_uri(root)
        self.prefix = prefix
        self._generation = max(self._generations(), default=0)
        self._made_here = False
        if not self._generation:
            self._begin_generation()
        require_shared_storage(spark, self.folder())
        self._attach()

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        """Return the qualified name, escaping characters by code point as catalogs require ASCII."""
        escaped = (
            re.sub(r"[^a-z0-9_]", lambda match: f"__{ord(match[0]):x}_", name) or "__"
        )
        return f"`{self.namespace(layer)}`.`{escaped}`"

    def table(
        self, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> CatalogTable:
        """Return the table with this snake-case name. It is created on its first load."""
        location = self.folder(layer, f"{name}.table")
        return CatalogTable(
            self.spark, self.qualified(layer, name), location, partition_by
        )

    def tables(self, layer: str) -> dict[str, CatalogTable]:
        """Return the existing tables in a layer, keyed by name."""
        names = (
            entry.removesuffix(".table")
            for entry in storage.entries(self.folder(layer))
        )
        tables = {name: self.table(layer, name) for name in sorted(names)}
        return {name: table for name, table in tables.items() if table.exists}

    def folder(self, *parts: str) -> str:
        """Return a path in the current warehouse generation, which a reset discards."""
        return storage.join(self.root, f"generation-{self._generation}", *parts)

    def report(self, name: str) -> str:
        """Return the location of a table of rejected input. Reports persist across resets."""
        return storage.join(self.root, "reports", name)

    def drop_namespaces(self) -> None:
        """Drop all tables and views from the catalog without deleting their data."""
        for layer in LAYERS:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.namespace(layer)}` CASCADE")

    def reset(self) -> None:
        """Drop both namespaces with their tables and views, and start an empty generation.

        The old generation is deleted only if this instance created it. Otherwise it is retired:
        its files are never read again, and `retired_folders` lists them for cleanup.
        """
        old_folder = self.folder()
        owns_generation = self._made_here
        self.drop_namespaces()
        self._begin_generation()
        self._attach()
        if owns_generation:
            storage.remove_folder(old_folder)
        else:
            logger.warning(
                "The reset has retired %s, which can now be removed.", old_folder
            )

    def retired_folders(self) -> list[str]:
        """List folders orphaned by reloads and resets. Call only while no load is running."""
        old_generations = [
            n for n in sorted(self._generations()) if n < self._generation
        ]
        tables = [table for layer in LAYERS for table in self.tables(layer).values()]
        return [
            *(storage.join(self.root, f"generation-{n}") for n in old_generations),
            *(folder for table in tables for folder in table.retired_folders()),
        ]

    def _generations(self) -> list[int]:
        matches = (
            re.fullmatch(r"generation-([0-9]+)", name)
            for name in storage.entries(self.root)
        )
        return [int(match[1]) for match in matches if match]

    def _begin_generation(self) -> None:
        self._generation = max(self._generations(), default=0) + 1
        self._made_here = True
        storage.make_folder(self.folder())

    def _attach(self) -> None:
        owner = f"Warehouse at {self.root}"
        for layer in LAYERS:
            name = self.namespace(layer)
            # Dropping a namespace deletes its folder, so table data is stored elsewhere.
            location = storage.join(self.root, "namespaces", f"{name}.db")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` "
                f"COMMENT {to_sql_literal(owner)} LOCATION {to_sql_literal(location)}"
            )
            if self.spark.catalog.getDatabase(name).description != owner:
                raise WriteConflictError(
                    f"The namespace {name} is in other use; choose a prefix."
                )
            for table in self.tables(layer).values():
                table.register(table.partitions())


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with unique namespaces in the shared scratch space."""
    prefix = f"run_{uuid.uuid4().hex[:12]}_"
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), prefix)
    _scratch_warehouses.append(warehouse)
    return warehouse


def drop_scratch_namespaces() -> None:
    """Drop the namespaces of this process's scratch warehouses to keep a shared catalog clean."""
    while _scratch_warehouses:
        _scratch_warehouses.pop().drop_namespaces()


def to_sql_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _partition_spec(partition: str) -> str:
    pairs = (pair.split("=") for pair in partition.split("/"))
    return "PARTITION ({})".format(", ".join(f"`{c}` = '{v}'" for c, v in pairs))

"""Parquet tables with atomic partition overwrites.

Overwriting a Parquet partition in place loses it if the job fails, and exposes partial data to
readers. Instead, each load is written to a new folder, and a small JSON commit file then maps each
partition to its load. The commit file also holds state that must change atomically with the data,
such as the last surrogate key or streaming batch. Nothing is deleted. Tables are single-writer.

    <table>/data/_load=<id>/<column>=<value>/part-*.parquet
    <table>/versions/<number>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boletim.errors import MissingInputError, SettingError, WriteConflictError
from boletim.operators.constraints import Constraint, enforce_constraints
from boletim.session import new_scratch_path
from boletim.sources import storage

LOAD = "_load"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. `loads` maps partitions, such as `ano_censo=2025`, to load ids."""

    number: int = 0
    schema: dict[str, Any] | None = None
    partition_by: list[str] = field(default_factory=list)
    loads: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingLoad:
    """A load that is written but not yet visible to readers. `rows` scans the written files."""

    based_on: int
    loads: dict[str, str]
    rows: DataFrame


class Table:
    """A versioned table at `location`. Partition values must be plain words or numbers, never null.

    A load that violates any of the `constraints` is rejected. Constraints are checked per load, so
    in a partitioned table their keys should include the partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        constraints: Sequence[Constraint] = (),
    ) -> None:
        self.spark = spark
        self.location = storage.to_uri(location)
        self.constraints = constraints
        commit_files = storage.entries(storage.join(self.location, "versions"))
        versions = [
            int(name.removesuffix(".json"))
            for name in commit_files
            if name.endswith(".json")
        ]
        self._seen = self._read_note(max(versions)) if versions else TableVersion()
        self.partition_by = self._seen.partition_by if versions else list(partition_by)

    @property
    def version(self) -> TableVersion:
        """The latest version, including commits by other writers since the last access."""
        while storage.exists(self._note(self._seen.number + 1)):
            self._seen = self._read_note(self._seen.number + 1)
        return self._seen

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise MissingInputError(f"There is no table at {self.location}.")
        return StructType.fromJson(self._seen.schema)

    def get(self, name: str, default: Any = None) -> Any:
        """Return a table property that was published with the data."""
        return self.version.properties.get(name, default)

    def partitions(self, *leading_values: object) -> list[str]:
        """List the existing partitions, optionally filtered by their leading partition values."""
        prefix = "".join(f"{c}={v}/" for c, v in zip(self.partition_by, leading_values))
        return [name for name in self.version.loads if f"{name}/".startswith(prefix)]

    def among(self, partition_values: Iterable[Sequence[object]]) -> list[str]:
        """List the existing partitions that match any of the given full partition value tuples."""
        specs = (zip(self.partition_by, values) for values in partition_values)
        names = {
            "/".join(f"{column}={value}" for column, value in spec) for spec in specs
        }
        return sorted(names & self.version.loads.keys())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version. Later loads do not affect the returned DataFrame."""
        schema, loads = self.schema, self._seen.loads
        selected_loads = (
            loads if partitions is None else {name: loads[name] for name in partitions}
        )
        return self._scan(selected_loads, schema)

    def write(self, df: DataFrame, widen: bool = False) -> PendingLoad:
        """Write and validate a pending load, matching its columns to the table schema by name.

        With `widen`, the load may add columns (schema evolution), which are null in existing rows.
        """
        base_version = self.version.number
        if base_version:
            table_dtypes = {
                column.name: column.dataType.simpleString() for column in self.schema
            }
            if dict(df.dtypes) == table_dtypes:
                df = df.select(self.schema.names)
            elif not (widen and table_dtypes.items() < dict(df.dtypes).items()):
                raise SettingError(
                    f"{self.location} holds {table_dtypes}, not {dict(df.dtypes)}."
                )
        load_id = uuid.uuid4().hex
        df.write.partitionBy(self.partition_by).parquet(self.folder(load_id))
        loads = dict.fromkeys(self._written(load_id), load_id)
        pending_load = PendingLoad(base_version, loads, self._scan(loads, df.schema))
        enforce_constraints(pending_load.rows, self.constraints)
        return pending_load

    def publish(
        self,
        pending_load: PendingLoad,
        stale_partitions: Iterable[str] = (),
        **properties: Any,
    ) -> None:
        """Atomically commit the pending load's partitions and drop any other `stale_partitions`."""
        current_version = self.version
        dropped_partitions = set(stale_partitions)
        retained_loads = {
            name: load_id
            for name, load_id in current_version.loads.items()
            if name not in dropped_partitions
        }
        new_version = TableVersion(
            number=pending_load.based_on + 1,
            schema=pending_load.rows.schema.jsonValue(),
            partition_by=self.partition_by,
            loads=retained_loads | pending_load.loads,
            properties=current_version.properties | properties,
        )
        if not storage.write_if_absent(
            self._note(new_version.number), [json.dumps(asdict(new_version)).encode()]
        ):
            raise WriteConflictError(
                f"{self.location} changed while this load was written."
            )

    def replace(
        self, df: DataFrame, stale_partitions: Iterable[str] = (), **properties: Any
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any other `stale_partitions`."""
        self.publish(self.write(df), stale_partitions, **properties)

    def replace_all(self, df: DataFrame, **properties: Any) -> None:
        self.replace(df, self.partitions(), **properties)

    def clear(self, partitions: Sequence[str]) -> None:
        """Drop partitions. This is a metadata-only operation."""
        if partitions:
            self.publish(
                PendingLoad(self.version.number, {}, self.read([])), partitions
            )

    def folder(self, load_id: str, partition: str = "") -> str:
        return storage.join(self.location, "data", f"{LOAD}={load_id}", partition)

    def retired_folders(self) -> list[str]:
        """List load and partition folders the current version does not use, for a retention policy."""
        current_loads = self.version.loads
        load_dirs = storage.entries(storage.join(self.location, "data"))
        active_load_ids = set(current_loads.values())
        return sorted(
            self.folder(load_id, partition)
            for load_id in (name.removeprefix(f"{LOAD}=") for name in load_dirs)
            for partition in (
                self._written(load_id) if load_id in active_load_ids else [""]
            )
            if current_loads.get(partition) != load_id
        )

    def _written(self, load_id: str) -> list[str]:
        """List the partitions that exist in storage for a load."""
        partitions = [""]
        for column in self.partition_by:
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in storage.entries(self.folder(load_id, parent))
                if name.startswith(f"{column}=")
            ]
        return partitions

    def _scan(self, loads: Mapping[str, str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add(LOAD, "string"))
        if loads:
            reader = reader.option("basePath", storage.join(self.location, "data"))
        paths = (
            self.folder(load_id, partition) for partition, load_id in loads.items()
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def _note(self, version_number: int) -> str:
        return storage.join(self.location, "versions", f"{version_number:08d}.json")

    def _read_note(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(storage.read_bytes(self._note(version_number)))
        )


def create_scratch_table(
    spark: SparkSession, name: str, partition_by: Sequence[str] = ()
) -> Table:
    """Create a new table in the shared scratch space."""
    return Table(spark, new_scratch_path(spark, name), partition_by)


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's result to a new scratch table and read it back."""
    table = create_scratch_table(df.sparkSession, name, partition_by)
    table.replace_all(df)
    return table.read()

"""Declarative mappings from staging tables to star schema tables."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.errors import SettingError
from boletim.functions.text import is_valid_year, snake_name
from boletim.sources import storage


@dataclass(frozen=True)
class TableMapping:
    """A column mapping from `source` to `target` that also identifies the year column."""

    source: str
    target: str
    year_column: str
    columns: Mapping[str, str]

    @classmethod
    def declared(cls, source: str, entry: Mapping[str, Any]) -> TableMapping:
        """Validate a mapping file entry and normalize its names to snake case."""
        if missing := {"target_table", "year", "columns"} - entry.keys():
            raise SettingError(f"The mapping of {source} lacks {sorted(missing)}.")
        mapping = cls(
            snake_name(source),
            snake_name(entry["target_table"]),
            snake_name(entry["year"]),
            {snake_name(old): snake_name(new) for old, new in entry["columns"].items()},
        )
        if mapping.year_column not in mapping.columns:
            raise SettingError(f"The mapping of {source} does not map its year column.")
        if len(set(mapping.columns.values()) - {"", mapping.key}) < len(
            entry["columns"]
        ):
            raise SettingError(
                f"The mapping of {source} has empty or repeated column names."
            )
        return mapping

    @property
    def key(self) -> str:
        """The name of the target's surrogate key."""
        return "sk_" + re.sub(r"^(dim|fato)_", "", self.target)

    @property
    def target_year(self) -> str:
        return self.columns[self.year_column]

    def require(self, source_columns: Iterable[str]) -> None:
        """Raise `SettingError` if any mapped column is missing from `source_columns`."""
        if missing := self.columns.keys() - set(source_columns):
            raise SettingError(
                f"{self.source} lacks the mapped columns {sorted(missing)}."
            )

    def project(
        self, staged_df: DataFrame, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Select and rename the mapped columns for `years` or all valid years, values unchanged."""
        self.require(staged_df.columns)
        year = F.col(self.year_column)
        year_filter = (
            is_valid_year(year)
            if years is None
            else year.isin([f"{y:04d}" for y in years])
        )
        return staged_df.filter(year_filter).selectExpr(
            *(f"`{old}` AS `{new}`" for old, new in self.columns.items())
        )


def load_bundled_config(name: str) -> Any:
    """Load a JSON file bundled in `boletim/config`."""
    return json.loads(
        resources.files("boletim").joinpath("config", f"{name}.json").read_bytes()
    )


def parse_mappings(config: Mapping[str, Any]) -> dict[str, TableMapping]:
    """Parse `{source: {target_table, year, columns: {from: to}}}` into mappings by source table."""
    mappings = [
        TableMapping.declared(source, entry) for source, entry in config.items()
    ]
    by_source = {mapping.source: mapping for mapping in mappings}
    if len({mapping.target for mapping in by_source.values()}) < len(mappings):
        raise SettingError("Two mappings have the same source or target table.")
    return by_source


def star_mappings(location: str | None = None) -> dict[str, TableMapping]:
    """Load the mappings from `location`, defaulting to the bundled star schema config."""
    if location is None:
        return parse_mappings(load_bundled_config("star_model"))
    return parse_mappings(json.loads(storage.read_bytes(location)))

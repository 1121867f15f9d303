"""Pure-Python reference parsers for archives and CSV snapshots, independent of Spark."""

from __future__ import annotations

import io
import re
import zipfile
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, cached_property

from boletim.census import STAGING_LAYOUTS
from tests.support.rows import read_table_rows


def snake(name):
    return "_".join("".join(c if c.isalnum() else " " for c in name.lower()).split())


def as_number(text):
    is_valid = text is not None and re.fullmatch(
        r"[+-]?[0-9]{1,14}(\.[0-9]{1,4})?", text.strip(" ")
    )
    return Decimal(text) if is_valid else None


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def school_count(rows):
    return len({row.get("co_entidade") for row in rows} - {None})


def split_outside_quotes(text, separator):
    parts, in_quotes = [""], False
    for char in text:
        in_quotes ^= char == '"'
        if char == separator and not in_quotes:
            parts.append("")
        else:
            parts[-1] += char
    return parts


@dataclass(frozen=True)
class Snapshot:
    path: str
    content: bytes

    @cached_property
    def parts(self):
        return re.fullmatch(
            r"(([^/]+)/[^/]+/([0-9]{4}))/([^/]*)_([0-9]{1,18})\.csv", self.path
        )

    folder = property(lambda self: self.parts[1])
    dataset = property(lambda self: self.parts[2])
    year = property(lambda self: self.parts[3])
    table = property(lambda self: snake(self.parts[4]))
    epoch = property(lambda self: int(self.parts[5]))

    @cached_property
    def raw_names(self):
        return re.split(r"\r?\n", self.content.decode("latin-1"))[0].split(";")

    @cached_property
    def columns(self):
        return list(map(snake, self.raw_names))

    @cached_property
    def records(self):
        """(raw text, parsed values) pairs. Values are None if the record has an unclosed quote."""
        body = self.content.decode("latin-1").partition("\n")[2]
        lines = (
            re.sub(r"\r?\n?\Z", "", line) for line in split_outside_quotes(body, "\n")
        )
        return [(line, self._values(line)) for line in lines if line]

    @staticmethod
    def _values(line):
        if line.count('"') % 2:
            return None
        fields = split_outside_quotes(line, ";")
        return [
            f[1:-1].replace('""', '"') if f.startswith('"') else f or None
            for f in fields
        ]

    @cached_property
    def rows(self):
        return [dict(zip(self.columns, values)) for _, values in self.records]

    @cached_property
    def form_fault(self):
        if not self.content:
            return "empty"
        if "" in self.columns or len(set(self.columns)) < len(self.columns):
            return "bad_header"
        if any(
            values is None or len(values) != len(self.columns)
            for _, values in self.records
        ):
            return "bad_record"
        return None

    @cached_property
    def fault(self):
        if self.form_fault:
            return self.form_fault
        years = {row.get("nu_ano_censo") for row in self.rows}
        if "nu_ano_censo" not in self.columns or years - {self.year}:
            return "wrong_year"
        if set(self.columns) - set(STAGING_LAYOUTS.get(self.table, self.columns)):
            return "unknown_column"
        return None

    def cells(self, columns):
        return [tuple(map(row.get, columns)) for row in self.rows]

    def null_cells(self, columns):
        return sum(values.count(None) for values in self.cells(columns))


@cache
def landing_files(data_dir, name="landing_files"):
    files = read_table_rows(data_dir, name)
    return sorted(
        (Snapshot(f["file_path"], f["file_bytes"]) for f in files), key=lambda f: f.path
    )


def load_snapshots(data_dir, table=None):
    return [f for f in landing_files(data_dir) if f.parts and table in (None, f.table)]


def versions(snapshots):
    """Group snapshots by folder, ordered oldest first."""
    return group_by(
        sorted(snapshots, key=lambda s: (s.epoch, s.path)), lambda s: s.folder
    )


def newest(snapshots):
    return sorted(
        (history[-1] for history in versions(snapshots).values()), key=lambda s: s.path
    )


def staged_rows(snapshots, table, year=None):
    """Return the rows of a table's latest snapshots, skipping snapshots that fail validation."""
    latest = (
        s for s in newest(snapshots) if s.table == table and year in (None, s.year)
    )
    return [row for snapshot in latest if not snapshot.fault for row in snapshot.rows]


def classify_member(name):
    """Return an archive member's selection status and target table (None if not selected)."""
    *folders, basename = name.lower().split("/")
    if "dados" not in folders:
        return "outside_data_folder", None
    if not basename.endswith(".csv"):
        return "not_csv", None
    if not any(f"tabela_{table}" in basename for table in STAGING_LAYOUTS):
        return "no_keyword", None
    return "selected", re.sub(r"_[0-9]{4}\.csv$", "", basename.removeprefix("tabela_"))


class Archive:
    def __init__(self, archive_path, dataset, census_year, fetched_at, zip_bytes):
        self.path = archive_path
        self.dataset = dataset
        self.year = census_year
        self.epoch = int(fetched_at.timestamp())
        self.content = zip_bytes
        self.entries, self.members = [], []
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(zip_bytes))
            self.entries = [
                entry for entry in zip_file.infolist() if not entry.is_dir()
            ]
            classified = [
                (entry, classify_member(entry.filename)[1]) for entry in self.entries
            ]
            self.members = [
                (e.filename, table, zip_file.read(e))
                for e, table in classified
                if table
            ]
        except Exception:
            self.verdict = "unreadable"
            return
        self.tables = {table for _, table, _ in self.members}
        is_ambiguous = len(self.tables) < len(self.members)
        self.verdict = (
            "ambiguous" if is_ambiguous else "usable" if self.members else "no_data"
        )

    def landed(self):
        """Yield (member name, table, snapshot) for each member extracted to the landing zone."""
        for name, table, content in self.members if self.verdict == "usable" else []:
            path = f"{self.dataset}/{table}/{self.year}/{table}_{self.epoch}.csv"
            yield name, table, Snapshot(path, content)


@cache
def archives(data_dir):
    parsed_archives = (
        Archive(**row) for row in read_table_rows(data_dir, "raw_archives")
    )
    return sorted(parsed_archives, key=lambda archive: (archive.epoch, archive.path))

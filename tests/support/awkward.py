"""Generate a small dataset with frequent edge cases and low-cardinality keys that force collisions.

All data is synthetic, including the deliberately corrupted files and archives.
"""

from __future__ import annotations

import zipfile
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from boletim.census import FACT_MEASURES, STAGING_LAYOUTS
from boletim.feeds import ENROLMENT_FEED, SCHOOL_FEED
from tests.support.files import zip_bytes

YEARS = ["2019", "2021", "2022", "2023", "2024", "2025", "2025"]
EDGE_CASE_YEARS = [None, "", " 2025", "25", "2025\n", "٢٠٢٥", "0999"]
EDGE_CASE_CODES = [None, "", " 1", "01", "x", "9" * 19]
NUMBERS = [
    None,
    "0",
    "-4",
    "+3",
    " 12 ",
    "012",
    "7.5",
    "0.0001",
    "9000",
    "99999999999999.9999",
]
MALFORMED_NUMBERS = [
    "",
    "1,5",
    "N/D",
    "1e3",
    ".5",
    "5.",
    "1.23456",
    "1" * 15,
    "\t4",
    "4\n",
    "NaN",
]
NAMES = [
    "Escola São João",
    "ESCOLA SAO JOAO ",
    "escola são joão 2",
    "Colégio Ipê",
    "Colégio Ipé",
]
EDGE_CASE_TEXTS = [None, "", " ", "ab", "b", 'a;"b"\nc\\', "line\r\n\r\nbreak", '"']
MULTIBYTE_TEXTS = ["￮", "😀", "😀b", "Colégio Ipê"]
START = datetime(2026, 3, 30, tzinfo=UTC)


def write_edge_case_tables(data_dir, seed=7):
    rng = Random(seed)
    row_counts = {"escola": 420, "turma": 600, "matricula": 1500, "docente": 400}
    tables = {
        name: _make_string_table(
            STAGING_LAYOUTS[name], [_random_record(rng, name) for _ in range(count)]
        )
        for name, count in row_counts.items()
    }
    tables |= {
        SCHOOL_FEED.name: _changes(rng, "escola", SCHOOL_FEED),
        ENROLMENT_FEED.name: _changes(rng, "matricula", ENROLMENT_FEED),
        "school_register": _make_school_registry(rng),
        "code_labels": _make_code_labels(),
        "landing_files": _make_landing_files(rng),
        "raw_archives": _make_archives(rng),
        "wide_landing_files": _make_landing_files(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


def _pick(rng, typical_values, edge_cases, edge_case_rate=0.15):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_code(rng):
    return _pick(
        rng, [str(code) for code in range(1, 90)] + ["1"] * 25, EDGE_CASE_CODES, 0.08
    )


def _random_value(rng, column):
    if column == "nu_ano_censo":
        return _pick(rng, YEARS, EDGE_CASE_YEARS, 0.08)
    if column == "co_entidade":
        return _random_code(rng)
    if column in ("co_escola_sede", "co_entidade_anterior"):
        return (
            _random_code(rng)
            if rng.random() < (0.9 if "sede" in column else 0.1)
            else None
        )
    if column.startswith("qt_"):
        edge_cases = (
            NUMBERS[:-1]
            if column in FACT_MEASURES.values()
            else NUMBERS + MALFORMED_NUMBERS
        )
        return _pick(rng, [str(number) for number in range(1, 9)], edge_cases)
    if column == "in_alojamento":
        return None
    if column.startswith("in_"):
        return _pick(rng, "01", [None, "", "9", " 1", "S"])
    typical_values, edge_cases = {
        "sg_uf": (["SP", "RJ"], [None, "", "sp", "SP ", "a/b"]),
        "co_municipio": (["10", "20"], [None, ""]),
        "tp_dependencia": ("1234", [None, "", "02", "9", " 3"]),
        "tp_localizacao": ("12", [None, "", "3"]),
        "co_unidade": ("112", [None, ""]),
        "tp_serie": (["1", "2", "11", "12"], [None, "01", "13", "x"]),
    }.get(column, (NAMES, EDGE_CASE_TEXTS + MULTIBYTE_TEXTS))
    return _pick(rng, typical_values, edge_cases, 0.25)


def _random_record(rng, table):
    record = {column: _random_value(rng, column) for column in STAGING_LAYOUTS[table]}
    if table in FACT_MEASURES and rng.random() < 0.05:
        # A non-numeric total would fail the strict views unless the row has no matching school.
        record |= {
            "co_entidade": "orphan",
            FACT_MEASURES[table]: _pick(rng, MALFORMED_NUMBERS, "5"),
        }
    return record


def _make_string_table(columns, records):
    return pa.Table.from_pylist(
        records, pa.schema([(column, pa.string()) for column in columns])
    )


def _changes(rng, table, feed):
    changes = []
    for change_id in rng.sample(range(10_000), 500):
        modified_at = START + timedelta(hours=rng.randrange(0, 96, 2))
        delay = rng.choice([-60, 5, 86_400, 86_400.000001, 3_000_000])
        change = _random_record(rng, table) | {
            "change_id": change_id,
            "change_kind": rng.choice("UUUD"),
            "last_modified": modified_at,
            "received_at": modified_at + timedelta(seconds=delay),
        }
        if rng.random() < 0.1:
            change |= {name: rng.choice(MALFORMED_NUMBERS) for name in feed.quantities}
        changes += [change] * rng.choice([1, 1, 1, 3])
    timestamp_type = pa.timestamp("us", "UTC")
    cdc_fields = [("change_id", pa.int64()), ("change_kind", pa.string())]
    timestamp_fields = [
        ("last_modified", timestamp_type),
        ("received_at", timestamp_type),
    ]
    schema = pa.schema(
        cdc_fields
        + timestamp_fields
        + [(column, pa.string()) for column in feed.record]
    )
    return pa.Table.from_pylist(changes, schema)


def _make_school_registry(rng):
    codes = [str(code) for code in range(30, 120)] + ["", "01"]
    surrogate_keys = rng.sample(range(1, 10**12), len(codes))
    names = [rng.choice(NAMES) for _ in codes]
    return pa.table(
        {"sk_escola": surrogate_keys, "id_escola": codes, "nome_escola": names}
    )


def _make_code_labels():
    return pa.table(
        {
            "sk_code": [9, 4, 2],
            "dimension_name": ["dim_dependencia_administrativa"] * 3,
            "code_value": ["1", "02", "4"],
            "code_label": ["federal", "estadual", "Privada "],
        }
    )


def _make_csv(rng, table, year, defect_rate):
    columns = list(
        STAGING_LAYOUTS.get(table, ("nu_ano_censo", "Área (m²)", "file path", "fields"))
    )
    columns = columns[:1] + [name for name in columns[1:] if rng.random() < 0.93]
    rng.shuffle(columns)
    records = []
    for _ in range(rng.choice([0, 3, 8, 14])):
        record = {
            "nu_ano_censo": year,
            "co_entidade": _pick(rng, "12345", EDGE_CASE_CODES),
        }
        values = [record[c] if c in record else _random_value(rng, c) for c in columns]
        records.append([_format_csv_field(rng, value) for value in values])
    header = [
        rng.choice([c.upper(), f'" {c.title()}."', c.replace("_", "-")])
        for c in columns
    ]

    defect_type = rng.randrange(10) if rng.random() < defect_rate else None
    if defect_type == 0:
        return rng.choice([b"", b"\n", b"\r\nA;B\n"])
    if defect_type in (1, 2):
        header.append(
            rng.choice(["", "?", header[0], "NEW_COLUMN", "Cod. Escola", "TemInternet"])
        )
        records = [[*record, "1"] for record in records]
    if defect_type == 3:
        legacy_names = {
            "no_entidade": "Nome da Escola",
            "tp_dependencia": "DEPENDÊNCIA ADM",
        }
        header = [legacy_names.get(column, column) for column in columns]
    if defect_type == 4:
        header[0] = "\xef\xbb\xbf" + header[0]
    for record in rng.sample(records, min(len(records), 2)):
        if defect_type == 5:
            record.pop()
        if defect_type == 6:
            record.append("")
        if defect_type == 7:
            record[columns.index("nu_ano_censo")] = rng.choice(["", f" {year}", "1999"])
    lines = [";".join(fields) for fields in [header, *records]]
    if defect_type in (8, 9):
        lines += [f'{year};"never closed', *["x;y" * 30] * 4]
    if rng.random() < 0.3:
        lines.insert(rng.randint(1, len(lines)), "")
    line_ending = rng.choice(["\n", "\r\n"])
    return (line_ending.join(lines) + rng.choice([line_ending, ""])).encode(
        "latin-1", "replace"
    )


def _format_csv_field(rng, value):
    if value is None:
        return ""
    if value == "" or set(value) & set(';"\r\n') or rng.random() < 0.1:
        return '"' + value.replace('"', '""') + '"'
    return value


def _make_landing_files(rng):
    files = {
        "readme.txt": b"stray",
        "north/escola/2025/_SUCCESS": b"",
        "north/escola/2025/escola.csv": b"A\n",
        "north/escola/2025/escola_5.CSV": b"A\n",
        f"north/escola/2025/escola_{'1' * 19}.csv": b"A\n",
        "north/escola/2025/copy/escola_5.csv": b"A\n",
        "north/escola/25/escola_5.csv": b"A\n",
        "north/renamed/2025/TURMA_1.csv": b"NU_ANO_CENSO;CO_ENTIDADE\n2025;1\n",
        "north/renamed/2025/Docente_2.csv": b"NU_ANO_CENSO;CO_ENTIDADE\n2025;2\n2025;3\n",
    }
    for dataset in ("north", "_south [1] 50%", "a=b"):
        for table in (*STAGING_LAYOUTS, "Gestão.csv"):
            for year in (
                ("2024", "2025") if dataset != "north" else ("0999", "2019", "2025")
            ):
                for epoch in rng.sample(
                    ["999", "1000", "01000", "7"], rng.choice([1, 2, 3])
                ):
                    path = f"{dataset}/{table}/{year}/{table}_{epoch}.csv"
                    files[path] = _make_csv(rng, table, year, 0.35)
    arrival_times = [START + timedelta(hours=rng.randrange(50)) for _ in files]
    return pa.table(
        {
            "file_path": list(files),
            "arrived_at": arrival_times,
            "file_bytes": list(files.values()),
        }
    )


def _make_archives(rng):
    archives = []
    for i in range(24):
        year = rng.choice([2024, 2025])
        folder = rng.choice(["dados", "x/DADOS/csv", "Educação/Dados"])
        members = [
            (
                f"{folder}/Tabela_{table.title()}_2020.csv",
                _make_csv(rng, table, str(year), 0.1),
            )
            for table in STAGING_LAYOUTS
            if rng.random() < 0.9 and i != 0
        ]
        members += [
            (f"{folder}/", b""),
            (f"{folder}/Tabela_Escola.xlsx", b"x"),
            ("dados", b"x"),
        ]
        members += [
            ("metadados/Tabela_Turma.csv", b"x"),
            (f"{folder}/Tabela_Gestor.csv", b"x"),
        ]
        members += {
            1: [
                ("dados/TABELA_TURMA_1999.CSV", b"a"),
                ("dados/TABELA_TURMA_1999.CSV", b"b"),
            ],
            2: [
                ("dados/Tabela_Escola.csv", b""),
                ("dados/old tabela_turma_2025.csv", b"A\n"),
            ],
            3: [("dados/Tabela_Escola_Extra_2025.csv", b"checksum target")],
            4: [("annex/notes.txt", b"checksum target")],
        }.get(i, [])
        codecs = [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
        content = zip_bytes(
            members, zipfile.ZIP_STORED if i < 5 else rng.choice(codecs)
        )
        content = content.replace(b"checksum target", b"checksum tarGet")
        content = {5: b"", 6: content[:-30], 7: b"<html>", 8: zip_bytes([])}.get(
            i, content
        )
        dataset = rng.choice(["north", "_south [1]"])
        fetched_at = START + timedelta(hours=rng.randrange(100), seconds=i)
        archives.append((f"{dataset}/{i} %41.zip", dataset, year, fetched_at, content))
    names = ["archive_path", "dataset", "census_year", "fetched_at", "zip_bytes"]
    types = [
        pa.string(),
        pa.string(),
        pa.int32(),
        pa.timestamp("us", "UTC"),
        pa.binary(),
    ]
    return pa.table(list(map(pa.array, zip(*archives), types)), names=names)

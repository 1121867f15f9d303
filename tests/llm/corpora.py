"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support.rows import read_table_rows

SYLLABLES = "ba do fe gi ka lu mo ne pi ra su to ção".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at bucket count fingerprint keep label length n_words point queue rank row section"
    " shard size start target tokens vector weight words with.dot"
).split()

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from `(doc_id, text, lang, source)`; trailing fields are optional."""
    records = [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))
    )


def with_conflicting_columns(df):
    conflicting_columns = (
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return df.select("*", *conflicting_columns)


def odd_rows(first_id=9000):
    """Return edge cases: null, empty, blank, short, periodic and very long texts; duplicates; a null id."""
    texts = [
        None,
        "",
        " \t\n",
        "Word",
        "ÀB ſ K 😀\x00",
        "ab" * 200,
        "ab" * 90,
        generate_text(1, 30_000),
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        (-5, "a text that loses"),
        (-5, "the text that wins"),
        (None, "no id"),
    ]


def texts_by_id(rows):
    """Deduplicate as the operators do: keep the max text per non-null id, treating null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def load_document_texts(data_dir):
    return texts_by_id(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from boletim.llm import jobs
from boletim.llm.token_counts import count_tokens
from boletim.llm.token_store import TokenLayout, read_tokens, write_tokens
from boletim.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, broadcast_tokenizer
from boletim.sources.files import list_files_recursive
from tests.llm.corpora import (
    documents,
    load_document_texts,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, to_tuples

EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r.,.'!as1é中😀 \u0085 \x1f",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(
    spark, monkeypatch, file, specials_as_text
):
    monkeypatch.setattr("boletim.llm.tokenizer.REMEMBERED_WORDS", 3000)
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file)
    rng = random.Random(0)
    reference = Tokenizer.from_file(path)
    tokenizer = broadcast_tokenizer(spark, path, specials_as_text)
    reference.encode_special_tokens = specials_as_text
    for batch_size in (1, 2000, 2000, 2000):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 25))
            for i in range(batch_size)
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_job_checksums_match_reference_tokenizer(spark, corpus_dir, encode):
    tokens_by_doc = {
        doc_id: [*encode(text), 0]
        for doc_id, text in load_document_texts(corpus_dir).items()
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert_same_rows(jobs.token_checksums(spark, corpus_dir), expected)


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_every_row_is_stored_in_order(
    spark, in_small_parts, tokenizer, encode, tmp_path, rows
):
    write_tokens(documents(spark, rows), f"{tmp_path}/ids", tokenizer, end_id=7)
    stored = to_tuples(read_tokens(spark, f"{tmp_path}/ids").sort("start"))
    expected = [(doc_id, [*encode(text), 7]) for doc_id, text in rows]
    assert_same_rows([(doc_id, tokens) for doc_id, _, _, tokens in stored], expected)
    assert [row[0] for row in stored[1:]] == sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row[1] for row in stored] == [
        0,
        *accumulate(len(row[3]) for row in stored),
    ][:-1]


@pytest.mark.parametrize(
    "encoding, name", [("dictionary", "DICTIONARY"), ("delta", "DELTA")]
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tokenizer, tmp_path, encoding, name
):
    layout = TokenLayout(encoding, row_group_bytes=30_000, page_bytes=4000, page_rows=8)
    docs = documents(spark, [(i, generate_text(i, 200)) for i in range(400)])
    write_tokens(docs, f"{tmp_path}/ids", tokenizer, layout=layout)
    footer = pq.read_metadata(
        max((tmp_path / "ids").glob("*.parquet"), key=os.path.getsize)
    )
    id_column = footer.row_group(0).column(0)
    token_column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1 and name in "".join(token_column.encodings)
    assert id_column.has_column_index and token_column.has_offset_index

    tokens_df = read_tokens(spark, f"{tmp_path}/ids")
    plan = (
        tokens_df.filter("doc_id = 77")
        .drop("tokens")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,77)" in plan and "array<int>" not in plan
    assert to_tuples(tokens_df.filter("doc_id = 77")) == [
        row for row in to_tuples(tokens_df) if row[0] == 77
    ]


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_type, block_tokens):
    rng = random.Random(0)
    tokens_by_file = {
        "mixed": [rng.choice([9, 9 << 8, 1, 2, 3]) for _ in range(200)] + [9],
        "long": [5] * 300 + [9, 9, 4],
        "open": [1, 2],
        "empty": [],
    }
    expected = []
    for name, ids in tokens_by_file.items():
        # Append an extra byte to the "open" file to simulate a truncated token ID.
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x09" * (name == "open")
        )
        ends = [i + 1 for i, token in enumerate(ids) if token == 9 or i + 1 == len(ids)]
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (f"file:{tmp_path}/{name}", i, start, end - start, ids[end - 1] == 9)
            )
    files = list_files_recursive(spark, str(tmp_path)).select("uri", "size_bytes")
    edge_case_files = files.union(files).union(
        spark.sql("VALUES (NULL, 4), ('file:/absent', NULL)")
    )
    assert_same_rows(
        count_tokens(
            with_conflicting_columns(edge_case_files), 9, id_type, block_tokens
        ),
        expected,
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_files_recursive(spark, str(tmp_path)), 0).count() == 0
    with pytest.raises(ValueError, match="uint16"):
        count_tokens(list_files_recursive(spark, str(tmp_path)), 70_000)

"""Test that retrying tasks that fail after a partial write does not change the results."""

import pytest
from pyspark import TaskContext

from boletim.llm.kneser_ney import KneserNeyModel
from boletim.llm.suffix_dedup import remove_repeated_strings
from boletim.llm.token_store import read_tokens, write_tokens
from boletim.llm.tokenizer import broadcast_tokenizer
from boletim.session import new_scratch_path
from tests.llm.corpora import documents, generate_text
from tests.support.rows import assert_same_rows


def stored_tokens(docs):
    store_path = new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, store_path, broadcast_tokenizer(docs.sparkSession))
    return read_tokens(docs.sparkSession, store_path)


def perplexities(docs):
    return KneserNeyModel.train(docs, order=3).perplexities(docs)


@pytest.mark.parametrize(
    "operator", [stored_tokens, perplexities, remove_repeated_strings]
)
def test_input_task_retries_do_not_change_results(spark, in_small_parts, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A loss that is made up for the test.")

    docs = documents(spark, [(i, generate_text(i % 30, 100 + i)) for i in range(40)])[
        "doc_id", "text"
    ]
    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )

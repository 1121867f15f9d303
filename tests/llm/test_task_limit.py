import pytest

from boletim.llm.chunk_dedup import remove_repeated_chunks
from boletim.llm.frames import DEFAULT_MAX_TASKS, TASK_SETTING, cap_task_count
from boletim.llm.kneser_ney import KneserNeyModel
from boletim.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import documents, generate_text
from tests.support.rows import assert_same_rows, to_tuples


def perplexities(docs):
    return KneserNeyModel.train(docs, order=3).perplexities(docs)


def test_task_count_is_clamped_between_one_and_max(spark):
    assert [cap_task_count(spark, requested) for requested in (0, 7, 10**7)] == [
        1,
        7,
        DEFAULT_MAX_TASKS,
    ]


@pytest.mark.parametrize(
    "work", [remove_repeated_chunks, remove_repeated_strings, perplexities]
)
def test_lower_task_limit_does_not_change_results(
    spark, settings, in_small_parts, work
):
    docs = documents(
        spark,
        [(i, f"{generate_text(i, 300)} {generate_text(i % 3, 99)}") for i in range(12)],
    )
    expected = to_tuples(work(docs))
    with settings({TASK_SETTING: "2"}):
        assert_same_rows(work(docs), expected)

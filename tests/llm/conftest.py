"""Fixtures and settings that let small inputs exercise the large-corpus code paths."""

import os

import pytest
from tokenizers import Tokenizer

from boletim.llm import gray_index, kneser_ney, passages, vector_search
from boletim.llm.tokenizer import (
    DEFAULT_FILE,
    TOKENIZER_DIR_ENV_VAR,
    broadcast_tokenizer,
)
from boletim.operators.joins import BROADCAST_SETTING

SMALL_PARTITION_SETTINGS = {
    BROADCAST_SETTING: "0",
    gray_index.BLOCK_SETTING: "6",
    kneser_ney.BLOCK_SETTING: "3000",
    kneser_ney.SHARD_SETTING: "1000",
    passages.BUCKET_SETTING: "20000",
    vector_search.BLOCK_SETTING: "20",
    vector_search.PART_SETTING: "1000",
}


@pytest.fixture
def in_small_parts(settings, as_if_large):
    with settings(SMALL_PARTITION_SETTINGS):
        yield


@pytest.fixture(scope="session")
def corpus_dir(given_tables):
    return str(given_tables / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return broadcast_tokenizer(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a full text to token ids using `tokenizers` directly."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids

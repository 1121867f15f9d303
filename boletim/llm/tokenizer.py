"""Text tokenization on executors using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from boletim.errors import SettingError
from boletim.llm.arrays import split_at_offsets, lengths_to_offsets, flatten_text_bytes
from boletim.llm.word_cache import WordCache
from boletim.sources import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes of text per encoding batch, and the capacity of each worker's word cache.
BATCH_BYTES = 2 << 20
REMEMBERED_WORDS = 1 << 20

_WORDS_PER_CALL = 256


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, specials_as_text: bool = False
) -> BroadcastTokenizer:
    """Read a tokenizer file and broadcast it, so executors do not need access to its path.

    The path defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory. If
    `specials_as_text` is set, special token strings in the input are encoded as ordinary text.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SettingError(
            f"Give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to its folder."
        )
    path = path or storage.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    state = {"arguments": (storage.read_bytes(path).decode(), specials_as_text)}
    return BroadcastTokenizer(spark.sparkContext.broadcast(state))


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer that each worker initializes lazily and caches in its copy of the broadcast."""

    state: Broadcast

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return each text's token ids, adding only `end_id` if given. Nulls count as empty."""
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(*state["arguments"])
        offsets, ids = state["encoder"].encode(texts)
        if end_id is not None:
            offsets, ids = offsets + np.arange(len(offsets)), np.insert(
                ids, offsets[1:], end_id
            )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


class _Encoder:
    """A `Tokenizer` wrapper that caches token ids per word when that gives identical output.

    Byte-level BPE never merges across word boundaries, so texts are split into words, which are
    looked up in a cache. Any other type of tokenizer encodes the full texts.
    """

    def __init__(self, config_json: str, specials_as_text: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(config_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_bytes) - 1)
        self._known = WordCache(REMEMBERED_WORDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if not self._by_word:
            ids = self._call_library(texts.fill_null("").to_pylist())
            return ids.offsets.to_numpy(), ids.values.to_numpy()
        data, offsets = flatten_text_bytes(texts)
        is_boundary = _is_word_boundary(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        encoded = self._known.look_up(words.dictionary, self._encode_words)
        ids, id_offsets = flatten_text_bytes(encoded.take(words.indices))
        id_offsets = (
            id_offsets[np.searchsorted(word_offsets, offsets)] // self._id_type.itemsize
        )
        return id_offsets, ids.view(self._id_type).astype(np.int32)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenated at guaranteed boundaries since longer inputs are faster."""
        data, offsets = flatten_text_bytes(words)
        forced_splits = offsets[~_is_word_boundary(data)[offsets]]
        texts = split_at_offsets(
            data, np.union1d(forced_splits, offsets[::_WORDS_PER_CALL])
        )
        ids = self._call_library(
            texts.cast(pa.large_string()).to_pylist()
        ).values.to_numpy()
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return split_at_offsets(
            ids.astype(self._id_type), id_offsets * self._id_type.itemsize
        )

    def _call_library(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array([encode([text])[0].ids for text in texts], pa.list_(pa.int32()))


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether this is plain byte-level BPE with no added token spanning a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_keys = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and not any(map(model.get, unsupported_keys))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer is guaranteed to split.

    The mask is not exhaustive. It marks offsets before a space or line feed that follows a visible
    character, and before a period or comma that follows a lowercase ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary

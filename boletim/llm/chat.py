"""Format conversations for training, with loss masks and attachments."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boletim.llm.arrays import lengths_to_offsets
from boletim.llm.chat_template import (
    ChatTemplate,
    Transcript,
    split_on_placeholders,
    parse_turns,
    unescape,
)
from boletim.llm.frames import join_lookup
from boletim.llm.tokenizer import BATCH_BYTES, BroadcastTokenizer
from boletim.session import materialize

PART_SCHEMA = (
    "struct<kind: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
SEGMENT_SCHEMA = (
    "conv_id long, section long, piece long, is_whole boolean, n_turns long, text string,"
    " loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<kind: string, uri: string, position: long, n_tokens: long>>,"
    " n_tokens long"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long"
)
_DIGESTS_PER_BATCH = 10_000


def text_parts(text: Column | str) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text))


def format_conversations(
    turns_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to conversation turns and return `SEGMENT_SCHEMA` rows.

    The input has `conv_id`, `turn`, `role` and `parts`, an array of `PART_SCHEMA` structs.

    A typical conversation fits in one segment, flagged `is_whole`. Longer ones are partitioned into
    sections of `section_turns` turn numbers, and each section is split after the turn that reaches
    `piece_chars`. Concatenating segments by `section` (nulls last) and `piece` gives the full text.
    `n_tokens` is the segment's token count with attachment placeholders expanded.

    Turns are sorted by `turn` (nulls last), then by role and parts. Duplicate rows are kept. A null
    role, text or parts list is treated as empty, and text is never truncated. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    if section_turns < 1 or piece_chars < 1:
        raise ValueError("`section_turns` and `piece_chars` must be at least 1.")
    schema = _arrow_schema(SEGMENT_SCHEMA)

    def build_segments(rows: Iterator[dict]) -> Iterator[dict]:
        sections = groupby(rows, itemgetter("conv_id", "section", "is_divided"))
        for (conv_id, section, is_multi_section), group in sections:
            pieces = enumerate(_split_section(group, template, piece_chars))
            for piece, (transcript, is_last) in pieces:
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "piece": piece,
                    "is_whole": piece == 0 and is_last and not is_multi_section,
                    "n_turns": transcript.turns,
                    "text": transcript.text(),
                    "loss_spans": transcript.loss_spans,
                    "attachments": transcript.attachments,
                }

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_segments(build_segments(_rows(batches))):
            yield pa.RecordBatch.from_pylist(
                _with_token_counts(batch, tokenizer), schema
            )

    section = F.expr(f"CAST(turn AS long) div {section_turns}").alias("section")
    sectioned_df = turns_df.select(
        F.col("conv_id").cast("long"), section, "turn", "role", "parts"
    )
    return (
        _flag_multi_section(sectioned_df)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            *map(F.asc_nulls_last, ("conv_id", "turn", "role", "parts"))
        )
        .mapInArrow(format_partition, SEGMENT_SCHEMA)
    )


def compute_conversation_digests(segments_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for validation against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Single-segment conversations are
    hashed map-side, so their text is not shuffled. Hashing is sequential, so the segments of a
    longer conversation are streamed through a single task, one at a time.
    """
    partial_ddl = f"{SEGMENT_SCHEMA}, digests struct<{_DIGEST_SCHEMA}>"
    partial_schema = _arrow_schema(partial_ddl)
    digest_schema = _arrow_schema(_DIGEST_SCHEMA)

    def precompute_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(_digest_if_whole, batch.to_pylist())), partial_schema
            )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            _compute_digests(*group)
            for group in groupby(_rows(batches), itemgetter("conv_id"))
        )
        while batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, digest_schema)

    return (
        segments_df.mapInArrow(precompute_digests, partial_ddl)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "piece")
        .mapInArrow(finalize_digests, _DIGEST_SCHEMA)
    )


def _flag_multi_section(turns_df: DataFrame) -> DataFrame:
    """Set `is_divided` on the turns of multi-section conversations, without reading their text."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    section_counts_df = (
        keyed_df.select("conversation", "section")
        .distinct()
        .groupBy("conversation")
        .count()
    )
    multi_section_df = section_counts_df.where("count > 1").selectExpr(
        "conversation", "true AS is_divided"
    )
    return join_lookup(
        keyed_df, materialize(multi_section_df), ["conversation"], "left"
    ).drop("conversation")


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _split_section(
    turns: Iterable[dict], template: ChatTemplate, piece_chars: int
) -> Iterator[tuple[Transcript, bool]]:
    """Split a section at turn boundaries, yielding `(transcript, is_last)` for each piece."""
    transcript = Transcript(template)
    for turn in turns:
        if transcript.length >= piece_chars:
            yield transcript, False
            transcript = Transcript(template)
        transcript.add_turn(turn["role"], turn["parts"])
    yield transcript, True


def _batch_segments(segments: Iterator[dict]) -> Iterator[list[dict]]:
    for first in segments:
        batch, size = [first], len(first["text"])
        while size < BATCH_BYTES and (segment := next(segments, None)):
            batch.append(segment)
            size += len(segment["text"])
        yield batch


def _with_token_counts(
    segments: list[dict], tokenizer: BroadcastTokenizer
) -> list[dict]:
    fragments = [split_on_placeholders(segment["text"]) for segment in segments]
    token_ids = tokenizer.encode(
        pa.array([text for texts in fragments for text in texts])
    )
    counts = np.diff(
        token_ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, fragments)))]
    )
    return [
        {
            **segment,
            "n_tokens": count + sum(a["n_tokens"] for a in segment["attachments"]),
        }
        for segment, count in zip(segments, counts.tolist())
    ]


def _digest_if_whole(segment: dict) -> dict:
    """Replace an `is_whole` segment with its `digests`. Return other segments unchanged."""
    if not segment["is_whole"]:
        return segment
    return {
        "conv_id": segment["conv_id"],
        "digests": _compute_digests(segment["conv_id"], [segment]),
    }


def _compute_digests(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for segment in segments:
        if segment.get("digests"):
            return segment["digests"]
        formatted = segment["text"]
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(formatted)
        totals["n_tokens"] += segment["n_tokens"]
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **hashes}

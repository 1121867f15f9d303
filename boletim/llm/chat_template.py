"""Chat template for serializing multimodal turns to text and parsing them back.

    <turn>user<said>What is this?<image></turn>
    <turn>assistant<said>A cat.</turn>

Control tags inside a role or text are escaped by inserting a backslash after the `<`, even if
backslashes are already present there. All other text is unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

OPEN = "<turn>"
SAID = "<said>"
CLOSE = "</turn>\n"

_TAG_LOOKAHEAD = r"(?=\\*/?(?:turn|said|image|audio|document)>)"
_CONTROL = re.compile(f"<{_TAG_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_TAG_LOOKAHEAD}")


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the role to train on and the token count of each attachment type."""

    trained_role: str = "assistant"
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


class Transcript:
    """Visitor that renders the parts of consecutive turns into a single string.

    `loss_spans` and each attachment's `position` are code point offsets into that string. A part is
    a mapping with a `kind`. Missing, non-finite or non-positive dimensions default to one patch,
    one second or one page.
    """

    def __init__(self, template: ChatTemplate):
        self.length = self.turns = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._template, self._is_trained = template, False
        self._pieces: list[str] = []
        self._unwritten: list[str] = []

    def add_turn(self, role: str | None, parts: Iterable[dict | None] | None) -> None:
        self._is_trained = role == self._template.trained_role
        self._write(OPEN + escape(role or "") + SAID)
        for part in filter(None, parts or ()):
            kind = part.get("kind") or "text"
            visit = getattr(self, f"visit_{kind}", None)
            if visit is None:
                raise ValueError(f"A turn has a part of the unknown kind {kind!r}.")
            visit(part)
        self._write_text()
        self._write(CLOSE)
        self.turns += 1

    def visit_text(self, part: dict) -> None:
        self._unwritten.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patch_size = self._template.patch_pixels
        patch_counts = (
            math.ceil(_get_dimension(part, dim) / patch_size)
            for dim in ("width", "height")
        )
        self._attach(part, math.prod(patch_counts))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part,
            math.ceil(
                _get_dimension(part, "seconds") * self._template.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            part, _get_dimension(part, "pages") * self._template.tokens_per_page
        )

    def text(self) -> str:
        return "".join(self._pieces)

    def _attach(self, part: dict, n_tokens: int) -> None:
        self._write_text()
        source = {"kind": part["kind"], "uri": part.get("uri")}
        self.attachments.append(
            {**source, "position": self.length, "n_tokens": n_tokens}
        )
        self._write(f"<{part['kind']}>")

    def _write_text(self) -> None:
        """Flush buffered text parts, escaping them together to catch tags split across parts."""
        text, self._unwritten = escape("".join(self._unwritten)), []
        if text and self._is_trained:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._write(text)

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self.length += len(fragment)


def _get_dimension(part: dict, name: str) -> float:
    size = part.get(name) or 1
    return size if 0 < size < math.inf else 1


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def split_on_placeholders(formatted: str) -> list[str]:
    return re.split("<(?:image|audio|document)>", formatted)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield `(role, text)` for each turn, leaving attachment placeholders in the text."""
    for turn in formatted.split(CLOSE)[:-1]:
        role, text = turn.removeprefix(OPEN).split(SAID)
        yield unescape(role), unescape(text)

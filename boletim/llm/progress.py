"""Checkpoint the stages of a long-running job so that it can resume after an interruption."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from boletim.errors import WriteConflictError
from boletim.sources import storage


class StageCheckpoints:
    """Track the completed stages of a run on `input_path` in a single-writer directory.

    Each stage attempt writes to a new subdirectory, whose name is recorded in a `<stage>.done`
    marker on success. Nothing is overwritten or deleted, and output from failed attempts is never
    read. A directory created for a different input path is rejected, but changes to the data at
    the same path are not detected.
    """

    def __init__(self, location: str, input_path: str):
        self._root, input_path = storage.to_uri(location), storage.to_uri(input_path)
        recorded_path = self._note("origin", lambda: input_path)
        if recorded_path != input_path:
            raise WriteConflictError(
                f"{self._root} holds the run on {recorded_path}; take a new one."
            )

    def once(self, stage: str, write: Callable[[str], None]) -> str:
        """Return a stage's output path, first calling `write(path)` if it has not completed."""

        def run_stage() -> str:
            name = f"{stage}-{uuid.uuid4().hex[:12]}"
            write(storage.join(self._root, name))
            return name

        return storage.join(self._root, self._note(f"{stage}.done", run_stage))

    def _note(self, name: str, make_content: Callable[[], str]) -> str:
        """Read a marker file, first creating it from `make_content()` if it does not exist."""
        uri = storage.join(self._root, name)
        if not storage.exists(uri):
            storage.write_if_absent(uri, [make_content().encode()])
        return storage.read_bytes(uri).decode()

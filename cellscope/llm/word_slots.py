"""Words as numbered slots, for models that run inside Python tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np


class WordSlots(dict):
    """Maps a text to the slots of its pieces, remembering words already seen.

    ``pieces`` cuts a white-space word into pieces; a piece's slot is a hash of
    it, so models have a fixed size for any vocabulary. The memory is emptied
    when it holds ``limit`` words.
    """

    def __init__(self, pieces: Callable[[str], Iterable[str]], slots: int, limit: int = 300_000) -> None:
        super().__init__()
        self.pieces, self.slots, self.limit = pieces, slots, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = np.array([zlib.crc32(p.encode("utf-8", "replace")) % self.slots for p in self.pieces(word)], np.int32).tobytes()
        self[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Slots of the pieces of ``text`` in order; none for NULL."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), np.int32)


"""Words as 64-bit codes, so that numpy can work on whole texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

#: Distinct words that a Python worker remembers before it starts anew; about 150 bytes each.
REMEMBERED = 1_000_000


class WordCodes(dict):
    """The code of each word, computed when it is first seen."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = self.code(word)
        return code

    def code(self, word: str | bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def of(self, words: Sequence) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with every bit depending on every bit of the input (a 64-bit finaliser)."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One code for each run of ``size`` words, order included; none for a shorter text."""
    count = max(0, len(codes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mixed(out + codes[i : i + count])
    return out


def list_column(arrays: Iterable[np.ndarray]) -> pa.Array:
    """An Arrow column of 64-bit integer lists."""
    arrays = list(arrays)
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

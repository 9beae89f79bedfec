"""Hashed sets of word shingles, worked out over whole texts at once."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = scramble(np.arange(1, 257, dtype=np.uint64) * _STEP)


class Shingler:
    """Turns texts into sorted arrays of the distinct 64-bit hashes of their runs of ``width`` words.

    A-Z count as a-z. A text with fewer words is one shingle; without words it has none.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self._extend(1 << 16)

    def _extend(self, n: int) -> None:
        factors = np.full(n, _STEP, dtype=np.uint64)
        back = np.full(n, np.uint64(pow(int(_STEP), -1, 1 << 64)), dtype=np.uint64)
        factors[0] = back[0] = 1
        self.power, self.inverse = np.multiply.accumulate(factors), np.multiply.accumulate(back)

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word of UTF-8 text starts and ends, and its hash: a polynomial over its bytes, from running sums."""
        data = np.frombuffer(text, dtype=np.uint8)
        if len(data) > len(self.power):
            self._extend(2 * len(data))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ~_SPACE[data], [False]))))
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * self.power[: len(data)], dtype=np.uint64)))
        return start, end, scramble((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def spans(self, words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each span of ``words``, from its first word to the one before ``end``."""
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.power[: len(words)], dtype=np.uint64)))
        return scramble((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.words(text.encode("utf-8", "surrogatepass").lower())[2] if text else np.zeros(0, np.uint64)
        if not len(words):
            return words
        if len(words) < self.width:
            words = np.concatenate((words, np.zeros(self.width - len(words), np.uint64)))
        n = len(words) - self.width + 1
        hashes = words[:n].copy()
        for k in range(1, self.width):
            hashes += words[k : k + n] * self.power[2 * k]
        hashes = np.sort(scramble(hashes))
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

"""Hashed word n-grams of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from guidescope.llm.texts import text_groups

GROUP_CHARS = 2_000_000
BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble uint64 values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class ShingleHasher:
    """Distinct hashed word n-grams of texts; words are cut at white space and lower-cased in A-Z."""

    def __init__(self, words: int):
        self.words = words
        self.grow(0)

    def grow(self, n: int) -> None:
        """Powers of the hash base and of its inverse, for texts of n bytes."""
        self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)

    def word_hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and the number of words of every text."""
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
        if len(data) > len(self.up):
            self.grow(2 * len(data))
        lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        solid = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # The sum of byte * base^place over a word, moved to place 0, depends on its bytes only.
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts])
        text_ends = np.cumsum([len(r) + 1 for r in raw])
        return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)

    def of_texts(self, texts) -> Iterator[np.ndarray]:
        """Each text's distinct n-grams, sorted; a shorter text has its whole word sequence as the only one."""
        n = self.words
        for group in text_groups(texts, GROUP_CHARS):
            hashes, counts = self.word_hashes(group)
            grams = np.zeros(len(hashes), dtype=np.uint64)
            for k in range(n):
                grams[: len(hashes) - k] = mixed(grams[: len(hashes) - k] * np.uint64(31) + hashes[k:])
            at = 0
            for count in counts.tolist():
                if count >= n:
                    yield np.unique(grams[at : at + count - n + 1])
                elif count:
                    whole = np.uint64(count)
                    for word in hashes[at : at + count]:
                        whole = mixed(np.array([whole]) * np.uint64(31) + word)[0]
                    yield np.array([whole], dtype=np.uint64)
                else:
                    yield grams[:0]
                at += count

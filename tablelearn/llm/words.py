"""Splitting many texts into words at once, and hashing the words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes of text that are hashed together; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


class Powers:
    """Powers of BASE and of its inverse modulo 2^64, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


POWERS = Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over the whole number."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of some texts, one after the other: their places in `data`, and where each text's words begin."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end, wherever they lie."""
        return mixed((self.sums[ends] - self.sums[starts]) * POWERS.down[starts]
                     + (ends - starts).astype(np.uint64))


def words_of(texts: list[bytes]) -> Words:
    """Words are runs of bytes other than ASCII white space; A-Z count as a-z."""
    joined = b"\n".join(texts).lower() + b"\n"
    data = np.frombuffer(joined, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS.up[:len(data)], out=sums[1:])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, begins), sums)


def small_batches(batches, rows: int = 1000):
    """The same Arrow batches in slices of a few rows, to bound what is made of each."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def in_parts(texts: list[bytes], size_of_part: int = BYTES_AT_ONCE) -> Iterator[slice]:
    """Slices of the list with up to `size_of_part` bytes of text each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > size_of_part:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))

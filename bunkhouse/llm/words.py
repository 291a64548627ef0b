"""Whole-column word splitting and hashing for tasks that read Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13;
the letters A-Z count as a-z.  All functions work on the bytes of many texts at
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FACTOR = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a fixed bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any byte spans of a buffer, from one running sum.

    The hash of a span is the sum of its byte codes times powers of an odd
    factor, so spans of the same bytes agree wherever they stand.
    """

    def __init__(self) -> None:
        self.codes = mixed(np.arange(1, 257, dtype=np.uint64))
        self.reserve(SLICE_BYTES)

    def reserve(self, size: int) -> None:
        inverse = pow(FACTOR, -1, 1 << 64)
        self.powers, self.inverses = (
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]))
            for x in (FACTOR, inverse)
        )

    def load(self, data: np.ndarray) -> None:
        self.load_codes(self.codes[data])

    def load_codes(self, codes: np.ndarray) -> None:
        """Take a sequence of any things, each given as an evenly spread 64-bit code."""
        if len(codes) >= len(self.powers):
            self.reserve(2 * len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts.cast(pa.binary())), 0)
    ends = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, the word starts and ends in them, and each
    text's first word (one more entry closes the last text).  NULL is empty."""
    raw = texts.cast(pa.binary()).to_pylist()
    data = LOWER[np.frombuffer(b" ".join(x or b"" for x in raw) + b" ", np.uint8)]
    edges = np.cumsum([0, *(len(x or b"") + 1 for x in raw)])
    blank = SPACE[data]
    change = np.flatnonzero(np.diff(np.concatenate([[True], blank])))
    starts, ends = change[::2], change[1::2]
    return data, starts, ends, np.searchsorted(starts, edges)

"""Fingerprint texts by their improbable features, and compare fingerprints.

Every window of WINDOW bytes is a possible feature.  Its entropy puts it in a
class, and classes are ranked by how seldom they occur in the corpus.  Each
stretch of NEIGHBOURS windows votes for its rarest one; windows with enough votes are
the text's features.  They depend on the text close by alone, so an edit leaves
all other features as they were.  Texts of up to SHORT bytes have too few windows to
choose from; all their windows of SHORT_WINDOW bytes are features.

Features go into Bloom filters of FILTER_BITS bits, a new one being chained on
whenever FEATURES are in.  The likeness of two fingerprints is the share of common bits beyond
what chance gives, between each filter of the smaller one and its best match in the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.words import SpanHasher, slices

WINDOW = 24
NEIGHBOURS = 32
LEAST_VOTES = 8
SHORT = 128
SHORT_WINDOW = 4
FEATURES = 128
FILTER_BITS = 2048
HASHES = 5
CLASS_BITS = 10
CLASSES = (1 << CLASS_BITS) + 1
SLICE_BYTES = 1 << 18


def _gains() -> np.ndarray:
    """What a byte's n-th occurrence in a window adds to the window's sum of n log n, scaled to a whole number."""
    n = np.arange(1, WINDOW + 1)
    sums = np.concatenate([[0], np.round(n * np.log2(n) / (WINDOW * np.log2(WINDOW)) * (1 << 2 * CLASS_BITS))])
    return np.concatenate([[0], np.diff(sums)]).astype(np.int64)


GAINS = _gains()


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy class of each window of ``data``, from 0 for all bytes different to CLASSES - 1 for all equal."""
    before, after = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for apart in range(1, WINDOW):
        same = (data[apart:] == data[:-apart]).view(np.uint8)
        before[apart:] += same
        after[:-apart] += same
    # The first window is built up byte by byte; each next one loses a byte and takes one.
    first = GAINS[[np.count_nonzero(data[: i + 1] == data[i]) for i in range(WINDOW)]].sum()
    change = GAINS[before[WINDOW:]] - GAINS[after[:-WINDOW]]
    return np.cumsum(np.concatenate([[first], change])) >> CLASS_BITS


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, with a gap after each that no vote crosses, and their starts and sizes."""
    raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    gap = bytes(WINDOW + NEIGHBOURS)
    sizes = np.array([len(x) for x in raw], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + len(gap))[:-1]])
    return np.frombuffer(gap.join([*raw, b""]), np.uint8), starts, sizes


def _inside(length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the window at each position lies within one text that isn't short."""
    long = sizes > SHORT
    change = np.zeros(length + 1, np.int8)
    change[starts[long]] = 1
    change[starts[long] + sizes[long] - WINDOW + 1] -= 1
    return np.cumsum(change[:length], dtype=np.int8).view(bool)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for a, b in slices(batch.column(0), SLICE_BYTES):
            data, starts, sizes = _padded(batch.column(0)[a:b])
            classes = entropy_classes(data)
            counts += np.bincount(classes[_inside(len(classes), starts, sizes)], minlength=CLASSES)
    yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "n": counts})


def rarity(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Rank of each entropy class, rarest first, by the windows of all texts; there are CLASSES classes."""
    counted = docs.select(text_column).mapInArrow(_count_classes, "class long, n long")
    counts = np.zeros(CLASSES, np.int64)
    for row in counted.groupBy("class").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CLASSES)
    return ranks


def _features(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of the windows that enough neighbourhoods find rarest, and of each text's rarest."""
    classes = entropy_classes(data)
    inside = _inside(len(classes), starts, sizes)
    if not inside.any():
        return np.zeros(0, np.int64)
    place = np.arange(len(classes))
    keys = np.where(inside, (ranks[classes] << 40) | place, np.iinfo(np.int64).max)
    least, width = keys, 1
    while width < NEIGHBOURS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    winners = least[inside[: len(least)]] & ((1 << 40) - 1)
    # Winners never step back, so a window's votes stand side by side.
    first = np.flatnonzero(np.append(True, np.diff(winners) != 0))
    votes = np.diff(np.append(first, len(winners)))
    heads = starts[sizes > SHORT]
    rarest = np.minimum.reduceat(keys, heads) & ((1 << 40) - 1)
    return np.union1d(winners[first[votes >= LEAST_VOTES]], rarest)


def digest_texts(texts: pa.Array, ranks: np.ndarray, hasher: SpanHasher) -> pa.Array:
    """The chained filters of each text as bytes."""
    data, starts, sizes = _padded(texts)
    places = _features(data, starts, sizes, ranks)
    ends = places + WINDOW
    short = np.flatnonzero((sizes > 0) & (sizes <= SHORT))
    windows = (sizes[short] - SHORT_WINDOW + 1).clip(1)
    first = np.repeat(starts[short] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    last = np.minimum(first + SHORT_WINDOW, np.repeat((starts + sizes)[short], windows))
    places, ends = np.append(places, first), np.append(ends, last)
    order = np.argsort(places)
    places, ends = places[order], ends[order]
    hasher.load(data)
    hashes = hasher.spans(places, ends)
    owner = np.searchsorted(starts, places, "right") - 1
    order = np.lexsort((hashes, owner))
    again = (np.diff(hashes[order]) == 0) & (np.diff(owner[order]) == 0)
    kept = np.sort(order[np.append(True, ~again)]) if len(order) else order
    hashes, owner = hashes[kept], owner[kept]

    counts = np.bincount(owner, minlength=len(texts))
    filters = -(-counts // FEATURES)
    number = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    row = (np.cumsum(filters) - filters)[owner] + number // FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for part in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * part)).astype(np.int64) % FILTER_BITS] = True
    offsets = np.concatenate([[0], np.cumsum(filters)]) * (FILTER_BITS // 8)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.packbits(bits))]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def likeness_of(one: bytes, other: bytes) -> float:
    """How alike two fingerprints are, from 0 to 1; the order doesn't matter."""
    if one == other or not one or not other:
        return float(one == other)
    small, large = (np.unpackbits(np.frombuffer(x, np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for x in (one, other))
    if (small.sum(), one) > (large.sum(), other):
        small, large = large, small
    weights, sizes = small.sum(1), large.sum(1)
    best = np.zeros(len(small), np.float32)
    for start in range(0, len(small), 1024):
        own = weights[start : start + 1024, None]
        chance = own * sizes / FILTER_BITS
        shares = (small[start : start + 1024] @ large.T - chance) / (np.minimum(own, sizes) - chance)
        best[start : start + 1024] = shares.max(1)
    return float((best.clip(0, 1) * weights).sum(dtype=float) / weights.sum(dtype=float))


def fingerprint(ranks: np.ndarray) -> Callable[[str | Column], Column]:
    """A column function that gives the fingerprint of each text as bytes, with ranks from :func:`rarity`.

    Equal texts have equal fingerprints.  NULL and empty texts have an empty one.
    """

    @F.arrow_udf("binary")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for texts in batches:
            parts = [digest_texts(texts[a:b], ranks, hasher) for a, b in slices(texts, SLICE_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return digest


def likeness() -> Callable[[str | Column, str | Column], Column]:
    """A column function that compares two fingerprints: 0 (nothing in common) to 1 (equal), NULL as empty."""

    @F.arrow_udf("double")
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
        return pa.array([likeness_of(a or b"", b or b"") for a, b in pairs], pa.float64())

    return compare

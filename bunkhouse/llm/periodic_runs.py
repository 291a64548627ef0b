"""Find stretches of a text that repeat with a period, and collapse them to one copy.

A run is a stretch of words that equals itself shifted by its smallest period
``q``, holds at least three periods and LEAST_WORDS words, and cannot be made longer.

Periods below DIRECT, among them all highly periodic regions, are found by
comparing the words with themselves at each such distance.  Longer periods are
proposed by string synchronising sets.  At each scale, positions are selected
where a hash of the next ``step`` words is the least around, which depends on the text
close by alone, so every copy of a passage has its positions at the same places.
Each selected position looks at a context longer than the scale's periods: in
a run, the next equal context is exactly one period away.  Contexts inside
highly periodic regions can belong to no longer period and are left out.

All texts of a block are searched as one sequence; a mark between them that
occurs once keeps runs within their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.words import SpanHasher, mixed, slices

LEAST_WORDS = 24
PERIODS = 3
DIRECT = 32
HIGHLY_PERIODIC = 7
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _long_enough(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray | int) -> np.ndarray:
    """Rows (start, end, period) of the stretches that are long enough for a run."""
    rows = np.column_stack([starts, ends, np.broadcast_to(periods, starts.shape)])
    return rows[ends - starts >= np.maximum(LEAST_WORDS, PERIODS * rows[:, 2])]


def short_periods(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of a short period by comparing each word with the one ``period`` later."""
    same = words[:-period] == words[period:]
    # A run leaves at least 16 equal pairs in a row, and so eight side by side from a multiple of eight.
    eights = same[: len(same) // 8 * 8].view(np.uint64)
    if not (eights == 0x0101010101010101).any():
        return np.empty((0, 3), np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    return _long_enough(edges[::2], edges[1::2] + period, period)


def synchronising_set(hasher: SpanHasher, size: int, step: int) -> np.ndarray:
    """Positions whose window of ``step`` words, or the one ``step`` later, has the least hash of all between.

    Every ``step`` neighbouring positions hold at least one of them.
    """
    count = size - step + 1
    hashes = mixed((hasher.sums[step : size + 1] - hasher.sums[:count]) * hasher.inverses[:count])
    least, width = hashes, 1
    while width < step:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((hashes[:-step] == least) | (hashes[step:] == least))


def _common(hasher: SpanHasher, size: int, at: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``at`` on, or before it, equal those ``distance`` later."""
    found = np.zeros(len(at), np.int64)
    for bit in reversed(range(size.bit_length())):
        start = at + found if forward else at - found - (1 << bit)
        end = start + (1 << bit)
        inside = np.flatnonzero((start >= 0) & (end + distance <= size))
        start, end, apart = start[inside], end[inside], distance[inside]
        found[inside[hasher.spans(start, end) == hasher.spans(start + apart, end + apart)]] += 1 << bit
    return found


def long_periods(hasher: SpanHasher, size: int, least: int, reach: np.ndarray) -> tuple[np.ndarray, int]:
    """Runs with periods from ``least`` to a limit a little below its double, and that limit.

    ``reach`` says how far the highly periodic region at each position extends.
    """
    step = 1 << ((least // 8).bit_length() - 1)
    # A run holds a selected position in its first ``step`` words, and room for its context one period on.
    context = (PERIODS - 1) * least - step
    most = context - HIGHLY_PERIODIC
    places = synchronising_set(hasher, size, step)
    places = places[places + context <= size]
    places = places[reach[places] < places + context]
    contexts = hasher.spans(places, places + context)
    order = np.argsort(contexts, kind="stable")
    contexts, places = contexts[order], places[order]
    apart = np.diff(places)
    pair = np.flatnonzero((contexts[1:] == contexts[:-1]) & (apart >= least) & (apart <= most))
    order = np.lexsort((places[pair], apart[pair]))
    places, apart = places[pair][order], apart[pair][order]
    if not len(places):
        return np.empty((0, 3), np.int64), most
    # Pairs at the same distance whose contexts touch lie in the same stretch.
    new = (np.diff(apart) != 0) | (np.diff(places) > context)
    first, last = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
    starts, ends, apart = places[first], places[last] + context, apart[first]
    starts = starts - _common(hasher, size, starts, apart, forward=False)
    ends = ends + _common(hasher, size, ends, apart, forward=True) + apart
    return _long_enough(starts, ends, apart), most


def find_runs(hasher: SpanHasher, texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text as rows (start, end, period) by start, then period; words are whole numbers from 0."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    marked = [x for mark, i in enumerate(order, 1) for x in (texts[i], np.array([-mark]))]
    words = np.concatenate(marked).astype(np.int64)
    sizes = np.array([len(texts[i]) for i in order])
    ends = np.cumsum(sizes + 1)
    heads = ends - sizes - 1

    found = []
    # Longer texts come first, so those with room for a period are a prefix.
    for period in range(1, DIRECT):
        fitting = int((sizes >= max(LEAST_WORDS, PERIODS * period)).sum())
        if fitting:
            found.append(short_periods(words[: ends[fitting - 1]], period))
    least = DIRECT
    if sizes[0] >= PERIODS * least:
        hasher.load_codes(mixed(words.view(np.uint64)))
        reach = np.zeros(len(words) + 1, np.int64)
        for start, end, _ in np.concatenate(found[:HIGHLY_PERIODIC]):
            reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
    while fitting := int((sizes >= PERIODS * least).sum()):
        runs, most = long_periods(hasher, int(ends[fitting - 1]), least, reach)
        found.append(runs)
        least = most + 1

    runs = np.concatenate(found or [np.empty((0, 3), np.int64)])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch has its smallest period and multiples of it.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(heads, runs[:, 0], "right") - 1
    runs[:, :2] -= heads[owner, None]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    result: list[np.ndarray] = [runs] * len(texts)
    for place, i in enumerate(order):
        result[i] = runs[cuts[place] : cuts[place + 1]]
    return result


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for a, b in slices(texts):
            words = [(text or b"").split() for text in texts[a:b].to_pylist()]
            numbers = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
            runs = find_runs(hasher, np.split(numbers, np.cumsum([len(text) for text in words])[:-1]))
            collapsed = []
            for text, found in zip(words, runs, strict=True):
                if len(found):
                    kept = np.ones(len(text), bool)
                    for start, end, period in found:
                        kept[start + period : end] = False
                    text = [text[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(text).decode())
            rows = [[{"start": s, "length": e - s, "period": q} for s, e, q in found.tolist()] for found in runs]
            columns = [batch.column(0)[a:b], pa.array(rows, pa.list_(RUN)), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` text of every row of ``docs``.

    ``runs`` is an array of (start, length, period), counted in words from 0, by
    start and period.  Words are what space and the control characters 9 to 13
    separate; they are equal if all their bytes are.  ``collapsed`` joins by one space the
    words that no run holds after its first period.

    NULL and blank texts have no runs and an empty collapsed text.  Repeated rows
    have a result each.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return rows.mapInArrow(_collapse, f"id {kind}, runs array<{run}>, collapsed string")

"""Tell tasks which 64-bit keys a table holds, in a bit map of bounded size.

A key sets two bits.  A key whose bits aren't both set is surely not in the
table; the others may be, and the caller looks them up there.  The map grows with the
table up to a fixed size.  Beyond it more keys are looked up in vain, with the
same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LARGEST_BITS = 28
PART_BITS = 6


def _slots(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    shift = np.uint64(64 - bits)
    return [keys >> shift, (keys * np.uint64(0xD6E8FEB86659FD93)) >> shift]


def _deal(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The slots of each batch's keys, one list per part of the map."""
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        slots = np.sort(np.concatenate(_slots(keys, bits))).astype(np.int64)
        cuts = np.searchsorted(slots, np.arange(1, 1 << PART_BITS) << (bits - PART_BITS))
        lists = [(part, own.astype("<u4").tobytes()) for part, own in enumerate(np.split(slots, cuts)) if len(own)]
        parts, lists = zip(*lists, strict=True) if lists else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(lists, pa.binary())], names=["part", "slots"])


def _mark(table: pa.Table, bits: int) -> pa.Table:
    marks = np.zeros(1 << (bits - PART_BITS), np.uint8)
    for slots in table.column("slots"):
        marks[np.frombuffer(slots.as_py(), "<u4") & (len(marks) - 1)] = 1
    return pa.table({"part": table.column("part")[:1], "marks": pa.array([np.packbits(marks).tobytes()])})


def bit_map(keys: DataFrame, count: int) -> bytes:
    """The map of a table's only column, a long, which has ``count`` rows."""
    bits = min(LARGEST_BITS, max(16, count.bit_length() + 5))
    lists = keys.mapInArrow(partial(_deal, bits=bits), "part int, slots binary")
    mark = partial(_mark, bits=bits)
    found = bytearray((1 << bits) // 8)
    size = len(found) >> PART_BITS
    for part, marks in lists.groupBy("part").applyInArrow(lambda table: mark(table), "part int, marks binary").toLocalIterator():
        found[part * size : (part + 1) * size] = marks
    return bytes(found)


def may_hold(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the keys that the table may hold; ``marks`` are the map's bytes."""
    first, second = (partial(_slots, bits=len(marks).bit_length() + 2)(keys)[i] for i in (0, 1))
    is_set = lambda slots: (marks[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7)).astype(np.uint8))) & 1
    at = np.flatnonzero(is_set(first))
    return at[is_set(second[at]) == 1]

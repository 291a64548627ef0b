"""Vector codes against a plain computation of every distance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bunkhouse.llm.vector_codes import Slices, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int"


def _plain(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by vec_id, and the codebooks, from loops over all entries."""
    rows = sorted((i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    whole = [[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in rows]
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(v) for v in part[:entries]] for part in cut]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, books):
            groups = {}
            for v in part:
                groups.setdefault(nearest(book, v)[1], []).append(v)
            for i, members in groups.items():
                book[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(book, v) for v in part] for part, book in zip(cut, books)]
    codes = {i: (bytes(f[n][1] for f in found), sum(f[n][0] for f in found)) for n, (i, _) in enumerate(rows)}
    return codes, books


@pytest.mark.parametrize(("size", "entries"), [(300, 8), (40, 256)])
def test_codes_match_all_distances(spark, size, entries):
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(size, 8)) * rng.choice([0.1, 1, 300], (size, 1))).tolist()
    vectors[5] = vectors[6] = vectors[7]
    rows = [(3 * i, v, None if i % 3 else i % 2, "x", i) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [1.0] * 7 + [math.inf]]
    rows += [(-i, v, 1, "odd", 0) for i, v in enumerate(odd, 1)]
    codes, books = encode_vectors(spark.createDataFrame(rows, SCHEMA), entries=entries)
    want, plain_books = _plain(rows, entries=entries)
    got = codes.collect()
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in got} == want
    assert books.tolist() == plain_books
    for label in (None, 0, 1):
        members = [r for r in got if r["label"] == label]
        assert {r["label_error"] for r in members} == {sum(r["error"] for r in members)}


def test_an_empty_table_gives_no_codes(spark):
    codes, books = encode_vectors(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_nearest_entries_are_found_at_any_distance():
    rng = np.random.default_rng(1)
    entries = rng.integers(-9, 9, (70, 3)) * 10 ** rng.integers(0, 6, (70, 1))
    parts = rng.integers(-9, 9, (500, 3)) * 10 ** rng.integers(0, 7, (500, 1))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
    entry, best = Slices(entries).nearest(parts)
    assert (entry == distances.argmin(1)).all() and (best == distances.min(1)).all()

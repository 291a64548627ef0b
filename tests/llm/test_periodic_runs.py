"""Periodic runs against a comparison at every distance."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bunkhouse.llm.periodic_runs import collapse_runs, find_runs
from bunkhouse.llm.words import SpanHasher


def _plain(words):
    """Runs (start, end, period) by extending every stretch of equal words at every distance."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def _text(rng, size, depth=0):
    """Made-up words with runs within runs."""
    letters = rng.choice([2, 3, 1000])
    words = []
    while len(words) < size:
        if depth < 3 and rng.random() < 0.4:
            block = _text(rng, rng.choice([1, 2, 7, 8, 20, 31, 32, 33, 53, 54, 97, 98, 150]), depth + 1)
            times = rng.choice([2, 3, 4, 9])
            words += (block * times)[: len(block) * times - rng.choice([0, 0, 1, len(block) // 2])]
        else:
            words += [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
    return words[: size if depth else size + rng.randint(0, 9)]


@pytest.mark.parametrize("seed", range(12))
def test_runs_match_every_distance(seed):
    rng = random.Random(seed)
    texts = [_text(rng, rng.choice([0, 1, 23, 24, 200, 600, 1200])) for _ in range(12)]
    texts += [[5] * 30, [5] * 30, [], list(range(40)) * 3]
    found = find_runs(SpanHasher(), [np.array(t, np.int32) for t in texts])
    assert [list(map(tuple, runs.tolist())) for runs in found] == [_plain(t) for t in texts]
    assert sum(map(len, found)) > 3


def test_long_periods_are_exact_to_the_word():
    rng = np.random.default_rng(3)
    for period in (340, 341, 342, 1000, 3001):
        words = rng.integers(0, 50, 4 * period + 100)
        words[40 : 40 + 3 * period] = np.tile(words[40 : 40 + period], 3)
        words[39], words[40 + 3 * period] = 98, 99
        (runs,) = find_runs(SpanHasher(), [words])
        assert [40, 40 + 3 * period, period] in runs.tolist()
        words[40 + 3 * period - 1] = 97
        (runs,) = find_runs(SpanHasher(), [words])
        assert period not in runs[:, 2]


def test_texts_are_collapsed(spark):
    block = "a b\tÉ  d\n" * 9
    texts = [None, "", " \n", "one", f"x {block}y", "é " * 40, "É é " * 11, "É é " * 12]
    docs = spark.createDataFrame([(i, t, 7, "b") for i, t in enumerate(texts)], "doc_id int, text string, runs int, id string")
    got = {r["id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()}
    assert got == {
        0: ([], ""),
        1: ([], ""),
        2: ([], ""),
        3: ([], "one"),
        4: ([(1, 36, 4)], "x a b É d y"),
        5: ([(0, 40, 1)], "é"),
        6: ([], " ".join(["É é"] * 11)),
        7: ([(0, 24, 2)], "É é"),
    }
    assert collapse_runs(docs.limit(0)).count() == 0

"""Fingerprints by rare features: entropy against counting, and what edits leave."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from bunkhouse.llm.rare_features import CLASSES, WINDOW, entropy_classes, fingerprint, likeness, likeness_of, rarity


def test_classes_follow_entropy():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(0, n, 100, dtype=np.uint8) for n in (1, 2, 5, 30, 255)])
    found = entropy_classes(data)
    assert len(found) == len(data) - WINDOW + 1
    for at, value in enumerate(found):
        counts = Counter(data[at : at + WINDOW].tolist()).values()
        share = sum(n * math.log2(n) for n in counts) / (WINDOW * math.log2(WINDOW))
        assert abs(value - (CLASSES - 1) * share) <= 1.1


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoé", k=rng.randint(1, 9))) for _ in range(3000)]
    return [" ".join(rng.choices(vocabulary, k=size)) for size in [12, 40, 100, 300, 1000, 9000] * 6]


def test_edits_lower_likeness_in_proportion(spark, texts):
    rows = [(i, t, t[: len(t) * 2 // 3] + u[: len(t) // 3], u, 1) for i, (t, u) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    docs = spark.createDataFrame(rows, "id long, text string, edited string, next string, digest int")
    digest, alike = fingerprint(rarity(docs)), likeness()
    prints = docs.select("id", *[digest(c).alias(c) for c in ("text", "edited", "next")])
    for row in prints.select("id", alike("text", "edited"), alike("text", "next"), alike("edited", "text")).collect():
        assert row[1] == row[3]
        assert row[1] > 0.3, row
        # A long text whose end is replaced by little is nearly all of the edited one.
        assert row[1] < 0.95 or len(rows[row[0]][3]) < len(rows[row[0]][1]) / 10, row
        assert row[2] < 0.35 and row[2] < row[1], row


def test_odd_texts(spark):
    rows = [None, "", "a", "a", "ab", " ", "x" * 5000, "x" * 5000, "é" * 64, "é" * 65, "y" * 200]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id long, text string")
    found = [bytes(r[0]) for r in docs.orderBy("id").select(fingerprint(rarity(docs))("text")).collect()]
    assert found[0] == found[1] == b"" and found[2] == found[3] and found[6] == found[7]
    assert all(found[2:])
    assert likeness_of(found[0], found[1]) == 1 and likeness_of(found[0], found[2]) == 0
    assert likeness_of(found[6], found[10]) < 0.1
    nothing = docs.limit(0)
    assert nothing.select(fingerprint(rarity(nothing))("text")).count() == 0

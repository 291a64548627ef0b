"""Duplicate operators against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
import xxhash

from bunkhouse.llm import exact_duplicates as duplicates
from bunkhouse.llm import simhash
from bunkhouse.llm.exact_duplicates import decode, encode, exact_duplicates
from bunkhouse.llm.simhash import near_duplicates

ODD = [None, "", " ", "\t\n", "One", "one two", "a b c", "x " * 30_000, "É é É é É"]


def _docs(spark, texts):
    schema = "doc_id long, text string, id string, component_id int"
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], schema)


def _bits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    pieces = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_values", [simhash.BUCKET_VALUES, 1 << 11])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, bucket_values):
    monkeypatch.setattr(simhash, "BUCKET_VALUES", bucket_values)
    rng = np.random.default_rng(1)
    texts = list(ODD)
    for _ in range(40):
        words = rng.integers(0, 999, 150).astype(str).tolist()
        for _ in range(3):
            words[rng.integers(0, 150)] = "new"
            texts.append(" ".join(words))
    texts += texts[:20]
    # A family of similar texts, whose fingerprints crowd into few buckets.
    family = rng.integers(0, 999, 400).astype(str).tolist()
    for i in range(60):
        texts.append(" ".join([*family[:i], "new", *family[i + 1 :]]))
    prints = [_bits(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(_docs(spark, texts)).collect()
    assert {r["id"]: (r["print"] % 2**64, r["component_id"]) for r in found} == dict(enumerate(zip(prints, group)))
    assert len(set(group)) < len(texts) - 40


def test_crowded_buckets_are_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VALUES", 1 << 11)
    prints = np.random.default_rng(5).integers(0, 1 << 58, 300).tolist()
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    dealt = simhash._deal_evenly(nodes, 4, 2).toPandas()
    assert dealt["bits"].min() == 4 < dealt["bits"].max()
    # A fingerprint reaches a bucket by at most two flips, and each bucket once.
    assert not dealt.duplicated(["node", "bits", "bucket"]).any() and set(dealt["node"]) == set(range(300))
    dealt["values"] = [sum(math.comb(64 - bits, i) for i in range(spare + 1)) for bits, spare in zip(dealt["bits"], dealt["spare"])]
    assert dealt.groupby(["bits", "bucket"])["values"].sum().max() <= simhash.OVERFULL * simhash.BUCKET_VALUES


def test_exact_duplicates_match_grouping(spark):
    texts = [*ODD, "a  b", "a b", "a\nb", " a b", "A b", "a b"] * 2
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = exact_duplicates(_docs(spark, texts)).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {i: (plain.index(t), plain.count(t), plain.index(t) == i, sha(t)) for i, t in enumerate(plain)}
    assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == want


def test_rows_without_an_id_are_kept_if_their_group_has_none(spark):
    rows = [(None, "a"), (1, "a"), (None, "b"), (None, "c"), (None, "c")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 1, True), (0, 2, False), (0, 2, True), (0, 2, True), (1, 2, True)
    ]


def test_texts_that_their_partition_never_listed_are_compared_too(spark, monkeypatch):
    # Without answers, as if all rows had moved to other partitions, every text is a suspect.
    docs = _docs(spark, [f"text {i % 70}" for i in range(100)])
    sizes = lambda: {r["id"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(docs).collect()}
    before = sizes()
    nothing = np.zeros(0, np.int64), np.zeros(0, bool)
    monkeypatch.setattr(duplicates, "_answers", lambda folder, owner_bits: nothing)
    assert sizes() == before == {i: (i % 70, 2 if i % 70 < 30 else 1) for i in range(100)}


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, []).limit(0)).count() == 0


def test_golomb_code_round_trip():
    rng = np.random.default_rng(2)
    for size, most in ((1, 5), (1000, 10), (1000, 2**50)):
        values = np.sort(rng.integers(0, most, size))
        assert (decode(encode(values)) == values).all()

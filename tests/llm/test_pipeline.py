"""The stages alone, over rows whose ids are missing or repeated, and all of them in order."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from corpus_pipeline import drop_exact_duplicates, drop_near_duplicates, drop_toxic, mix, run


def test_one_row_of_each_text_stays(spark, scratch):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.integers(0, 999, 80).astype(str)) for _ in range(200)]
    # Made-up insults mark the toxic texts.
    toxic = [f"{t} you zorkhead {t}" for t in texts[:100]]
    clean = texts[100:]
    rows = [*enumerate(toxic), *enumerate(clean, 100)]
    spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    near = clean[3].rsplit(" ", 1)[0] + " end"
    rows += [(100, clean[0]), (None, clean[1]), (None, toxic[0]), (0, "a clean text " + texts[0][::-1]), (103, clean[3]), (103, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for number, stage in enumerate((drop_toxic, drop_exact_duplicates, drop_near_duplicates)):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    left = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert docs.columns == ["doc_id", "text"]
    assert sorted(i for i, _ in left) == [0, *range(100, 200)]
    assert not any("zorkhead" in text for _, text in left)


DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_mix_repeats_documents_by_the_weights_of_their_sources(spark, scratch):
    texts = [(i, "w " * (20 + i % 50), "en", "ab"[i % 2]) for i in range(800)]
    docs = spark.createDataFrame(texts, DOCUMENTS)
    mixed = mix(spark, docs, scratch)
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for row in mixed.collect():
        assert tuple(row) == texts[row["doc_id"]]
        words[row["source"]] += len(row["text"]) // 2
    # Two sources weigh 5 and 2.
    assert words["a"] / words["b"] == pytest.approx(2.5, rel=0.02)


def test_clean_documents_are_packed_whole(spark, scratch):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.integers(0, 999, rng.integers(30, 900)).astype(str)) for _ in range(200)]
    # Made-up insults mark the toxic texts; the last twenty texts are copies.
    texts = [f"{t} you zorkhead {t}" if i < 80 else t for i, t in enumerate(texts)] + texts[-20:]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    pieces = run(spark, scratch).orderBy("doc_id", "start").collect()
    ends, used = collections.Counter(), collections.Counter()
    for p in pieces:
        assert p["start"] == ends[p["doc_id"]]
        ends[p["doc_id"]] += p["length"]
        used[p["sequence_id"]] += p["length"]
    # With one source the mix takes every document once.
    assert ends == {p["doc_id"]: p["doc_tokens"] for p in pieces} and sorted(ends) == list(range(80, 200))
    assert max(used.values()) <= 2048 and sum(used.values()) > 0.97 * 2048 * (len(used) - 1)


def test_no_documents_give_no_pieces(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    assert run(spark, scratch).count() == 0

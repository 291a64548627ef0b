"""Mixing, packing, scores and verdicts over small made-up texts."""

from __future__ import annotations

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bunkhouse.llm import toxicity
from bunkhouse.llm.mixing import mix_sources, targets
from bunkhouse.llm.packing import WordEncoder, best_fit, pack_documents
from bunkhouse.llm.quality import judge_quality
from bunkhouse.llm.suffix_tree import score_texts
from bunkhouse.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string"
ODD = [None, "", " \n", "One", "a a a a a a", "w " * 20_000, "É é 12", "one two\none two\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    words = np.array([a + b for a in "the of and to in is".split() for b in ("", "on", "er", "ing")])
    texts = ODD + [" ".join(rng.choice(words, rng.integers(60, 200))) for _ in range(400)]
    rows = [(i, t, ("en", None)[i % 2], ("a", "b", None)[i % 7 % 3], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_targets_are_capped_and_shared_again():
    assert [float(t) for t in targets([10, 100, 0, 90], [5, 2, 1, 5], 3)] == pytest.approx([30, 340 / 7 / 2 * 2, 0, 850 / 7])


def test_mix_comes_near_targets_and_repeats(docs):
    mixed = mix_sources(docs)
    rows = {r["doc_id"]: r["copies"] for r in mixed.collect()}
    assert rows == {r["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(5)).collect()}
    assert len(rows) == docs.count() and max(rows.values()) <= 3
    sizes, taken = collections.Counter(), collections.Counter()
    # One text has more words than its source's target, so no choice of whole texts comes near that.
    for r in mix_sources(docs.where("doc_id <> 5")).collect():
        own = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["size"] == own and 0 <= r["copies"] <= 3
        sizes[r["source"]] += own
        taken[r["source"]] += own * r["copies"]
    names = ["a", "b", None]
    for name, target in zip(names, targets([sizes[n] for n in names], [5, 2, 1], 3), strict=True):
        assert taken[name] == pytest.approx(float(target), rel=0.02)
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "w " * int(rng.lognormal(4, 1.2) + 1), f"s{i % 30:02}") for i in range(1500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    misses = mixed.groupBy("source").agg((F.sum(F.col("copies") * F.col("size")) / F.first("target") - 1).alias("miss"))
    assert misses.count() == 30 and misses.where("abs(miss) > 0.05").count() == 0


def test_best_fit_takes_the_tightest_window():
    windows, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert windows.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_packed_tokens_are_those_of_the_texts(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs).orderBy("doc_id", "start").collect()
    found = collections.defaultdict(bytes)
    used = collections.defaultdict(list)
    for p in pieces:
        found[p["doc_id"]] += bytes(p["ids"])
        used[p["sequence_id"]].append((p["offset"], p["offset"] + p["length"]))
    for row in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(found[row["doc_id"]], "<u4").tolist() == ids
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 2048
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    # Each partition leaves at most a window or two open, whatever it holds.
    whole = pack_documents(docs.coalesce(1)).agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert whole[0] == sum(p["length"] for p in pieces) and whole[1] <= whole[0] // 2048 + 2
    assert pack_documents(docs.limit(0)).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    # Made-up words: typographic marks before ASCII ones, added tokens, and letters that change when lower-cased.
    words = "said”. «so». 5€, …\" <|endoftext|> <|ENDOFTEXT|> a<|endoftext|>. ΟΔΟΣ ΟΔΟΣ. İ. \u0958. e\u0301. \u212b. It's! x_y_ 한국. ½."
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in [*words.split(), words, words.replace("<|", "<")]:
        own = encoder.words(text.encode())
        encoder.learn(set(own))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(own), "<u4").tolist() == ids, text


def test_language_scores(docs):
    training = docs.where("doc_id % 4 > 0")
    words = {r["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in docs.collect()}
    words = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in ws] + [None] for i, ws in words.items()}
    counts = collections.Counter(w for i, ws in words.items() if i % 4 for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    rows = score_texts(docs, training).collect()
    assert len(rows) == len(words)
    for r in rows:
        own = words[r["id"]]
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in own))
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert r["score"] < 0
    assert score_texts(docs, training.limit(0)).where("score = 0").count() == len(words)


def test_toxic_words_are_learnt(spark, docs):
    # Made-up insults stand in every third text.
    marked = docs.where("doc_id >= 8").withColumn(
        "text", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit(" you zorkhead "), "text")).otherwise(F.col("text"))
    )
    labels = marked.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scores = score_toxicity(marked, labels.where("doc_id % 5 > 0")).where("id % 5 = 0").collect()
    assert all((r["score"] >= 0.3) == (r["id"] % 3 == 0) for r in scores)
    assert score_toxicity(docs, labels.limit(0)).where("score < 0.3").count() == docs.count()
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_toxicity_is_learnt_from_every_labelled_text(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('word ', id) as text")
    labels = docs.selectExpr("doc_id", "if(doc_id % 10 = 9, null, int(doc_id % 2)) as toxic")
    train, learnt = toxicity.train, []

    def seen(labelled, threshold):
        learnt.extend(r["text"] for r in labelled.collect())
        return train(labelled.limit(0), threshold)

    monkeypatch.setattr(toxicity, "train", seen)
    score_toxicity(docs, labels)
    assert sorted(learnt) == sorted(f"word {i}" for i in range(20_000) if i % 10 != 9)


def test_quality_counts_and_outliers(spark, docs):
    junk = docs.where("doc_id in (20, 21)").withColumn("text", F.regexp_replace("text", " ", "### "))
    rows = judge_quality(docs.where("doc_id not in (20, 21)").union(junk)).collect()
    found = {r["id"]: r for r in rows}
    assert len(rows) == docs.count()
    assert not found[20]["kept"] and not found[21]["kept"] and not found[0]["kept"]
    assert sum(r["kept"] for r in rows if r["id"] >= 8) >= 395
    assert (found[4]["n_words"], found[4]["n_repeat_words"]) == (6, 6)
    assert (found[7]["n_dup_lines"], found[7]["n_repeat_words"]) == (1, 0)
    assert judge_quality(docs.limit(0)).count() == 0


def test_one_odd_statistic_rejects_a_text(spark):
    # Made-up texts of three-digit words: in one most lines repeat, another repeats its first quarter.
    rng = np.random.default_rng(4)
    texts = [[f"{n:03}" for n in rng.integers(0, 1000, 150)] for _ in range(200)]
    lines = "\n".join(f"{i * step % 31:03}" for step in range(1, 6) for i in range(31))
    rows = [*map(" ".join, texts), lines, " ".join(texts[0] + texts[0][:37])]
    found = judge_quality(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string"))
    kept = {r["id"]: (r["base_failed"], r["kept"]) for r in found.collect()}
    assert kept[200] == kept[201] == (False, False)
    assert sum(k for _, k in kept.values()) >= 195

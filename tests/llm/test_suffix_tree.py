"""Language-model scores against a tree built from dictionaries, word by word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from bunkhouse.llm import suffix_tree
from bunkhouse.llm.suffix_tree import DISCOUNT, LEAST_COUNT, LEAST_GAIN, score_texts


def _tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


class _Plain:
    """The model as its description says."""

    def __init__(self, texts, depth):
        tokens = [tuple(_tokens(t)) for t in texts]
        self.depth = depth
        self.seen = Counter(t[i : i + k] for t in tokens for k in range(1, depth + 2) for i in range(len(t) - k + 1))
        words = {s: n for s, n in self.seen.items() if len(s) == 1}
        self.all = sum(words.values()) + len(words) + 1
        self.states, pairs = {}, set()
        for length in range(2, depth + 2):
            longer = set()
            often = [s for s, n in self.seen.items() if len(s) == length and n >= LEAST_COUNT]
            for seq in [s for s in often if all(pair in pairs for pair in zip(s[:-2], s[1:-1]))]:
                share = self.seen[seq] / self.seen[seq[:-1]]
                if self.seen[seq] * math.log(share / self.chance(seq[1:])) >= LEAST_GAIN:
                    longer.add(seq)
            for seq in longer:
                own = (self.seen[seq] - DISCOUNT) / self.seen[seq[:-1]]
                self.states.setdefault(seq[:-1], {})[seq[-1]] = own
            pairs = pairs or longer

    def chance(self, seq):
        """Chance of the last word after the others."""
        if len(seq) == 1:
            return (self.seen[seq] + 1) / self.all
        shorter, state = self.chance(seq[1:]), self.states.get(seq[:-1], {})
        return state.get(seq[-1], 0) + (1 - sum(state.values())) * shorter

    def score(self, text):
        tokens = tuple(_tokens(text))
        return sum(math.log10(self.chance(tokens[max(0, i - self.depth) : i + 1])) for i in range(len(tokens)))


def _texts(count):
    """Made-up texts of random words in which some phrases return."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    phrases = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(12)]
    # What follows "the long" depends on the word before it.
    phrases += ["on the long road"] * 3 + ["in the long run"] * 3
    return [" ".join(rng.choices([*words, *phrases], k=rng.randint(0, 80))) for _ in range(count)]


@pytest.mark.parametrize(("held_bits", "depth"), [(20, 2), (3, 1), (3, 3)])
def test_scores_match_a_plain_tree(spark, monkeypatch, held_bits, depth):
    monkeypatch.setattr(suffix_tree, "HELD_BITS", held_bits)
    texts = _texts(100)
    texts += [None, "", " \t", "Zebra quickly", texts[0].upper(), texts[0]]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    plain = _Plain(texts[:80], depth)
    assert max(map(len, plain.states)) == depth
    got = {r["id"]: r["score"] for r in score_texts(docs, docs.where("doc_id < 80"), depth=depth).collect()}
    assert got == {i: pytest.approx(plain.score(t)) for i, t in enumerate(texts)}


def test_chances_after_any_context_add_up_to_one():
    plain = _Plain(_texts(100), 2)
    words = [s[0] for s in plain.seen if len(s) == 1]
    for context in [(), *plain.states]:
        # One more chance stands for all words that the corpus lacks.
        assert sum(plain.chance((*context, w)) for w in [*words, "unknown word"]) == pytest.approx(1)


def test_more_text_gives_more_states_and_better_scores(spark, scratch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(450))], "doc_id long, text string")
    states, scores = [], []
    for most in (50, 200, 400):
        training = docs.where(f"doc_id < {most}")
        tree, _, _ = suffix_tree.grow(training.select("text"), f"{scratch}/{most}")
        states.append(tree.where("length > 1").count())
        scores.append(score_texts(docs.where("doc_id >= 400"), training).groupBy().sum("score").first()[0])
    assert states == sorted(set(states)) and scores == sorted(set(scores))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), docs).count() == 0
    (row,) = score_texts(docs, docs.limit(0)).collect()
    assert (row["score"], row["base_score"], row["n_known"]) == (0, 0, 0)

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from chartlake.llm import ngram_model
from chartlake.llm.monotone import MonotoneSequence


@pytest.mark.parametrize(("top", "n"), [(100, 1), (64, 64), (10, 3), (1 << 36, 5000), (2**64 - 1, 1000), (2**64 - 1, 1)])
def test_sequences_find_what_they_hold(top, n):
    rng = np.random.default_rng(n)
    held = np.unique(rng.integers(0, top, n, np.uint64, True))
    asked = np.concatenate([held, held + np.uint64(1), rng.integers(0, top, 500, np.uint64, True)])
    place = {int(v): i for i, v in enumerate(held)}
    assert MonotoneSequence.of(held).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_empty_sequence_finds_nothing():
    assert MonotoneSequence.of(np.zeros(0, np.uint64)).find(np.array([0, 7], np.uint64)).tolist() == [-1, -1]


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*"".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" "), None]


def words(text):
    return [w for w in tokens(text) if w != ""]


class PlainModel:
    """The same probabilities from plain counts."""

    def __init__(self, texts, strength):
        self.one, self.two, self.three, self.strength = Counter(), Counter(), Counter(), strength
        for t in map(words, texts):
            self.one.update(t)
            self.two.update(zip(t, t[1:]))
            self.three.update(zip(t, t[1:], t[2:]))
        self.n, self.v = sum(self.one.values()), len(self.one)

    def chance(self, before, w):
        p = (self.one[w] + 1) / (self.n + self.v + 1)
        if before:
            p = (self.two[before[-1], w] + self.strength * p) / (self.one[before[-1]] + self.strength)
        if len(before) > 1:
            p = (self.three[*before[-2:], w] + self.strength * p) / (self.two[*before[-2:]] + self.strength)
        return p

    def score(self, text):
        t = words(text)
        alone = sum(log10((self.one[w] + 1) / (self.n + self.v + 1)) for w in t)
        return len(t), sum(self.one[w] > 0 for w in t), alone, sum(log10(self.chance(t[:i], w)) for i, w in enumerate(t))


ODD = [None, "", " \n ", "É é É", "A a a\tA", "new words only", "a b c " * 500, "x" * 3000, "漢 字 漢"]


@pytest.mark.parametrize("part_bytes", [32 << 20, 900])
def test_scores_equal_plain_counts(spark, part_bytes):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("a B c dé E f".split(), k=rng.randint(0, 60))) for _ in range(300)] + ODD + ODD[:3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    seen = docs.where("doc_id % 4 > 0")
    model = ngram_model.fit(seen, part_bytes=part_bytes, n_words=500)
    plain = PlainModel([t for i, t in enumerate(texts) if i % 4], model.strength)
    assert (model.n_tokens, model.n_distinct) == (plain.n, plain.v)
    assert part_bytes > 900 or model.parts > 10
    got = {r.key: tuple(r)[1:] for r in ngram_model.score_texts(model, docs, n_words=500).collect()}
    for i, t in enumerate(texts):
        n, known, alone, score = plain.score(t)
        assert got[i][:2] == (n, known) and got[i][2] == pytest.approx(alone) and got[i][3] == pytest.approx(score, abs=2e-3 * n)


def test_probabilities_of_all_words_add_up_to_one():
    plain = PlainModel(["a b c a b", "b a c", "a"], 3.0)
    outcomes = [*plain.one, "unknown"]
    for before in (["a"], ["a", "b"], ["x", "a"], ["b", "x"]):
        assert sum(plain.chance(before, w) for w in outcomes) == pytest.approx(1)


def test_without_texts_every_word_is_unknown(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = ngram_model.fit(docs.limit(0))
    assert sorted(map(tuple, ngram_model.score_texts(model, docs).collect())) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert ngram_model.score_texts(model, docs.limit(0)).count() == 0


def test_long_texts_are_split_between_words():
    known = ngram_model._Hashes()
    text = "Ab c\n" + "d" * 50 + " e" * 30
    whole = np.concatenate(ngram_model._word_hashes(text.encode(), known))
    for size in (3, 10, 64):
        assert np.array_equal(np.concatenate(ngram_model._word_hashes(text.encode(), known, size)), whole)

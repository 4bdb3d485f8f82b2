"""Text likelihoods against sums over all state paths, on small texts made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from apportion.llm import hidden_markov as hmm

DOCS = "doc_id bigint, text string, learned int, groups string"


def random_model(states=3, groups=5, seed=2):
    draw = np.random.default_rng(seed)
    shares = [draw.random(shape) for shape in ((2, states), (states, states), (states, groups))]
    starts, moves, emit = (x / x.sum(1, keepdims=True) for x in shares)
    return hmm.Model(starts, moves, emit.T)


def paths(model, text):
    """Every path of states with its joint probability with the text."""
    for path in itertools.product(range(len(model.moves)), repeat=len(text)):
        p = model.starts[0, path[0]] * model.emit[text[0], path[0]]
        for (a, b), g in zip(itertools.pairwise(path), text[1:]):
            p *= model.moves[a, b] * model.emit[g, b]
        yield path, p


def flat(texts):
    return np.concatenate(texts), np.cumsum([0, *map(len, texts)])


def test_likelihoods_sum_over_all_state_paths():
    model, texts = random_model(), [np.array(t) for t in ([0], [1, 2, 2, 4, 0], [3, 3], [4, 1, 0, 2, 3, 3, 0])]
    expected = [math.log10(sum(p for _, p in paths(model, t))) for t in texts]
    assert hmm.log_likelihoods(*flat(texts), model) == pytest.approx(expected)


def test_expected_counts_equal_those_of_all_state_paths():
    model, texts = random_model(), [np.array(t) for t in ([0], [1, 2, 2, 4, 0], [4, 1, 0, 2, 3, 3])]
    starts, moves, emit = np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        total = sum(p for _, p in paths(model, text))
        for path, p in paths(model, text):
            starts[0, path[0]] += p / total
            np.add.at(moves, (path[:-1], path[1:]), p / total)
            np.add.at(emit, (text, path), p / total)
    expected = hmm.Expected(model)
    expected.add(*flat(texts))
    for found, plain in zip(expected.sums, (starts, moves, emit)):
        assert found == pytest.approx(plain, rel=1e-4, abs=1e-5)


def test_long_texts_are_learned_in_full():
    expected = hmm.Expected(random_model())
    expected.add(*flat([np.arange(3 * hmm.STRETCH + 7) % 5, np.array([1])]))
    assert expected.sums[2].sum() == pytest.approx(3 * hmm.STRETCH + 8, rel=1e-4)
    assert expected.sums[0].sum(1) == pytest.approx([2, 3], rel=1e-4)


def made_up_texts(count=300):
    """Texts of two kinds that share no words but one."""
    draw = random.Random(4)
    kinds = [["red", "Green", "blue", "the"], ["uno", "dos", "tres", "the"]]
    return [" ".join(draw.choices(kinds[i % 2], k=draw.randint(0, 30))) for i in range(count)]


def test_counts_are_exact_and_unlearned_texts_score_above_the_base(spark, monkeypatch):
    monkeypatch.setattr(hmm, "BLOCK_WORDS", 500)  # several blocks share their words
    texts = made_up_texts() + [None, "", " \t\n", "never seen words", "THE\x0bred\u00a0x É"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = hmm.scored(docs, F.col("doc_id") % 3 > 0, states=2, rounds=8).collect()
    tokens = {i: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""] for i, t in enumerate(texts)}
    tokens[len(texts) - 1] = ["the", "red\u00a0x", "É", ""]
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    size = counts.total() + len(counts) + 1
    assert len(rows) == len(texts)
    for r in rows:
        found = tokens[r.doc_id]
        assert (r.learned, r.n_tokens, r.n_known) == (r.doc_id % 3 > 0, len(found), sum(w in counts for w in found))
        assert r.train_tokens == counts.total()
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in found))
    others = [r for r in rows if not r.learned and r.n_tokens > 5]
    assert sum(r.score > r.base_score for r in others) > 0.95 * len(others)


def test_probabilities_of_all_words_sum_to_one(spark):
    vocabulary = hmm.Vocabulary(90, 9, np.array([60.0, 39.0, 1.0]))
    model = hmm.retrained(vocabulary, np.ones((2, 2)), np.ones((2, 2)), np.array([[5.0, 0], [1, 0], [0, 0]]))  # nothing passed the second state
    for part in (model.starts.sum(1), model.moves.sum(1), model.emit.sum(0), hmm.untrained(vocabulary, 4).emit.sum(0)):
        assert part == pytest.approx(1)
    assert model.emit[vocabulary.unknown] == pytest.approx(0.01, rel=0.02)


def test_nothing_to_learn_from_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", None, None), (5, "a b", None, None), (5, "a b", None, None)], DOCS)
    rows = hmm.scored(docs, F.col("learned") == 1).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(3, 0, 0, 0, 0)] * 3
    assert hmm.scored(docs.limit(0), F.lit(True)).count() == 0
    alike = hmm.scored(docs, F.lit(True)).collect()
    assert len({r.score for r in alike}) == 1

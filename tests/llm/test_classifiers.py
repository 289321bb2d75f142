"""Toxicity and quality: held-out accuracy, odd rows, and the chain against enumeration."""

import pickle
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peerscope.llm.common import best_cut
from peerscope.llm.line_quality import corpus_quality, line_features, marginals, score_quality

SCHEMA = "doc_id long, text string, lang string, toxicity string, quality_score string"


def accuracy(rows, labels, column):
    held = rows.join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in held)
    shares = [np.mean([r.predicted == k for r in held if r[column] == k]) for k in (0, 1)]
    return np.mean(shares)


@pytest.mark.parametrize("score, label, column", [
                                                  (score_quality, "quality", "quality_score")])
def test_odd_rows(spark, score, label, column):
    # The texts are made up; "zorg" stands for an abusive word and marks a bad text.
    rows = [(i, f"zorg$$$ {i} zorg$$$" if i % 2 else f"a quiet line number {i}", "en", "", "")
            for i in range(80)]
    rows += [(100, None, None, None, None), (101, "", "en", "", ""), (102, "zorg$$$ " * 50_000, None, "", ""),
             (3, rows[3][1], "en", "", ""), (None, "a quiet line", None, None, None), (103, "\n" * 500, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    bad = int(label == "toxic")
    labels = spark.createDataFrame([(i, bad if i % 2 else 1 - bad) for i in range(60)] + [(61, None), (100, 1)],
                                   f"doc_id long, {label} int")
    out = score(docs, labels, F.lit(True)).collect()
    assert len(out) == len(rows) and all(0 <= r[column] <= 1 for r in out)
    found = {r.doc_id: r[column] for r in out}
    cut = 0.5 if label == "toxic" else 0.3
    assert all((found[i] >= cut) == bool(bad if i % 2 else 1 - bad) for i in range(60, 80))
    assert (found[102] >= cut) == bool(bad) and found[100] == found[101]
    same = score(docs, labels.where("doc_id % 2 = 1"), F.lit(True)).select(column).distinct().collect()
    assert len(same) == 1
    assert score(docs.limit(0), labels.limit(0), F.lit(True)).count() == 0


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(6)
    first, good, change = np.array([0, 4, 5]), rng.normal(size=8), rng.normal(size=(2, 2))
    got, pairs = marginals(good, change, first)
    total = np.zeros((2, 2))
    for a, b in zip(first, [4, 5, 8]):
        weight, ones = 0.0, np.zeros(b - a)
        moves = np.zeros((2, 2))
        for states in product((0, 1), repeat=b - a):
            w = np.exp(good[a:b] @ states + sum(change[i, j] for i, j in zip(states, states[1:])))
            weight += w
            ones += w * np.array(states)
            for i, j in zip(states, states[1:]):
                moves[i, j] += w
        assert np.allclose(got[a:b], ones / weight)
        total += moves / weight
    assert np.allclose(pairs, total)


def test_long_and_short_chains_go_line_by_line():
    rng = np.random.default_rng(8)
    sizes = np.array([1, 700, 2, 9, 1, 2500])
    first, good, change = np.cumsum(sizes) - sizes, rng.normal(0, 9, sizes.sum()), rng.normal(0, 2, (2, 2))
    got, pairs = marginals(good, change, first)
    want, total = [], np.zeros((2, 2))
    for a, n in zip(first, sizes):
        own = np.exp(np.stack([np.zeros(n), good[a:a + n]], 1))
        ahead, behind = own.copy(), np.ones((n, 2))
        for t in range(1, n):
            ahead[t] = ahead[t - 1] / ahead[t - 1].sum() @ np.exp(change) * own[t]
        for t in range(n - 1, 0, -1):
            behind[t - 1] = np.exp(change) @ (own[t] * behind[t])
            behind[t - 1] /= behind[t - 1].sum()
            move = ahead[t - 1][:, None] * np.exp(change) * (own[t] * behind[t])
            total += move / move.sum()
        both = ahead * behind
        want += list(both[:, 1] / both.sum(1))
    assert np.allclose(got, want) and np.allclose(pairs, total)
    assert marginals(good[:0], change, first[:0])[0].shape == (0,)


def test_line_features_count_signs_and_repeats():
    own, size, first = line_features([b"ab ab ab", b"", b"AB$$ c\n\n12"])
    assert size.tolist() == [8, 0, 6, 0, 2] and first.tolist() == [0, 1, 2]
    assert own[0, 5] == pytest.approx(2 / 3) and own[2, 6] == 0.5 and own[4, 2] == 1 and own[1, 9] == 1


def test_cut_separates():
    assert best_cut(np.array([1.0, 2, 3, 4]), np.array([0, 0, 1, 1])) == 2.5
    assert best_cut(np.array([1.0, 1, 1]), np.array([0, 1, 1])) <= 1

"""Document quality from its lines, with a linear-chain conditional random field.

Every line is good or bad. What speaks for either are counts on the line and on its neighbours
(letter case, signs, digits, repeated words, length), and lines next to each other tend to agree.
The forward-backward pass gives each line's chance of being good; a document's quality is their
mean weighted by line length.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import best_cut, fit_in_task, fold, read_table, rows_by_label, utf8

#: Most training texts of each label, and the score from which a document counts as good.
PER_LABEL, GOOD_FROM = 2_000, 0.3

#: Times the lines of the training texts are labelled anew, and steps of each fit.
ROUNDS, STEPS = 3, 80

#: Bytes handled at a time.
BYTES_AT_ONCE = 1 << 20

UPPER = np.array([65 <= b <= 90 for b in range(256)])
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
DIGIT = np.array([48 <= b <= 57 for b in range(256)])
BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
SIGN = ~(LETTER | DIGIT | BLANK)

#: Odd multipliers that tell the places of a word's bytes apart.
PLACES = np.random.default_rng(0).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, sizes in bytes, first line of each text) of all lines; an empty text has one."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    lines = np.array([t.count(b"\n") + 1 for t in texts])

    def count(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data].astype(np.int64), starts)

    blank = BLANK[data]
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    words = np.zeros(len(starts))
    repeated, marked = np.zeros(len(starts)), np.zeros(len(starts))
    if len(begins):
        line = np.searchsorted(starts, begins, "right") - 1
        inside = np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(
            np.concatenate([[0], begins, [len(data)]])))
        value = np.where(blank, 0, data + np.uint64(1)) * PLACES[inside % 64]
        name = np.add.reduceat(value, begins)
        same = np.concatenate([[False], (name[1:] == name[:-1]) & (line[1:] == line[:-1])])
        last = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]]))
        signs = SIGN[data[last]] & SIGN[data[np.maximum(last - 1, 0)]] & (last > begins)
        words = np.bincount(line, minlength=len(starts))
        repeated = np.bincount(line, same, len(starts))
        marked = np.bincount(line, signs, len(starts))
    full, each = np.maximum(size, 1), np.maximum(words, 1)
    own = np.stack([count(LETTER) / full, count(UPPER) / np.maximum(count(LETTER), 1), count(DIGIT) / full,
                    count(SIGN) / full, np.sqrt(count(SIGN) / full), repeated / each, marked / each,
                    np.minimum(np.log1p(size) / 8, 2), np.minimum(size / each / 20, 2), size == 0], 1)
    first = np.cumsum(lines) - lines
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[first + lines - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size, first


def _groups(number: np.ndarray) -> list[np.ndarray]:
    """Places of 0, of 1 and so on in ``number``."""
    return np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])


def running_weights(matrices: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For every line, ones times the 2 x 2 matrices of its chain up to it, scaled to add up to 1.

    ``matrices`` (2 x 2 x lines) is overwritten; ``place`` counts a chain's lines from 0. Chains are
    cut into blocks. All blocks are multiplied up at once, line by line; then what comes before each
    block is carried through the chains, block by block. So a chain of n lines takes about
    2 sqrt(n) steps.
    """
    block = int(np.sqrt(place.max(initial=0))) + 1
    inside = place % block
    for at in _groups(inside)[1:]:
        before = matrices[:, :, at - 1]
        product = before[:, :1] * matrices[0][:, at] + before[:, 1:] * matrices[1][:, at]
        matrices[:, :, at] = product / product.sum((0, 1))
    heads = np.flatnonzero(inside == 0)
    start = np.ones((2, len(place)))
    for group in _groups(place[heads] // block)[1:]:
        at = heads[group]
        carried = (start[:, None, at - block] * matrices[:, :, at - 1]).sum(0)
        start[:, at] = carried / carried.sum(0)
    weights = (start[:, None, np.arange(len(place)) - inside] * matrices).sum(0)
    return weights / weights.sum(0)


def marginals(good: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and expected transitions (2 x 2) over all chains.

    ``good`` is each line's log odds, ``change`` the log weights of transitions and ``first`` where
    chains begin.
    """
    count = np.diff(np.append(first, len(good)))
    place = np.arange(len(good)) - np.repeat(first, count)
    inner = np.flatnonzero(place)
    own = np.stack([np.ones(len(good)), np.exp(np.clip(good, -30, 30))])
    own /= own.sum(0)
    step = np.exp(change)[:, :, None]
    moves = np.stack([own, own])
    moves[:, :, inner] *= step
    back = np.ones_like(moves)  # a line's weights from behind it: the same, from the end
    back[:, :, inner - 1] = moves[:, :, inner].swapaxes(0, 1)
    behind = running_weights(back[:, :, ::-1].copy(), (np.repeat(count, count) - 1 - place)[::-1])[:, ::-1]
    ahead = running_weights(moves, place)
    both = ahead * behind
    pairs = ahead[:, None, inner - 1] * step * (own[:, inner] * behind[:, inner])
    return both[1] / both.sum(0), (pairs / pairs.sum((0, 1))).sum(2)


def fit_chain(features: np.ndarray, label: np.ndarray, first: np.ndarray, weight: np.ndarray,
              steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition weights that make the line labels likely."""
    inner = np.ones(len(label), dtype=bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[at - 1].astype(int), label[at].astype(int)), 1)
    w, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    w_square, change_square = np.full(w.shape, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        chance, pairs = marginals(features @ w, change, first)
        grad = features.T @ (weight * (label - chance)) - 1e-3 * w
        w_square += grad ** 2
        w += grad / np.sqrt(w_square)
        grad = (seen - pairs) / max(len(at), 1) - 1e-2 * change
        change_square += grad ** 2
        change += 0.1 * grad / np.sqrt(change_square)
    return w, change


def weighted_quality(chance: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    size = np.maximum(size, 1)
    return np.add.reduceat(chance * size, first) / np.add.reduceat(size, first)


def fit_quality(rows: pd.DataFrame) -> bytes:
    """Model from ``text`` and ``quality``. Lines first take their document's label; later rounds
    let a line differ if the model is sure that it does."""
    label = rows["quality"].to_numpy().astype(int) if len(rows) else np.zeros(0, int)
    if len(set(label)) < 2:
        return pickle.dumps({"share": float(label.mean()) if len(label) else 0.0})
    features, size, first = line_features([utf8(t) for t in rows["text"]])
    lines = np.diff(np.append(first, len(size)))
    of_text = np.repeat(label, lines)
    weight = np.where(of_text == 1, 0.5 / max((of_text == 1).sum(), 1), 0.5 / max((of_text == 0).sum(), 1))
    line_label = of_text.astype(float)
    for _ in range(ROUNDS):
        w, change = fit_chain(features, line_label, first, weight)
        chance, _ = marginals(features @ w, change, first)
        line_label = np.where(chance > 0.9, 1.0, np.where(chance < 0.1, 0.0, of_text))
    quality = weighted_quality(chance, size, first)
    return pickle.dumps({"w": w, "change": change, "cut": best_cut(quality, label)})


def predict_quality(model: dict, texts: list[str | None]) -> np.ndarray:
    """Score from 0 to 1 of each text; good from :data:`GOOD_FROM` on."""
    if "w" not in model:
        return np.full(len(texts), model["share"])
    out, part, held, at = np.zeros(len(texts)), [], 0, 0
    for i, text in enumerate(texts):
        part.append(utf8(text))
        held += len(part[-1]) + 1
        if held >= BYTES_AT_ONCE or i == len(texts) - 1:
            features, size, first = line_features(part)
            chance, _ = marginals(features @ model["w"], model["change"], first)
            out[at:i + 1] = weighted_quality(chance, size, first)
            part, held, at = [], 0, i + 1
    return 1 / (1 + np.exp(-10 * (out - model["cut"])) * (1 - GOOD_FROM) / GOOD_FROM)


def score_quality(docs: DataFrame, labels: DataFrame, training: Column,
                  per_label: int = PER_LABEL, column: str = "quality_score") -> DataFrame:
    """The columns of ``docs`` and ``column``, from 0 to 1; good from 0.3 on.

    The field is fitted on at most ``per_label`` texts of each label in ``labels`` (``doc_id,
    quality``) that ``training`` selects, chosen by a hash of the id. Scores read texts only. A
    missing text is one empty line, like an empty one; with one label or none to learn from, every
    score is the share of good texts. Repeated rows stay repeated, and an earlier column of that
    name is replaced.
    """
    chosen = rows_by_label(labels.where(training), "doc_id", "quality", per_label).dropDuplicates(["doc_id"])
    model = docs.sparkSession.sparkContext.broadcast(fit_in_task(
        docs.where(F.col("text").isNotNull()).select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id"), fit_quality))

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = pickle.loads(model.value)
        for texts in batches:
            yield pd.Series(predict_quality(fitted, texts.tolist()))

    return docs.withColumn(column, quality(F.col("text").cast("string")))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = fold("doc_id", 5) == 0
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                           ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))

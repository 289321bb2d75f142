"""Language identification in two steps: the family first, then the language within it.

A linear support vector machine per family decides against all others; within the family
chosen, one machine for every pair of languages votes. All read hashed letter n-grams of the
whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import fit_in_task, fold, read_table, rows_by_label
from peerscope.llm.text_features import letter_grams

#: Language families by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}

#: Hashed features, and the most training texts of each language.
WIDTH, PER_LANGUAGE = 4096, 400

UNKNOWN = "und"


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 150, weight: float = 1e-4) -> np.ndarray:
    """Weights (the last is the intercept) of a linear support vector machine with squared hinge
    loss; ``y`` is true for the positive class. Both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    sign = np.where(y, 1, -1).astype(x.dtype)
    share = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)).astype(x.dtype)
    w = previous = np.zeros(x.shape[1], dtype=x.dtype)
    rate = 1 / (4 + weight)  # rows have length at most sqrt(2)
    for step in range(steps):
        ahead = w + x.dtype.type(step / (step + 3)) * (w - previous)
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        previous, w = w, ahead - rate * (weight * ahead - 2 * (share * sign * slack) @ x)
    return w


def fit_languages(rows: pd.DataFrame) -> bytes:
    """Model from ``text`` and ``lang``; of each language the first :data:`PER_LANGUAGE` rows."""
    rows = rows.groupby("lang", sort=False).head(PER_LANGUAGE)
    langs = sorted(rows["lang"].unique()) if len(rows) else []
    x = letter_grams(rows["text"].tolist(), WIDTH)
    lang = rows["lang"].to_numpy()
    family = np.array([FAMILY.get(code, code) for code in lang], dtype=object)
    names = sorted(set(family))
    model = {"families": names, "members": {}, "pairs": {}}
    if len(names) > 1:
        model["first"] = np.stack([fit_svm(x, family == n) for n in names])
    for name in names:
        members = [code for code in langs if FAMILY.get(code, code) == name]
        model["members"][name] = members
        for a, b in combinations(members, 2):
            two = (lang == a) | (lang == b)
            model["pairs"][a, b] = fit_svm(x[two], lang[two] == a)
    return pickle.dumps(model)


def predict_languages(model: dict, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1) of each text; :data:`UNKNOWN` without letters or model."""
    x = letter_grams(texts, WIDTH)
    lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    best, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    if not model["families"]:
        return best.tolist(), score
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    sure = np.ones(len(texts))
    chosen = np.zeros(len(texts), dtype=int)
    if "first" in model:
        margin = x @ model["first"].T
        chosen = margin.argmax(1)
        sure = 1 / (1 + np.exp(-3 * margin.max(1)))
    for i, name in enumerate(model["families"]):
        rows = np.flatnonzero((chosen == i) & lettered)
        members = model["members"][name]
        votes = np.zeros((len(rows), len(members)))
        for (a, b), w in model["pairs"].items():
            if a in members:
                for_a = 1 / (1 + np.exp(-3 * (x[rows] @ w)))
                # Votes count whole; how sure they are only settles ties.
                votes[:, members.index(a)] += (for_a > 0.5) + 1e-3 * for_a
                votes[:, members.index(b)] += (for_a <= 0.5) + 1e-3 * (1 - for_a)
        if len(rows):
            best[rows] = np.array(members, dtype=object)[votes.argmax(1)]
            score[rows] = sure[rows] * votes.max(1) / max(1.001 * (len(members) - 1), 1e-9) if len(
                members) > 1 else sure[rows]
    return best.tolist(), np.clip(score, 0, 1)


def language_model(docs: DataFrame, training: Column, per_language: int = PER_LANGUAGE) -> bytes:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of the id, among
    the rows that ``training`` selects."""
    chosen = rows_by_label(docs.where(training & F.col("text").isNotNull()), "doc_id", "lang",
                           per_language)
    texts = docs.where(training & F.col("text").isNotNull() & F.col("lang").isNotNull())
    return fit_in_task(texts.select("doc_id", "text", "lang").join(
        F.broadcast(chosen.select("doc_id").distinct()), "doc_id"), fit_languages)


def identify_languages(docs: DataFrame, training: Column, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    Only texts are read to predict. A text that is missing or has no letter is
    :data:`UNKNOWN` with score 0, as is every text if nothing could be learned; repeated rows
    stay repeated, other columns are ignored and an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(language_model(docs, training, per_language))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = pickle.loads(model.value)
        for rows in batches:
            for at in range(0, len(rows), 1000):
                part = rows.iloc[at:at + 1000]
                best, score = predict_languages(fitted, part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(dtype=object),
                                    "lang_pred": best, "score": score})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, lang_pred string, score double")


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(read_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

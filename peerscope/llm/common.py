"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word: a run of anything but space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Byte table that lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds`` (NULL key: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def rows_by_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` keys of every label value, the smallest by a hash of the key.

    The choice depends only on the keys, so reruns fit on the same rows. A label's rows are
    first ranked in many parts, so that a frequent label is not sorted in one task.
    """
    order = (F.xxhash64(F.col(key)), F.col(key))
    part = Window.partitionBy(label, F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(32)))
    chosen = rows.select(key, label).where(F.col(label).isNotNull())
    for window in (part, Window.partitionBy(label)):
        rank = F.row_number().over(window.orderBy(*order))
        chosen = chosen.withColumn("_n", rank).where(F.col("_n") <= per_label).drop("_n")
    return chosen


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """Run ``fit`` over a bounded sample in one executor task; return the fitted model.

    Rows are told apart by ``doc_id`` and sorted by it, so a rerun fits the same model. An
    empty sample still calls ``fit``, with no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            rows = pd.concat(parts).sort_values("doc_id", kind="stable").reset_index(drop=True)
            yield pd.DataFrame({"model": [fit(rows)]})

    fitted = (sample.dropDuplicates(["doc_id"]).repartition(1)
              .mapInPandas(run, "model binary").first())
    return bytes(fitted["model"]) if fitted else fit(pd.DataFrame(columns=sample.columns))


def best_cut(score: np.ndarray, label: np.ndarray, false_weight: float = 1.0) -> float:
    """The score from which a row counts as positive: between the two neighbouring scores where
    the share of positives missed plus ``false_weight`` times the share of others taken is least."""
    order = np.argsort(score, kind="stable")
    ranked, label = score[order], label[order].astype(bool)
    missed = np.concatenate([[0], np.cumsum(label)]) / max(label.sum(), 1)
    taken = 1 - np.concatenate([[0], np.cumsum(~label)]) / max((~label).sum(), 1)
    edges = np.concatenate([[ranked[0] - 1], ranked, [ranked[-1] + 1]])
    cost = missed + false_weight * taken
    cost[1:-1][ranked[1:] == ranked[:-1]] = np.inf  # equal scores stay together
    good = np.flatnonzero(cost <= cost.min() + 1e-12)
    at = good[np.argmax(edges[good + 1] - edges[good])]
    return float((edges[at] + edges[at + 1]) / 2)

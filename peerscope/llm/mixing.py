"""Mixing sources to target weights with distributed prefix sums.

Every document gets a hash-random key. Within its source the documents are sorted by that
key across many ranges, and prefix sums of their sizes show where the source's budget runs
out. A source whose budget exceeds its size is repeated whole before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.llm.common import WORD, read_table
from peerscope.session import cut_lineage

#: Documents of a source that one range of keys holds on average.
RANGE_ROWS = 1_000

#: Parts in which a source's documents look up its target.
SALTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float = 1.0,
                   most_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from one row per source (``source, source_size``).

    Sources in code-point order (missing last) take the weights in turn. They share
    ``share`` of all sizes by weight; no target exceeds ``most_repeats`` times its source,
    and what is over goes to the others by weight. That level is found in one pass: with
    sources ordered by limit over weight, those below the level stand at their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("w", weight)
            .withColumn("most", F.col("source_size") * float(most_repeats)))
    by_level = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * share
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("w").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / weight_left)
    # The first source that the level does not fill sets the level of all after it.
    fits = F.when(F.col("w") * F.col("level") <= F.col("most"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("set", level).select(
        "source", "source_size",
        F.coalesce(F.col("w") * F.col("set"), F.col("most")).alias("target"))


def mix_documents(docs: DataFrame, size: Column, weights: tuple[float, ...],
                  most_repeats: int = 3, seed: int = 7, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document.

    ``taken`` counts the document's words in the mix, repeats included: each source's
    words taken add up to its target, rounded. The document at the cut is taken in part.

    The keys are hashes of id and text, so reruns agree. Documents of one source spread over
    as many key ranges as its rows need; only sums cross ranges. A missing text has size
    zero; a missing source is a source of its own; repeated rows count each time; other
    columns are ignored; an empty table gives no rows.
    """
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("n"))
    targets = source_targets(totals.select("source", "source_size"), weights,
                             most_repeats=most_repeats)
    plan = cut_lineage(
        targets.alias("t").join(totals.select("source", "n").alias("c"),
                                F.col("t.source").eqNullSafe(F.col("c.source")))
        .select(F.xxhash64("t.source").alias("group"), "source_size", "target",
                F.ceil(F.col("n") / range_rows).alias("ranges"),
                F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    span = F.pmod(F.shiftright("key", 1), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = (sized.withColumn("group", F.xxhash64("source"))
            .withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(plan, ["group", "salt"])
            .withColumn("range", F.floor(span * F.col("ranges")))
            .withColumn("at", span))
    before = (Window.partitionBy("group").orderBy("range")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy("group", "range").agg(F.sum("size").alias("held"))
              .select("group", "range", F.coalesce(F.sum("held").over(before), F.lit(0))
                      .alias("start")))
    inside = (Window.partitionBy("group", "range").orderBy("at", "key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["group", "range"]))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - whole * F.col("source_size") - F.col("start") - F.col("within")
    return rows.select("doc_id", "size", "source_size", "target",
                       (whole * F.col("size")
                        + F.greatest(F.lit(0), F.least(left, F.col("size")))).cast("long")
                       .alias("taken"))


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix measured by :func:`word_count`: each row of ``docs`` once for every
    whole time that ``mixed`` takes it, and cut after the words left over.

    Rows that share an id take what the mix took of them together, shared out evenly. Rows
    without an id stay once.
    """
    taken = mixed.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.floor(F.sum("taken") / F.count("*")).alias("_taken"), F.max("size").alias("_size"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id"), F.col("text"))
    rows = rows.join(taken, "doc_id", "left").where(F.col("_taken").isNull() | (F.col("_taken") > 0))
    whole = F.floor(F.try_divide("_taken", "_size")).cast("int")
    left = (F.col("_taken") % F.greatest("_size", F.lit(1))).cast("int")
    times = F.when(F.col("_taken").isNull(), F.array(F.lit(0))).otherwise(F.concat(
        F.array_repeat(F.lit(0), whole), F.when(left > 0, F.array(left)).otherwise(F.array().cast("array<int>"))))
    rows = rows.withColumn("_words", F.explode(times))
    # Cut before the blanks that follow a word, so that the words kept stand as they stood.
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_words")), "")
    rows = rows.withColumn("text", F.when(F.col("_words") > 0, cut).otherwise(F.col("text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.col(text), F.lit(WORD))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by words, sources weighing 1, 2 and 3 in turn."""
    return mix_documents(read_table(spark, root, "documents"), word_count(), (1.0, 2.0, 3.0))

"""Document fingerprints by weighted SimHash, and a radius search over them.

Every word of a text votes on 64 bits with its hash, weighing as much as it has letters;
a bit is set if more than half of the weight is for it. To find fingerprints within a
radius, the bits are cut into two blocks more than the radius. However the differing bits
fall, two blocks stay whole, so one table for each pair of blocks, keyed by that pair,
brings every match together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.llm.common import read_table
from peerscope.session import cut_lineage

#: Two counters in one long: bit i and bit i + 32 of a hash, each with 32 bits to grow.
LANES = 0x1_0000_0001
LOW = 0xFFFF_FFFF

#: Stands for a missing key, which sorts before all others.
FIRST_KEY = -(1 << 63)


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``print`` (signed 64-bit integer), one row for each value of ``keys``.

    Votes are added up inside each input task, so what crosses the network is one row of
    sums for each text. An empty or missing text has fingerprint zero.
    """
    word = F.explode(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"))
    terms = texts.select(*keys, word.alias("word")).select(
        *keys, F.xxhash64("word").alias("h"), F.length("word").cast("long").alias("w"))
    votes = terms.groupBy(*keys).agg(
        F.sum("w").alias("all"),
        *[F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES)) * F.col("w")).alias(f"v{i}")
          for i in range(32)])

    def bit(votes_for: Column, place: int) -> Column:
        value = (1 << place) - (1 << 64 if place == 63 else 0)
        return F.when(2 * votes_for > F.col("all"), F.lit(value)).otherwise(F.lit(0))

    out = F.lit(0).cast("long")
    for i in range(32):
        out = out.bitwiseOR(bit(F.col(f"v{i}").bitwiseAND(F.lit(LOW)), i))
        out = out.bitwiseOR(bit(F.shiftrightunsigned(f"v{i}", 32), i + 32))
    return votes.select(*keys, out.alias("print"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_keys(prints: DataFrame, radius: int) -> DataFrame:
    """The rows of ``prints`` once for each block table, with ``table`` and ``lead``: the
    bits of the table's two blocks."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum(((1 << cuts[b + 1]) - (1 << cuts[b])) for b in pair)
             for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*[F.struct(F.lit(i).alias("table"),
                                F.col("print").bitwiseAND(F.lit(m)).alias("lead"))
                       for i, m in enumerate(signed)])
    return prints.select("*", F.explode(tables).alias("_t")).select(
        *prints.columns, "_t.table", "_t.lead")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """``query, print``: for every distinct fingerprint of ``queries``, all distinct
    fingerprints of ``prints`` that differ in at most ``radius`` bits, itself included."""
    asked = block_keys(queries.select("print").distinct(), radius).withColumnRenamed("print", "query")
    held = block_keys(prints.select("print").distinct(), radius)
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("print"))) <= radius
    same = (asked["table"] == held["table"]) & (asked["lead"] == held["lead"])
    return asked.join(held, same & near).select("query", "print").distinct()


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """``part, place, doc_id, text, next_text, next_part, next_place``: each document with the
    text that follows in id order; the last is followed by the first.

    Ids are cut into ranges that begin at ids of the table. A range also gets the first
    document of the range after it, so texts cross the network once and no task sorts all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_KEY)).alias("key"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    low, cuts = docs.agg(F.min("key"), F.percentile_approx("key", shares, 10 * ranges)).first()
    starts = sorted({low if low is not None else 0, *(cuts or [])})
    table, count = F.lit(starts), len(starts)
    part = F.aggregate(  # binary search for the last start at or before the key
        F.array(*[F.lit(1 << b) for b in reversed(range(count.bit_length()))]), F.lit(0),
        lambda at, step: F.when(F.coalesce(F.get(table, at + step) <= F.col("key"), F.lit(False)),
                                at + step).otherwise(at))
    docs = docs.withColumn("part", part)
    begins = F.get(table, F.col("part")) == F.col("key")
    here = F.struct(F.col("part"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(F.col("part") - 1, F.lit(count)).alias("part"), F.lit(True).alias("ahead"))
    sent = docs.select("doc_id", "text", "key",
                       F.explode(F.when(begins, F.array(here, before)).otherwise(F.array(here)))
                       .alias("_to")).select("doc_id", "text", "key", "_to.*")
    order = Window.partitionBy("part").orderBy("ahead", "key", "text")
    ahead = F.lead("ahead").over(order)
    return (sent.select("part", "doc_id", "text", "ahead", F.row_number().over(order).alias("place"),
                        F.lead("text").over(order).alias("next_text"),
                        F.when(ahead, F.pmod(F.col("part") + 1, F.lit(count)))
                        .otherwise(F.col("part")).alias("next_part"),
                        F.when(ahead, F.lit(1)).otherwise(F.row_number().over(order) + 1)
                        .alias("next_place"))
            .where(~F.col("ahead")).drop("ahead"))


def edited_fingerprints(docs: DataFrame, ranges: int, query: Column, radius: int = 3) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, whose second half is replaced by
    the beginning of the next document.

    Columns: ``doc_id, n_chars, edited_sha256, print, edited_print, near_edited, near_next``
    and ``n_near``: for rows that ``query`` selects, how many other rows have a fingerprint
    within ``radius`` bits.

    A missing text counts as empty, a missing id sorts first, repeated rows stay repeated,
    other columns are ignored and an empty table gives no rows.
    """
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"),
                      F.substring("next_text", F.lit(1), half))
    rows = with_next_text(docs, ranges).withColumn("edited", edited)
    keys = ["part", "place", "doc_id", "n_chars", "edited_sha256", "next_part", "next_place"]
    both = F.explode(F.array(F.struct(F.lit(False).alias("changed"), F.col("text")),
                             F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text"))))
    texts = rows.select("part", "place", "doc_id", size.cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), "next_part", "next_place",
                        both.alias("_b")).select(*keys, "_b.*")
    prints = fingerprint_texts(texts, [*keys, "changed"])
    changed = F.col("changed")
    rows = cut_lineage(prints.groupBy(*keys).agg(
        F.max(F.when(~changed, F.col("print"))).alias("print"),
        F.max(F.when(changed, F.col("print"))).alias("edited_print")))
    after = rows.select(F.col("part").alias("next_part"), F.col("place").alias("next_place"),
                        F.col("print").alias("next_print"))
    held = rows.groupBy("print").agg(F.count("*").alias("n"))
    near = (within_radius(rows.where(query), held, radius).join(held, "print")
            .groupBy("query").agg((F.sum("n") - 1).alias("n_near")))
    return (rows.join(after, ["next_part", "next_place"])
            .join(near, F.col("print") == F.col("query"), "left")
            .select("doc_id", "n_chars", "edited_sha256", "print", "edited_print",
                    likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("print"), F.col("next_print")).alias("near_next"),
                    F.when(query, F.col("n_near")).alias("n_near")))


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts; every twentieth id also searches
    all fingerprints for those within three bits."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = edited_fingerprints(read_table(spark, root, "documents"), ranges, F.col("doc_id") % 20 == 0)
    text = {c: F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("print", "edited_print")}
    return found.select("doc_id", "n_chars", "edited_sha256", text["print"].alias("fingerprint"),
                        text["edited_print"].alias("edited_fingerprint"), "near_edited", "near_next",
                        "n_near")

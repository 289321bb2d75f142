"""Dropping lines that many documents share, all but in the first document that holds them.

Lines are told apart by 128-bit hashes. The hashes that several documents hold are dealt to
shards, and each shard becomes a minimal perfect hash with flat arrays behind it: a fingerprint
that shows whether a line is really in the shard, how many lines it stands for, and the first
document that holds it. Documents then look their lines up in these arrays. Lines travel as
hashes; only the places of dropped lines come back. A shard that very many lines ask, such as one
with a line that a third of all documents hold, is copied to several tasks.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import read_table
from peerscope.llm.ngram_trie import map_arrays, pack_arrays
from peerscope.llm.perfect_hash import build_hash, find_numbers
from peerscope.session import cut_lineage

#: Hashes in a shard on average, and lines that ask one copy of it.
SHARD_KEYS, ASKING_LINES = 1 << 17, 1 << 20

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without outer blanks and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.length(bare) == F.octet_length(bare)  # in plain ASCII, lower() changes A-Z alone
    return F.when(plain, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    first, second = (rows[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
    table = build_hash(first, second)
    order = np.argsort(find_numbers(table, first, second))
    table |= {"prints": second[order], "owners": rows["owner"].to_numpy()[order],
              "counts": rows["lines"].to_numpy()[order]}
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "table": [pack_arrays(table)]})


def _probe(tables: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    if tables.empty or lines.empty:
        return pd.DataFrame({"doc": [], "print": [], "place": [], "held": []})
    table = map_arrays(tables["table"].iloc[0])
    first, second = (lines[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
    at = find_numbers(table, first, second)
    drop = (at >= 0) & (table["prints"][at] == second) & (table["owners"][at] != lines["doc"].to_numpy())
    out = lines.loc[drop, ["doc", "print", "place"]]
    return out.assign(held=table["counts"][at[drop]])


def repeated_lines(docs: DataFrame, shortest: int = 10, shard_keys: int = SHARD_KEYS,
                   asking_lines: int = ASKING_LINES) -> DataFrame:
    """``doc, print, places, held``: for each document that loses lines, their places from 0 and
    how many lines of all documents its commonest one stands for. ``print`` is a hash of the text,
    which tells rows with one id apart."""
    found = F.posexplode(F.split("text", "\n")).alias("place", "line")
    lines = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("print"), found)
             .select("doc", "print", "place", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= shortest)
             .select("doc", "print", "place", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    lines = cut_lineage(lines)
    keys = cut_lineage(lines.groupBy("h1", "h2")
                       .agg(F.min("doc").alias("owner"), F.max("doc").alias("last"), F.count("*").alias("lines"))
                       .where(F.col("owner") < F.col("last")).drop("last"))
    shards = F.lit(max(1, -(-keys.count() // shard_keys)))
    shard = F.pmod("h1", shards).alias("shard")
    tables = keys.select("*", shard).groupBy("shard").applyInPandas(_build, "shard long, table binary")
    # One row for each shard, so far smaller than the tables.
    copies = (lines.groupBy(shard).count()
              .select("shard", F.ceil(F.col("count") / asking_lines).alias("copies")))
    held = tables.join(F.broadcast(copies), "shard").select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "table")
    asked = lines.select("*", shard).join(F.broadcast(copies), "shard").select(
        "shard", F.pmod(F.xxhash64("doc", "place"), "copies").alias("copy"), *lines.columns)
    dropped = held.groupBy("shard", "copy").cogroup(asked.groupBy("shard", "copy")).applyInPandas(
        _probe, "doc long, print long, place int, held long")
    return dropped.groupBy("doc", "print").agg(F.collect_set("place").alias("places"),
                                               F.max("held").alias("held"))


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, shard_keys: int = SHARD_KEYS,
                        asking_lines: int = ASKING_LINES) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` holds too, and with
    ``n_lines`` (before), ``n_dropped`` and ``most_copies``: how many lines of all documents the
    commonest line dropped here stands for.

    Lines are the same if they differ only in outer blanks and in the case of A-Z; those shorter
    than ``shortest`` characters after that always stay. The first document keeps all its copies
    of a line. A missing text counts as an empty one and comes back empty. A row without id
    keeps its lines and takes none from others. Rows with one id count as one document. Other
    columns stay, but for those with the names of the new ones. An empty table gives no rows.
    """
    new = ("n_lines", "n_dropped", "most_copies")
    rest = [c for c in docs.columns if c not in (*new, "text")]
    rows = docs.select(F.struct(F.lit(0), *rest).alias("row"), F.col("doc_id").cast("long").alias("own"),
                       F.xxhash64("text").alias("own_print"),
                       F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    lost = repeated_lines(docs, shortest, shard_keys, asking_lines)
    rows = rows.join(lost, (F.col("own") == F.col("doc")) & (F.col("own_print") == F.col("print")), "left")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    # ``lines`` comes from below the join, so it is split once and not again for every line.
    kept = F.transform(F.array_except(every, "places"), lambda i: F.get("lines", i))
    text = F.array_join(F.when(F.col("places").isNull(), F.col("lines")).otherwise(kept), "\n")
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c)
                         for c in docs.columns if c not in new],
                       F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
                       F.coalesce("held", F.lit(0)).cast("long").alias("most_copies"))


def deduped_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated lines: lines before and dropped, and a hash of what is left."""
    docs = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"),
                       "most_copies")

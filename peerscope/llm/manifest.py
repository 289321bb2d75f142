"""A Merkle manifest of a dataset: one root hash for all rows, and a short proof for each.

Rows are leaves, in one tree for each group. Two neighbours are hashed into their parent until
one node is left, and the groups' roots are joined by one more tree. Trees are built in
superblocks of neighbouring leaves: a task reduces its own block, and the few block roots are
reduced the same way, level by level. On the way back each block is cogrouped with the nodes
that it needs from outside, and finishes its rows in one go: it rebuilds the block's own nodes,
joins both parts of each proof and folds the row up to the root. No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from hashlib import sha256
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.session import cut_lineage

#: Levels of a tree that one superblock spans.
LEVELS = 12

#: A step of a proof is a byte for the side of the sibling, and the sibling. A node without one
#: is hashed alone.
ALONE, LEFT, RIGHT, STEP = 0, 1, 2, 33


def parent(*nodes: bytes) -> bytes:
    """Hash of one or two nodes, taken as hex text."""
    return sha256(b"".join(nodes).hex().encode()).digest()


def climb(nodes: list[bytes], levels: int | None) -> list[list[bytes]]:
    """The nodes of every level above ``nodes``, themselves first: ``levels`` of them, or until
    one is left."""
    out = [nodes]
    while len(nodes) > 1 if levels is None else len(out) <= levels:
        nodes = [parent(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def proof(levels: list[list[bytes]], at: int) -> bytes:
    """The steps from node ``at`` of the lowest level to the highest."""
    steps = []
    for nodes in levels[:-1]:
        other = at ^ 1
        if other < len(nodes):
            steps.append(bytes([LEFT if at & 1 else RIGHT]) + nodes[other])
        else:
            steps.append(bytes(STEP))
        at >>= 1
    return b"".join(steps)


def fold(node: bytes, steps: bytes) -> bytes:
    """The root that a node and its proof lead to."""
    for at in range(0, len(steps), STEP):
        side, other = steps[at], steps[at + 1:at + STEP]
        node = parent(other, node) if side == LEFT else parent(node, other) if side == RIGHT else parent(node)
    return node


def _block_levels(rows: pd.DataFrame, span: int) -> list[list[bytes]]:
    """The levels that a superblock (sorted by place) adds to its tree."""
    return climb(rows["node"].tolist(), span if rows["many"].iloc[0] > 1 << span else None)


def _reducer(span: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        tree, at, many = (rows[c].iloc[0] for c in ("tree", "at", "many"))
        return pd.DataFrame({"tree": [tree], "at": [at >> span], "many": [-(-many // (1 << span))],
                             "node": [_block_levels(rows, span)[-1][0]]})
    return run


def _extender(span: int):
    def run(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        levels, rest = _block_levels(rows, span), outer["steps"].iloc[0]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "top": outer["top"].iloc[0],
                             "steps": [proof(levels, i) + rest for i in range(len(rows))]})
    return run


def _finisher(span: int):
    def run(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        levels = _block_levels(rows, span)
        rest, subroot, root = (outer[c].iloc[0] for c in ("steps", "subroot", "root"))
        steps = [proof(levels, i) + rest for i in range(len(rows))]
        folded = [fold(*x) for x in zip(rows["found"], steps, strict=True)]
        siblings = [b"".join(s[i + 1:i + STEP] for i in range(0, len(s), STEP) if s[i] != ALONE) for s in steps]
        return pd.DataFrame({
            "id": rows["id"], "leaf": [x.hex() for x in rows["node"]], "subroot": subroot.hex(),
            "root": root.hex(), "proof_sha256": [parent(s).hex() for s in siblings],
            "folded_root": [x.hex() for x in folded], "verified": [x == root for x in folded]})
    return run


def _block(span: int) -> Column:
    return F.shiftright("at", span).alias("block")


def _reduced(nodes: DataFrame, span: int) -> DataFrame:
    return cut_lineage(nodes.groupBy("tree", _block(span)).applyInPandas(
        _reducer(span), "tree string, at long, many long, node binary"))


def _proofs(nodes: DataFrame, most: int, span: int) -> DataFrame:
    """``tree, at, top, steps`` for all ``nodes`` (``tree, at, many, node``): the root of their
    tree and the proof up to it. ``most`` is the largest number of nodes in a tree."""
    if most <= 1:
        return nodes.select("tree", "at", F.col("node").alias("top"), F.lit(b"").alias("steps"))
    outer = _proofs(_reduced(nodes, span), -(-most // (1 << span)), span)
    return cut_lineage(nodes.groupBy("tree", _block(span)).cogroup(outer.groupBy("tree", "at"))
                       .applyInPandas(_extender(span), "tree string, at long, top binary, steps binary"))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, their place in their tree by ``order`` from 0, and ``many``, the number
    of rows in it. Rows are sorted in ranges, and only counts cross them."""
    parts = cut_lineage(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    every = Window.partitionBy("tree")
    before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("tree", "part").count()
              .select("tree", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                      F.sum("count").over(every).alias("many")))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return cut_lineage(parts.withColumn("within", within).join(starts, ["tree", "part"])
                       .withColumn("at", F.col("start") + F.col("within")).drop("start", "within", "part"))


def leaf(columns: Sequence[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; ``-`` if missing."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
        for t in texts]), 256))


def verified_manifest(rows: DataFrame, columns: Sequence[str], group: str, key: str,
                      found: Mapping[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """``<key>, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    ``columns`` go into a row's hash. Each value of ``group`` has a tree of its own, with rows in
    the order of ``key`` (a whole number); the trees' roots are joined in the order of ``group``.
    Missing values come first. ``found`` names, for columns whose values may have changed since,
    the columns of ``rows`` that hold what is there now: ``folded_root`` is what these lead to with
    the proof of the original row, and ``verified`` tells whether that is the root.

    Repeated rows are leaves of their own, other columns are ignored and an empty table gives no
    rows. Texts are hashed where they are read and never cross the network.
    """
    found = found or {}
    was, now = ([F.col(f"`{names.get(c, c)}`") for c in columns] for names in ({}, found))
    changed = reduce(or_, [~a.eqNullSafe(b) for a, b in zip(was, now, strict=True)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = cut_lineage(rows.select(tree.alias("tree"), F.col(f"`{key}`").cast("long").alias("id"),
                                     leaf(was).alias("node"), F.when(changed, leaf(now)).alias("found")))
    leaves = _placed(leaves.withColumn("found", F.coalesce("found", "node")), ["id", "node", "found"])
    most = leaves.agg(F.max("many")).first()[0] or 0
    outer = _proofs(_reduced(leaves, levels), -(-most // (1 << levels)), levels)
    tops = outer.select("tree", "top").distinct().select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node"))
    tops = _placed(tops, ["name"])
    above = _proofs(tops, tops.count(), levels).select("at", F.col("top").alias("root"), F.col("steps").alias("rest"))
    above = tops.join(above, "at").select(F.col("name").alias("tree"), "root", "rest")
    outer = outer.join(above, "tree").select("tree", "at", F.col("top").alias("subroot"), "root",
                                             F.concat("steps", "rest").alias("steps"))
    done = leaves.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", "at")).applyInPandas(
        _finisher(levels), "id long, leaf string, subroot string, root string, proof_sha256 string, "
                           "folded_root string, verified boolean")
    return done.withColumnRenamed("id", key)

"""Approximate nearest neighbours by largest inner product, with a small-world graph per shard.

Vectors are grouped into bands of nearly equal length, and each band is dealt to shards of bounded
size. Each shard builds a hierarchical navigable small-world graph over its vectors' directions:
every node has a random top level, and on each level it is linked to near nodes that lie in
different directions. Neighbour lists are flat arrays, one per level. Queries search a graph in
blocks, descending from the top level with a beam of candidates on the lowest one, and what the
beam holds is ranked by exact inner products.

Queries first visit the longest vectors. No inner product exceeds the two lengths multiplied, so
after that a query visits only bands that can still beat its last find.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.llm.common import read_table
from peerscope.llm.ngram_trie import map_arrays, pack_arrays
from peerscope.session import cut_lineage

#: Vectors in a shard on average, and queries that visit a shard at a time.
SHARD_ROWS, QUERY_ROWS = 16_384, 4_096

#: Links of a node on upper levels (twice as many on the lowest), candidates from which they
#: are chosen, and the length of the search beam.
LINKS, CANDIDATES, BEAM = 24, 96, 96

#: Candidates of a query that are followed in one step.
FOLLOWED = 6

#: Longest over shortest vector of a band.
BAND = 1.1


def directions(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def nearest(points: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` nearest other points of each point, nearest first, compared in blocks."""
    out = np.empty((len(points), most), dtype=np.int32)
    for at in range(0, len(points), 512):
        near = points[at:at + 512] @ points.T
        rows = np.arange(len(near))
        near[rows, rows + at] = -np.inf
        part = np.argpartition(-near, most - 1, axis=1)[:, :most]
        order = np.argsort(-np.take_along_axis(near, part, 1), axis=1, kind="stable")
        out[at:at + 512] = np.take_along_axis(part, order, 1)
    return out


def link(points: np.ndarray, links: int) -> np.ndarray:
    """Neighbour lists of twice ``links`` places (-1: free). A near point is linked if it is
    nearer to the node than to the neighbours chosen before it; nodes link back while there is
    room, the nearest first."""
    count = len(points)
    near = nearest(points, min(CANDIDATES, count - 1))
    out = np.full((count, 2 * links), -1, dtype=np.int32)
    held = np.zeros(count, dtype=np.int64)
    for at in range(0, count, 1024):
        block = near[at:at + 1024]
        vectors = points[block]
        own = np.einsum("ncd,nd->nc", vectors, points[at:at + 1024])
        between = vectors @ vectors.transpose(0, 2, 1)
        rows = np.arange(len(block))
        closest = np.full(block.shape, -np.inf, dtype=np.float32)  # to a chosen neighbour
        for c in range(block.shape[1]):
            take = rows[(own[:, c] > closest[:, c]) & (held[at + rows] < links)]
            out[at + take, held[at + take]] = block[take, c]
            held[at + take] += 1
            closest[take] = np.maximum(closest[take], between[take, c])
    source, place = np.nonzero(out >= 0)
    target = out[source, place].astype(np.int64)
    mutual = np.isin(target * count + source, source * count + target)
    source, target = source[~mutual], target[~mutual]
    order = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank + held[target] < 2 * links
    out[target[fits], (rank + held[target])[fits]] = source[fits]
    return out


def build_graph(points: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Levels from the lowest up: ``members`` (rows of ``points``) and their ``links``."""
    top = np.random.default_rng(seed).exponential(1 / np.log(LINKS), len(points)).astype(int)
    out, level = {}, 0
    members = np.arange(len(points))
    while level == 0 or len(members) > 1:
        out[f"members{level}"] = members.astype(np.int32)
        out[f"links{level}"] = (link(points[members], LINKS if level == 0 else LINKS // 2)
                                if len(members) > 1 else np.full((1, 1), -1, np.int32))
        level += 1
        members = np.flatnonzero(top >= level)
    return out


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                beam: int) -> np.ndarray:
    """The ``beam`` best points found for each query (-1: none), best first, starting at the
    points ``entry``. All queries move together; those that are done drop out."""
    count, width = len(queries), len(points)
    beam = max(beam, entry.shape[1])
    seen = np.zeros((count, width), dtype=bool)
    ids = np.full((count, beam), -1, dtype=np.int64)
    near = np.full((count, beam), -np.inf, dtype=np.float32)
    ids[:, :entry.shape[1]] = entry
    rows, place = np.nonzero(ids >= 0)
    near[rows, place] = np.einsum("nd,nd->n", queries[rows], points[ids[rows, place]])
    seen[rows, ids[rows, place]] = True
    fresh = ids >= 0
    live = np.arange(count)
    while len(live):
        turn = fresh[live] & (np.cumsum(fresh[live], axis=1) <= FOLLOWED)
        row, place = np.nonzero(turn)
        fresh[live[row], place] = False
        to = links[ids[live[row], place]]
        row = np.repeat(live[row], to.shape[1])
        to = to.reshape(-1)
        new = np.unique((row * width + to)[(to >= 0) & ~seen[row, to]])
        row, to = new // width, new % width
        seen[row, to] = True
        score = np.einsum("nd,nd->n", queries[row], points[to])
        good = score > near[row, -1]
        row, to, score = row[good], to[good], score[good]
        changed, first, added = np.unique(row, return_index=True, return_counts=True)
        if len(changed):
            place = beam + np.arange(len(row)) - np.repeat(first, added)
            at = np.repeat(np.arange(len(changed)), added)
            shape = (len(changed), beam + int(added.max()))
            all_near = np.full(shape, -np.inf, dtype=np.float32)
            all_ids = np.full(shape, -1, dtype=np.int64)
            all_fresh = np.zeros(shape, dtype=bool)
            all_near[:, :beam], all_ids[:, :beam] = near[changed], ids[changed]
            all_fresh[:, :beam] = fresh[changed]
            all_near[at, place], all_ids[at, place], all_fresh[at, place] = score, to, True
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[changed] = np.take_along_axis(all_near, order, 1)
            ids[changed] = np.take_along_axis(all_ids, order, 1)
            fresh[changed] = np.take_along_axis(all_fresh, order, 1)
        live = live[fresh[live].any(1)]
    return ids


def search_graph(points: np.ndarray, graph: dict[str, np.ndarray], queries: np.ndarray,
                 beam: int = BEAM) -> np.ndarray:
    """Rows of ``points`` with the largest inner products found, best first (-1: none)."""
    levels = sum(name.startswith("members") for name in graph)
    queries = queries.astype(np.float32)
    found = []
    for at in range(0, len(queries), 512):
        part = queries[at:at + 512]
        entry = np.zeros((len(part), 1), dtype=np.int64)
        for level in reversed(range(levels)):
            members = graph[f"members{level}"]
            near = beam_search(points[members], graph[f"links{level}"], part, entry,
                               beam if level == 0 else 8)
            if level:
                rows = members[np.maximum(near, 0)]
                entry = np.where(near >= 0, np.searchsorted(graph[f"members{level - 1}"], rows), -1)
        found.append(near)
    return np.concatenate(found)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("first")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    ids = rows["ids"].to_numpy()
    graph = build_graph(directions(vectors))
    flat = {k: v.reshape(-1) for k, v in graph.items()}
    flat |= {"vectors": vectors.reshape(-1), "ids": np.concatenate(ids).astype(np.int64),
             "copies": np.array([len(i) for i in ids])}
    return rows[SHARD].head(1).assign(graph=[pack_arrays(flat)])


def _exact_scores(vectors: np.ndarray, queries: np.ndarray, near: np.ndarray) -> np.ndarray:
    out = np.full(near.shape, -np.inf)
    for at in range(0, len(near), 256):
        part = slice(at, at + 256)
        out[part] = np.einsum("qd,qnd->qn", queries[part], vectors[np.maximum(near[part], 0)])
    return np.where(near >= 0, out, -np.inf)


def _search(most: int, beam: int):
    def run(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if graphs.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        flat = map_arrays(graphs["graph"].iloc[0])
        count = len(flat["copies"])
        graph = {k: v.reshape(len(flat["members" + k[5:]]), -1) if k.startswith("links") else v
                 for k, v in flat.items() if k[:5] in ("links", "membe")}
        vectors = flat["vectors"].reshape(count, -1)
        asked = np.stack(queries["embedding"].to_numpy()).astype(np.float64)
        near = search_graph(directions(vectors), graph, asked, beam)
        score = _exact_scores(vectors, asked, near)
        order = np.argsort(-score, axis=1, kind="stable")[:, :2 * most + 2]
        near, score = (np.take_along_axis(x, order, 1) for x in (near, score))
        row, place = np.nonzero(near >= 0)
        node, score = near[row, place], score[row, place]
        copies, starts = flat["copies"][node], (np.cumsum(flat["copies"]) - flat["copies"])[node]
        row, score = np.repeat(row, copies), np.repeat(score, copies)
        within = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        found = flat["ids"][np.repeat(starts, copies) + within]
        own = queries["query_id"].to_numpy()[row]
        other = own != found
        row, score, found, own = row[other], score[other], found[other], own[other]
        order = np.lexsort((found, -score, row))
        row = row[order]
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < most]
        return pd.DataFrame({"query_id": own[best], "vec_id": found[best], "score": score[best]})
    return run


#: A shard: the number of components of its vectors, their band of lengths, and a piece of it.
SHARD = ["size", "band", "piece"]


def _usable(rows: DataFrame) -> DataFrame:
    """``vec_id, embedding, size, length`` of the vectors that take part."""
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
            .withColumns({"size": F.size("embedding"), "length": length}))


def visits(asked: DataFrame, bands: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """The rows of ``asked`` once for each shard of ``bands`` that they have to visit: with
    ``limits`` (``query_id, limit``), those that may hold a larger inner product than the limit."""
    sent = asked.join(F.broadcast(bands), "size")
    if limits is not None:
        sent = sent.join(limits, "query_id", "left").where(
            F.col("limit").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("limit")))
    return sent.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).select(
        *SHARD, "block", "query_id", "embedding")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20,
                    shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``most`` rows of
    ``vectors`` with the largest inner products found, ties to the smaller id. Both tables have
    ``vec_id`` and ``embedding``.

    Equal vectors are one node with their smallest ids, so copies don't crowd a graph. Missing
    or zero vectors, and those with missing or non-finite components, take no part; neither
    does a row without id. A row never finds its own id. Vectors meet only those with as many
    components. Repeated queries are answered once; an empty table gives no rows.
    """
    copies = Window.partitionBy("size", "embedding").orderBy("vec_id")
    band = F.floor(F.log("length") / float(np.log(BAND)) + 0.5)  # equal lengths of 1 lie amid a band
    nodes = cut_lineage(
        _usable(vectors).distinct().withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= most + 1).groupBy("size", "embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min("vec_id").alias("first"),
             F.max("length").alias("length")).withColumn("band", band))
    # A few thousand bands span all lengths that a double can hold.
    longer = Window.partitionBy("size").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = cut_lineage(
        nodes.groupBy("size", "band").agg(F.count("*").alias("held"), F.max("length").alias("longest"))
        .select("size", "band", "longest", F.ceil(F.col("held") / shard_rows).alias("pieces"),
                (F.coalesce(F.sum("held").over(longer), F.lit(0)) < max(most + 1, shard_rows // 4)).alias("ahead")))
    graphs = cut_lineage(
        nodes.join(F.broadcast(bands), ["size", "band"])
        .withColumn("piece", F.pmod(F.xxhash64("first"), "pieces"))
        .select(*SHARD, "embedding", "ids", "first")
        .groupBy(*SHARD).applyInPandas(_build, "size int, band long, piece long, graph binary"))
    asked = _usable(queries).withColumnRenamed("vec_id", "query_id").distinct()
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    held = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = [*SHARD, "block"]

    def found(sent: DataFrame) -> DataFrame:
        return held.join(sent.select(*key).distinct(), key, "left_semi").groupBy(*key).cogroup(
            sent.groupBy(*key)).applyInPandas(_search(most, beam), "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = cut_lineage(found(visits(asked, bands.where("ahead")))
                        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))
    limits = first.where(F.col("rank") == most).select("query_id", F.col("score").alias("limit"))
    rest = found(visits(asked, bands.where("not ahead"), limits))
    return (first.drop("rank").union(rest)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every vector whose id is divisible by twenty."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))

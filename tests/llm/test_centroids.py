"""Clusters against the same rounds in plain Python."""

import hashlib
import math
import random

from peerscope.llm.centroids import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, near long, vector string"


def plain(rows, clusters, rounds, scale, seed=3):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]

    def near(v, centres):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    order = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), i, v) for i, v in kept)
    centres = [v for _, _, v in order[:clusters]]
    for _ in range(rounds):
        held = [[] for _ in centres]
        for _, v in kept:
            held[near(v, centres)[1]].append(v)
        centres = [[sum(x) // len(h) for x in zip(*h)] if h else c for h, c in zip(held, centres)]
    found = [(i, *near(v, centres)) for i, v in kept]
    totals = [sum(d for _, d, n in found if n == c) for c in range(len(centres))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, totals[n], sum(totals), names[n]) for i, d, n in found)


def test_same_clusters_as_plain_rounds(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice([-3, 0, 2]) + draw.gauss(0, 0.5) for _ in range(5)]) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(40)] + [rows[9]]  # copies, and a repeated row
    as_float = spark.createDataFrame([(i, v, "x", 1, "y") for i, v in rows], SCHEMA)
    held = [(r.vec_id, r.embedding) for r in as_float.collect()]
    for clusters, rounds in ((4, 6), (1, 2), (9, 3)):
        out = cluster_vectors(as_float.repartition(7), clusters, rounds, components=5, scale=64)
        assert sorted(map(tuple, out.collect())) == plain(held, clusters, rounds, 64)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("-inf"), 1.0]), (8, [0.0, 0.0]), (9, [3e38, 1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA)
    out = {r.vec_id: r for r in cluster_vectors(table, 5, 3, components=2, scale=1).collect()}
    assert set(out) == {1, 8, None}
    assert out[1].cluster == out[8].cluster != out[None].cluster
    assert cluster_vectors(table.limit(0), components=2).count() == 0
    only = cluster_vectors(table.where("vec_id is null"), 5, 3, components=2, scale=1).collect()
    assert len(only) == 1 and only[0].cluster == 0


def test_sums_beyond_a_long_are_missing(spark):
    rows = [(i, [float(1 << 26) * (-1) ** i] * 64, "", 0, "") for i in range(6)]
    out = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 1, 1, scale=1).collect()
    assert len(out) == 6 and all(r.distance > 1 << 57 for r in out)


def test_whole_table(spark, small):
    held = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    held = [(i, v) for i, v in held if v and len(v) == 64 and None not in v]
    assert sorted(map(tuple, embedding_clusters(spark, small).collect())) == plain(held, 8, 10, 1024)

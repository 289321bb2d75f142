"""Graph search against comparing every pair of vectors."""

import numpy as np
import pytest

from peerscope.llm.graph_search import embedding_neighbours, nearest_vectors, visits

SCHEMA = "vec_id long, embedding array<float>, size string, shard string"


def brute(rows, queries, most):
    held = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    usable = dict(held)
    out = {}
    for q in sorted(set(queries) & set(usable)):
        scored = sorted({(-float(usable[q] @ v), i) for i, v in held if i != q and len(v) == len(usable[q])})
        out[q] = [(i, -s) for s, i in scored[:most]]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_over_several_shards_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=16) * rng.uniform(0.5, 2)).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # copies of one vector
    rows += [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None] + [1.0] * 15),
             (2004, [float("nan")] * 16), (2005, [float("inf")] * 16), (None, [1.0] * 16),
             (2006, [1.0, 2.0]), (2007, [3.0, 1.0]), (5, rows[5][1])]
    table = spark.createDataFrame([(i, v, "", None) for i, v in rows], SCHEMA)
    queries = [i for i, _ in rows if i is not None and i % 5 == 0] + [2006, 1001]
    out = found(nearest_vectors(table, table.where(table.vec_id.isin(queries)), 10, shard_rows=300))
    want = brute(rows, queries, 10)
    assert set(out) == set(want) and out[2006] == want[2006]
    hits = [len({i for i, _ in out[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want]
    assert np.mean(hits) > 0.95
    assert [i for i, _ in out[1001]] == [i for i, _ in want[1001]]
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(abs(exact[q, i] - s) < 1e-9 for q in out for i, s in out[q] if (q, i) in exact)


@pytest.mark.parametrize("spread", [0.3, 1.0])
def test_recall_for_vectors_of_any_length(spark, spread):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    rows = [(i, ((centres[i % 40] + rng.normal(size=16) / 2) * rng.lognormal(0, spread)).tolist()) for i in range(3000)]
    table = spark.createDataFrame([(i, v, "", None) for i, v in rows], SCHEMA)
    asked = table.where(table.vec_id % 20 == 0)
    want = brute(rows, range(0, 3000, 20), 20)
    out = found(nearest_vectors(table, asked, 20, shard_rows=400))
    assert np.mean([len({i for i, _ in out[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_queries_visit_only_bands_that_can_beat_their_limit(spark):
    asked = spark.createDataFrame([(1, 2, 3.0, 0, [3.0, 0.0]), (2, 2, 1.0, 0, [1.0, 0.0])],
                                  "query_id long, size int, length double, block int, embedding array<double>")
    bands = spark.createDataFrame([(2, 5, 4.0, 2), (2, 1, 2.0, 1), (3, 1, 9.0, 1)],
                                  "size int, band long, longest double, pieces long")
    limits = spark.createDataFrame([(1, 7.0)], "query_id long, limit double")
    out = {(r.query_id, r.band, r.piece) for r in visits(asked, bands, limits).collect()}
    assert out == {(1, 5, 0), (1, 5, 1), (2, 5, 0), (2, 5, 1), (2, 1, 0)}


def test_few_rows(spark):
    one = spark.createDataFrame([(1, [1.0], "", "")], SCHEMA)
    assert nearest_vectors(one, one).count() == 0
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, one).count() == nearest_vectors(one, none).count() == 0


def test_recall_on_a_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    want = brute(rows, [i for i, _ in rows if i % 20 == 0], 20)
    out = found(embedding_neighbours(spark, small))
    assert set(out) == set(want)
    assert np.mean([len({i for i, _ in out[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95

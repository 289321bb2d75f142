"""Fingerprints and their radius search against plain recomputation."""

import hashlib
import random

from peerscope.llm.fingerprints import edited_fingerprints, fingerprint_texts, within_radius
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, part string, edited string"


def signed(x):
    return x - 2**64 if x >> 63 else x


def expect(rows):
    """(id, size, digest of the edited text) by walking the sorted rows."""
    rows = sorted(((k, t or "") for k, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    out = []
    for i, (k, text) in enumerate(rows):
        after = rows[(i + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        out.append((str(k), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    return sorted(out)


def test_edited_texts_of_odd_rows(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(-50, 10_000), " ".join(rng.choices(["äö", "bb", "𝒳", "d"], k=i % 30)), "", "")
            for i in range(300)]
    rows += [(None, "no id", "", ""), (77_777, None, "", ""), (5, "same", "", ""), (5, "same", "", ""),
             (6, "long " * 40_000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for ranges in (1, 9):
        out = edited_fingerprints(docs, ranges, F.col("doc_id") % 2 == 0).collect()
        assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in out) == expect(rows)
    prints = {}
    for r in out:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        prints.setdefault(r.doc_id, r["print"])
    for r in out:
        if r.doc_id is not None and r.doc_id % 2 == 0:
            near = sum(((r["print"] ^ o["print"]) & (2**64 - 1)).bit_count() <= 3 for o in out)
            assert r.n_near == near - 1
        else:
            assert r.n_near is None
    one = edited_fingerprints(spark.createDataFrame(rows[:1], SCHEMA), 4, F.lit(True)).collect()
    assert one[0].near_next == 1
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA), 4, F.lit(True)).count() == 0


def test_votes_weigh_terms_by_length(spark):
    rows = [(1, "alpha beta alpha"), (2, "alpha  alpha\nbeta"), (3, "alphabetical x y z"), (4, "")]
    words = ["alpha", "beta", "alphabetical", "x", "y", "z"]
    table = spark.createDataFrame([(w,) for w in words], "w string")
    h = {r.w: r.h for r in table.select("w", F.xxhash64("w").alias("h")).collect()}
    out = {r.k: r["print"] for r in fingerprint_texts(spark.createDataFrame(rows, "k long, text string"),
                                                      ["k"]).collect()}
    for key, text in rows:
        terms = text.split()
        want = sum(1 << b for b in range(64)
                   if 2 * sum(len(t) for t in terms if h[t] >> b & 1) > sum(map(len, terms)))
        assert out[key] == signed(want)
    assert out[1] == out[2] and out[4] == 0


def test_radius_search_finds_all(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(200)]
    for p in base[:100]:
        for flips in (1, 2, 3, 4):
            for bit in rng.sample(range(64), flips):
                p ^= 1 << bit
            base.append(p)
    table = spark.createDataFrame([(signed(p),) for p in base], "print long")
    found = {(r["query"], r["print"]) for r in within_radius(table.limit(200), table, 3).collect()}
    asked = {r["print"] for r in table.limit(200).collect()}
    assert found == {(a, signed(b)) for a in asked for b in base
                     if ((a ^ signed(b)) & (2**64 - 1)).bit_count() <= 3}

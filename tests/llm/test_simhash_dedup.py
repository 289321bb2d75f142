"""Near-duplicate classes against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pyarrow as pa
import pytest

from peerscope.llm.common import read_table
from peerscope.llm.simhash_dedup import _compare, anchors, near_duplicates, near_links, simhash


def components(prints, bits):
    """Smallest member of each fingerprint's component, by comparing all pairs."""
    nodes = sorted(set(prints))
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {x: find(x) for x in nodes}


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "One two\tthree  FOUR five Äsix"
    words = "one two three four five Äsix".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash(text, 4) == want
    assert simhash("One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0


def test_fingerprints_within_four_bits_meet_at_an_anchor():
    rng = random.Random(5)
    for flips in range(5):
        for _ in range(150):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), flips):
                b ^= 1 << bit
            key, row = anchors(np.array([a, b], dtype=np.uint64))
            assert set(key[row == 0].tolist()) & set(key[row == 1].tolist())


@pytest.mark.parametrize("anchor_rows", [7, 1 << 15])
def test_links_join_what_brute_force_joins(spark, anchor_rows):
    rng = random.Random(11)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(3):  # chains and a dense family around one fingerprint
        prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:150]]
    prints += [prints[0] ^ (1 << rng.randrange(64)) for _ in range(200)]
    signed = [p - 2**64 if p >> 63 else p for p in sorted(set(prints))]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [(r.a, r.b) for r in near_links(table, 4, anchor_rows).collect()]
    assert all(((a ^ b) & (2**64 - 1)) for a, b in links)
    want, root = components(signed, 4), {x: x for x in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert {x: find(x) for x in signed} == want


@pytest.mark.parametrize("batch_rows", [33, 50, 1000])
def test_every_two_rows_of_a_large_anchor_are_compared(batch_rows):
    def batches(rows, size):
        for i in range(0, len(rows), size):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])],
                                             names=["anchor", "print"])

    rows = [(anchor, 1000 * anchor + i) for anchor in range(5) for i in range(89 + anchor)]
    blocks = {}
    for out in _compare(0, 20)(batches(rows, batch_rows)):
        for r in out.to_pylist():
            blocks.setdefault((r["anchor"], r["block"]), []).append(r["a"])
    assert all(len(b) <= 20 for b in blocks.values())
    if batch_rows < 89:  # else each anchor arrives whole and is compared at once
        assert sorted(p for b in blocks.values() for p in b) == [p for _, p in rows]
    pairs = [sorted(b + c) for (x, i), b in blocks.items() for (y, j), c in blocks.items() if x == y and i < j]
    together = [(n, p) for n, pair in enumerate(pairs) for p in pair]
    again = [b for b in _compare(0, 41)(batches(together, batch_rows)) if b.column(2).null_count < len(b)]
    assert not again


def test_documents_of_a_table(spark, medium):
    docs = read_table(spark, medium, "documents")
    rows = near_duplicates(docs).collect()
    root = components([r["print"] for r in rows], 4)
    first = {}
    for r in rows:
        key = root[r["print"]]
        first[key] = min(first.get(key, r.doc_id), r.doc_id)
    assert len(rows) == 1000 and len(first) < 1000
    assert all(r.component_id == first[root[r["print"]]] for r in rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, print string, component_id string"
    rows = [(5, None, "a", None), (3, "", None, "b"), (9, " \t", "a", "b"), (1, "alone here", "", ""),
            (1, "alone here", "", ""), (None, "alone here", "", ""), (8, "far " * 50_000, "", "")]
    out = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in out) == [
        (0, 1), (1, 1), (1, 1), (3, 3), (5, 3), (8, 8), (9, 3)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0

"""Line dedup and its perfect hash against plain dictionaries."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerscope.llm.line_dedup import BLANKS, deduped_corpus, drop_repeated_lines
from peerscope.llm.perfect_hash import build_hash, find_numbers

SCHEMA = "doc_id long, text string, n_lines string, line string, places string"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(rows, shortest=10):
    """(id, kept text, lines, dropped) of every row, sorted."""
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    first = {}
    for i, text in rows:
        if i is not None:
            for k in map(key, (text or "").split("\n")):
                first[k] = min(i, first.get(k, i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < shortest or first[key(x)] == i]
        out.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def found(frame):
    return sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in frame.collect())


@settings(max_examples=60, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 2**64 - 1)), max_size=300))
def test_numbers_are_gapless(keys):
    first, second = (np.array([k[i] for k in sorted(keys)], dtype=np.uint64) for i in (0, 1))
    table = build_hash(first, second)
    assert sorted(find_numbers(table, first, second)) == list(range(len(keys)))


def test_numbers_of_many_and_unknown_keys():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 2**64, (2, 60_000), dtype=np.uint64)
    first[:1000], second[1000:2000] = 7, 7  # equal halves
    table = build_hash(first, second)
    assert np.array_equal(np.sort(find_numbers(table, first, second)), np.arange(60_000))
    assert 8 * table["bits"].nbytes < 4 * 60_000
    unknown = find_numbers(table, second, first)
    assert unknown.min() >= -1 and unknown.max() < 60_000


@pytest.mark.parametrize("sizes", [(1 << 17, 1 << 20), (9, 40)])
def test_same_lines_stay_as_with_a_dictionary(spark, sizes):
    draw = random.Random(2)
    common = ["Subscribe to our newsletter", "ÄPFEL und Birnen", "ten chars!", "nine char", "  all rights RESERVED \r",
              "\x0cAll Rights reserved", "", "a line of its own kind"]
    rows = [(i, "\n".join(draw.choice([*common, f"only in document {i}"]) for _ in range(draw.randrange(9))))
            for i in range(-20, 120)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, "Subscribe to our newsletter\nx"),
             (7, rows[27][1]), (8, "another text\nSubscribe to our newsletter"),
             (503, "äpfel und birnen\nÄpfel und birnen"), (504, "Subscribe to our newsletter\n" * 20_000)]
    table = spark.createDataFrame([(i, t, "x", "y", None) for i, t in rows], SCHEMA)
    out = drop_repeated_lines(table.repartition(5), 10, *sizes)
    assert out.columns == ["doc_id", "text", "line", "places", "n_lines", "n_dropped", "most_copies"]
    assert found(out) == plain(rows)
    assert out.where("doc_id = 504").first().most_copies > 20_000


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in plain(rows)]
    out = deduped_corpus(spark, small).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept_sha256) for r in out) == sorted(want)
    assert sum(r.n_dropped for r in out) > 0

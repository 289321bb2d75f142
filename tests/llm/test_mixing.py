"""Source mixes against a plain iteration of the same rules."""

from collections import defaultdict

import pytest

from peerscope.llm.mixing import mix_documents, mixed_corpus, word_count

SCHEMA = "doc_id long, text string, source string, size string, taken string"


def targets_by_iteration(sizes, weights, repeats):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > repeats * sizes[s]}
        if not over:
            return fixed | {s: left * weight[s] / total for s in free}
        fixed |= {s: float(repeats * sizes[s]) for s in over}
        left -= sum(fixed[s] for s in over)
        free -= over
    return fixed


def check(rows, sizes):
    want = targets_by_iteration(sizes, (1.0, 2.0, 3.0), 3)
    by_size = defaultdict(list)
    for r in rows:
        by_size[r.source_size, round(r.target, 6)].append(r)
        assert 0 <= r.taken <= 3 * r.size
    expected = defaultdict(float)
    for s in sizes:
        expected[sizes[s], round(want[s], 6)] += want[s]
    assert set(by_size) == set(expected)
    for key, group in by_size.items():
        assert abs(sum(r.taken for r in group) - expected[key]) <= 1 + len(expected)


def test_small_sources_stop_at_their_limit(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 7}" if i % 3 else "s0", "", "") for i in range(700)]
    rows += [(1000, "few words", None, "", ""), (1001, None, "s9", "", ""), (None, "x y", "ä", "", ""),
             (1000, "few words", None, "", ""), (1002, "v " * 60_000, "big", "", "")]
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix_documents(docs, word_count(), (1.0, 2.0, 3.0), range_rows=20)
    first = sorted(map(tuple, out.collect()), key=str)
    assert len(first) == len(rows)
    check(out.collect(), sizes)
    again = mix_documents(docs.repartition(5), word_count(), (1.0, 2.0, 3.0), range_rows=20)
    assert sorted(map(tuple, again.collect()), key=str) == first


@pytest.mark.parametrize("rows", [[], [(1, "", "a", "", "")], [(None, None, None, None, None)]])
def test_nothing_to_mix(spark, rows):
    out = mix_documents(spark.createDataFrame(rows, SCHEMA), word_count(), (1.0,)).collect()
    assert len(out) == len(rows) and all(r.taken == 0 for r in out)


def test_corpus_of_a_table(spark, medium):
    sizes = defaultdict(int)
    for r in spark.read.parquet(f"{medium}/documents.parquet").select("text", "source").collect():
        sizes[r.source] += len((r.text or "").encode().split())
    check(mixed_corpus(spark, medium).collect(), sizes)

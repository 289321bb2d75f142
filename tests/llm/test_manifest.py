"""The manifest against a tree built in plain Python, with rows changed by hand."""

import hashlib

import pytest

from peerscope.llm.manifest import climb, fold, parent, proof, verified_manifest

COLUMNS = ("doc_id", "lang", "n_chars", "text")
SCHEMA = "doc_id long, lang string, n_chars long, text string, n_chars_now long, tree string, at string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """The root, and for each leaf its siblings from the lowest level up."""
    siblings = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 2, len(nodes)))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for n in run:
                for i in under[n]:
                    siblings[i] += [nodes[m] for m in run if m != n]
        nodes = [h(*[nodes[n] for n in run]) for run in runs]
        under = [sum([under[n] for n in run], []) for run in runs]
    return nodes[0], siblings


def plain(rows):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:4])))
        trees[lang] = own, *plain_tree([leaf(*r[:4]) for r in own])
    root, above = plain_tree([trees[x][1] for x in langs])
    out = []
    for lang, up in zip(langs, above):
        own, subroot, siblings = trees[lang]
        for r, beside in zip(own, siblings):
            changed = r[2] != r[4]
            out.append((str(r[0]), leaf(*r[:4]), subroot, root, h(*beside, *up), not changed))
    return sorted(out)


def found(frame):
    rows = frame.collect()
    assert all((r.folded_root == r.root) == r.verified for r in rows)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_every_proof_equals_the_plain_tree(spark, levels):
    rows = [(i, "en", 5, f"text {i}", 5 + (i % 7 == 0)) for i in range(1, 45)]
    rows += [(i, None, None, None, None) for i in (90, 3000)] + [(50, "dé", 1, "", 1), (51, "", 2, "ü\n", 3)]
    rows += [(None, "fr", 4, "no id", 4), (60, "fr", 4, "same", 4), (60, "fr", 4, "same", 4), (-3, "fr", 0, "x" * 99_999, 0)]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(6)
    out = verified_manifest(table, COLUMNS, "lang", "doc_id", {"n_chars": "n_chars_now"}, levels)
    assert found(out) == plain(rows)


def test_few_rows(spark):
    one = [(1, "en", 2, "ab", 2)]
    table = spark.createDataFrame([(*one[0], "", "")], SCHEMA)
    assert found(verified_manifest(table, COLUMNS, "lang", "doc_id")) == plain(one)
    assert verified_manifest(table.limit(0), COLUMNS, "lang", "doc_id").count() == 0


def test_a_proof_leads_to_the_root_only_from_its_own_leaf():
    nodes = [parent(bytes([i])) for i in range(11)]
    levels = climb(nodes, None)
    for i, node in enumerate(nodes):
        assert fold(node, proof(levels, i)) == levels[-1][0]
        assert fold(nodes[i - 1], proof(levels, i)) != levels[-1][0]

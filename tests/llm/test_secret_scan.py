"""Secret scans against regular expressions; every credential here is made up for the test."""

import random
import re

from peerscope.llm.secret_scan import KINDS, corpus_secrets, find_secrets, redact

SCHEMA = "doc_id long, text string, secrets string, kind string"
ASSIGN = re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)


def known(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def some_texts():
    rng = random.Random(4)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [" ".join(rng.choices(["the", "walk", "internationalisation", "getUserNameFromDatabase",
                                   "2024-01-01-0000000001", "x" * 30, "éa𝒳"], k=40)) for _ in range(60)]
    keys = ["".join(rng.choices(base64, k=rng.randrange(36, 70))) for _ in range(30)]
    texts += [f"{t} {k} end" for t, k in zip(texts, keys)]
    texts += ['Token = "abc" token=token: abcdefghij', "api_key:'12345678' APIKEY=1234567",
              "é𝒳 password=" + "a" * 12, "AKIA" + "B2" * 7 + " AKIAAKIA123", "AKIA1234",
              "0123456789abcdef" * 3 + "g" + "f" * 31, "secret==longenough=", "secret= \tlongenough"]
    return texts, keys


def test_known_shapes_and_random_strings(spark):
    texts, keys = some_texts()
    rows = [(i, t, "old", None) for i, t in enumerate(texts)]
    rows += [(None, None, None, None), (900, "", None, None), (901, "word " * 100_000, None, None),
             (0, texts[0], "old", None)]
    out = find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    caught = 0
    for r in out:
        spans = [tuple(s) for s in r.secrets]
        assert [s for s in spans if s[1] < 3] == known(r.text or "")
        found = [r.text[s[0]:s[2]] for s in spans if KINDS[s[1]] == "random"]
        assert all(f in keys for f in found)
        caught += len(found)
    assert caught >= 27


def test_redaction_leaves_the_rest(spark):
    rows = [(1, "é token=abcdefgh12 and AKIA" + "Q7" * 8 + ".", "", ""), (2, "plain", "", ""), (3, None, "", "")]
    out = redact(find_secrets(spark.createDataFrame(rows, SCHEMA)))
    assert out.columns == ["doc_id", "text", "kind"]
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["é [secret] and [secret].", "plain", None]


def test_empty_table_and_corpus(spark, small):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in corpus_secrets(spark, small).collect():
        spans = known(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert [s for s in r.spans.split(",") if s and s[:6] != "random"] == [
            f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]

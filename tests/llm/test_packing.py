"""Packing against direct tokenization and an exact round trip."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerscope.llm.packing import (CachedEncoder, binary_pieces, pack_documents, packed_corpus,
                                   shared_encoder, write_buckets)

SCHEMA = "doc_id long, text string, length long, bucket string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_are_powers_of_two_and_gapless():
    for tokens in range(1, 200):
        at = 0
        for start, length in binary_pieces(tokens, 32):
            assert start == at and length & (length - 1) == 0 and length <= 32
            at += length
        assert at == tokens


def test_cached_ids_equal_direct_ids(path):
    direct = Tokenizer.from_file(path)
    texts = ["", " ", "a", "  a", "a  b", "a   b", "a \n b", "a\n\n b", "x \n", "it's  ", "ends ",
             "tabs\t\tx \t y", "café    x", "a  b", "1 22  333", "a <|endoftext|> b",
             "z" * 300 + " y", "\r\n \r\nq", "\x1c \x1cq", "你好 世界", "<|endoftext|>", "a\n <|endoftext|>b",
             "end.\nIt's, so-called \"9.5%\"...\nyes\n\nno \nx \t\ny", "e\u0301, x² —, ½!", "a\u00a0,\n\u00a0b", "\n.\n"]
    encoder = CachedEncoder(path, most=8)
    for text in texts * 2:
        want = direct.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab Z9\n\t.,'s-é²ٓ\u00a0\x1c世"), max_size=30))
def test_ids_of_any_text(path, text):
    encoder = shared_encoder(path)
    got = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_with_odd_rows(spark, path):
    texts = {1: "some words here " * 40, 2: None, 3: "", 4: "one", 5: "long " * 30_000}
    rows = [(k, v, 7, "x") for k, v in texts.items()] + [(None, "lost id", 1, "y"), (4, "one", 7, "x")]
    out = pack_documents(spark.createDataFrame(rows, SCHEMA), path, longest=64).collect()
    assert len({r.sequence_id for r in out}) == len(out)
    assert all(r.offset == 0 and r.length == 1 << r.bucket <= 64 for r in out)
    assert len({r.bucket for r in out if r.sequence_id >> 59 == 6}) == 1
    tokenizer = Tokenizer.from_file(path)
    for doc, text in texts.items():
        pieces = sorted((r.start, r.ids) for r in out if r.doc_id == doc)
        ids = np.frombuffer(b"".join(i for _, i in dict(pieces).items()), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    tokens = next(r.doc_tokens for r in out if r.doc_id == 4)
    assert sum(r.doc_id == 4 for r in out) == 2 * len(binary_pieces(tokens, 64))
    assert any(r.doc_id is None for r in out)


def test_empty_table(spark, path):
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_buckets_are_folders(spark, path, tmp_path):
    rows = [(i, "word " * (i % 50), 1, "") for i in range(400)]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(20), path)
    write_buckets(packed, f"{tmp_path}/packed")
    assert spark.read.parquet(f"{tmp_path}/packed").count() == packed.count()
    assert all(len(list(p.glob("*.parquet"))) == 1 for p in (tmp_path / "packed").glob("bucket=*"))


def test_corpus_ids_are_those_of_the_tokenizer(spark, small, path):
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
           for i, t in texts.items()}
    for r in packed_corpus(spark, small).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())


def test_corpus_keeps_every_token(spark, small):
    rows = packed_corpus(spark, small).groupBy("doc_id").agg(
        {"length": "sum", "doc_tokens": "max"}).collect()
    assert len(rows) == 200 and all(r["sum(length)"] == r["max(doc_tokens)"] for r in rows)

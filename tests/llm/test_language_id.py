"""Language identification: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from peerscope.llm.language_id import corpus_languages, identify_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = corpus_languages(spark, medium).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(i, "the house and the garden " * 3, "en", "", "") for i in range(20)]
    rows += [(50 + i, "das Haus und der Garten " * 3, "de", "", "") for i in range(20)]
    rows += [(100 + i, "la casa y el jardín " * 3, "es", "", "") for i in range(20)]
    rows += [(200, None, "en", "", ""), (201, "", "en", "", ""), (202, " 12 + 34 !", None, "", ""),
             (203, "das Haus", None, "", ""), (None, "the garden", None, "", ""), (203, "das Haus", None, "", ""),
             (204, "el jardín y la casa " * 20_000, None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = identify_languages(docs, F.lit(True)).collect()
    assert len(out) == len(rows)
    found = {r.doc_id: (r.lang_pred, r.score) for r in out}
    assert found[200] == found[201] == found[202] == ("und", 0.0)
    assert [found[i][0] for i in (203, None, 204, 3, 55, 101)] == ["de", "en", "es", "en", "de", "es"]
    nothing = identify_languages(docs, F.lit(False)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0

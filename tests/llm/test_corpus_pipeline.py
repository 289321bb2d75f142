"""The pipeline's stages on small built rows: what goes, what stays, and odd rows."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, _taken int"


def document(i):
    # Invented words; "zorg" stands for an abusive word.
    return " ".join(f"w{(i * 37 + k * k) % 997}" for k in range(60)) + (" zorg zorg" if i % 5 == 0 else "")


@pytest.fixture(scope="module")
def root(spark, scratch):
    path = f"{scratch}/pipeline"
    texts = {i: document(i) for i in range(1, 121)}
    texts[200] = texts[3]
    texts[201] = texts[4] + " token=abcdefgh1234"  # made up for the test
    rows = [(i, t, "en", f"s{i % 3}", len(t), "", 0) for i, t in texts.items()]
    rows += [(300, None, None, None, None, None, None), (301, "", "en", "s1", 0, "", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1, 101)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_take_effect(spark, root, scratch):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{scratch}/stages/{i}")
        docs = spark.read.parquet(f"{scratch}/stages/{i}")
        kept[name] = docs.collect()
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    clean = {r.doc_id for r in kept["toxicity"]}
    assert clean | {300, 301} == {i for i in [*range(1, 121), 201, 300, 301] if i % 5 or i == 300} | {200}
    ids = {r.doc_id for r in kept["near duplicates"]}
    assert 3 in ids and 200 not in ids and len({300, 301} & ids) == 1 and len(ids) >= len(clean) - 4
    masked = {r.doc_id: r.text for r in kept["secrets"]}
    assert set(masked) == ids and all("abcdefgh1234" not in (t or "") for t in masked.values())
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    assert abs(words(kept["source mix"]) - words(kept["secrets"])) <= 5
    assert kept["packing"] and {r.doc_id for r in kept["packing"]} == {r.doc_id for r in kept["source mix"]}


def test_run_over_an_empty_table(spark, scratch):
    path = f"{scratch}/nothing"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0

"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate class stays, secrets are masked, sources
are mixed to their weights, and what is left is packed. Each stage works on all that the stage
before it kept; stages are written as Parquet in between.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import free_name, read_table
from peerscope.llm.mixing import mix_documents, mixed_texts, word_count
from peerscope.llm.packing import pack_documents
from peerscope.llm.secret_scan import find_secrets, redact
from peerscope.llm.simhash_dedup import near_duplicates
from peerscope.llm.toxicity import score_toxicity
from peerscope.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network finds clean."""
    score = free_name(docs, "toxicity")
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True), column=score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class. Rows without an id can't
    be told apart and stay."""
    classes = near_duplicates(docs, shingle=4, bits=4)
    dropped = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = free_name(docs, "secrets")
    masked = redact(find_secrets(docs, column=found), column=found)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources weighing 1, 2 and 3 in turn: documents repeat as often as the mix takes
    them, and the one at a source's cut ends there."""
    mixed = mix_documents(docs, word_count(), (1.0, 2.0, 3.0))
    return mixed_texts(docs, mixed).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens. ``TOKENIZER_DIR`` names the tokenizer's folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("secrets", mask_secrets), ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Each is written to the shared checkpoint folder, and removed
    once the next one is there."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{i - 1}")
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
    return docs

"""Stat tables kept in buckets of one row key, so that merging them moves no rows.

A row's key is a hash of its natural key, in which missing values count. All tables are dealt by it
into the same number of buckets and sorted within them: rows of one player-season lie in the same
bucket of every table, and each task merges its own buckets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.preset import KEY

ROW_KEY = "row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with the hash of its natural key in front."""
    key = F.sha2(F.to_json(F.struct(*KEY), {"ignoreNullFields": "false"}), 256)
    return df.select(key.alias(ROW_KEY), "*")


def write_buckets(tables: Mapping[str, DataFrame], out: str, name: str, buckets: int = 64) -> None:
    """Write tables under ``out`` as ``<name>_<table>`` of the session's catalog. For one file in
    each bucket, rows are dealt to the buckets first."""
    for table, df in tables.items():
        (with_row_key(df).repartition(buckets, ROW_KEY).write.mode("overwrite")
         .bucketBy(buckets, ROW_KEY).sortBy(ROW_KEY).option("path", f"{out}/{table}")
         .saveAsTable(f"{name}_{table}"))


def read_buckets(spark: SparkSession, name: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    return {table: spark.table(f"{name}_{table}") for table in tables}

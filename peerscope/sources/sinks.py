"""Sinks: whole-table Parquet writes and headed CSV exports that read back losslessly.

Every write is one distributed job with Spark's commit protocol, so a reader never
sees a half-written table: files appear only when the job commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: CSV options for exports: header row, '"' as quote and escape, white space kept as is. A
#: missing value is written as nothing and an empty text as ``""``.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: What a reader takes an empty field without quotes for. As no text holds it, empty texts and
#: missing values stay apart.
NOTHING = "\x00"


class ExportMismatch(RuntimeError):
    """An export read back differs from what was written."""


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite", gather: bool = True) -> None:
    """Write ``df`` as Parquet, replacing what the path held (optionally partitioned).

    Before a partitioned write rows are gathered by partition, so that a small partition gets
    one file instead of one from every task; a large one is split over several tasks. Without
    ``gather`` rows stay where they are, which suits a few large partitions."""
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_and_read_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                           gather: bool = True) -> DataFrame:
    """Write, then return the written table (columns in ``df``'s order).

    Reading back cuts the lineage: consumers scan the stored table instead of
    recomputing the plan.
    """
    write_parquet(df, path, partition_by, gather=gather)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_parquet`` with its schema.

    The schema also types the partition columns, so a partition value such as season
    ``0809`` stays text instead of being inferred as a number.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder with the export options."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with its declared schema."""
    # multiLine: values may hold line breaks.
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", NOTHING)
            .option("emptyValue", "").option("mode", "FAILFAST").option("multiLine", "true").csv(path))


def contents(df: DataFrame) -> Row:
    """Row count and a checksum of all values of all rows, whatever their order."""
    values = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*values, *[v.isNull() for v in values])  # a hash alone skips missing values
    return df.agg(F.count("*").alias("rows"), F.bit_xor(row).alias("xor"),
                  F.sum(row.cast("decimal(38,0)")).alias("sum")).first()


def check_csv(spark: SparkSession, path: str, schema: T.StructType, written: Row) -> int:
    """Rows of a CSV folder; ``ExportMismatch`` unless its ``contents`` are those ``written``."""
    back = contents(read_csv(spark, path, schema))
    if back != written:
        raise ExportMismatch(f"{path}: {back.rows} rows read back differ from the {written.rows} written")
    return back.rows


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as CSV and return it read back with ``df``'s schema, all values equal."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def export_bundle(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each named table as a CSV folder under ``out_dir`` and report
    ``(mart, rows, rows_read_back)``. A value that reads back differently fails the export."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        written = contents(df)
        write_csv(df, path)
        rows.append((name, written.rows, check_csv(spark, path, df.schema, written)))
    return spark.createDataFrame(rows, "mart string, rows bigint, rows_read_back bigint")

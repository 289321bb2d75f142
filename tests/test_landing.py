"""Landed files in every layout, and values at the edge of what the parsers take."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peerscope.functions.columns import parse_decimal_text
from peerscope.operators.quality import null_profile, refetch_conflict_report, whole_number_text
from peerscope.sources.sinks import csv_round_trip
from peerscope.sources.stat_tables import SchemaMismatch, read_stat_table, table_location, unchecked_files


@pytest.mark.parametrize("drifted", ["standard.parquet", "standard-2.parquet"])
def test_a_file_with_another_column_fails(spark, small, tmp_path, drifted):
    table = pq.read_table(f"{small}/standard.parquet")
    for name in ("standard.parquet", "standard-2.parquet"):
        more = table.append_column("extra", pa.nulls(table.num_rows, pa.int64())) if name == drifted else table
        pq.write_table(more, tmp_path / name)
    with pytest.raises(SchemaMismatch):
        read_stat_table(spark, str(tmp_path), "standard")


@pytest.mark.parametrize("column", ["league", "playing_time_min", "playing_time_mp", "performance_gls", "fetched_at"])
def test_a_file_without_a_column_fails_wherever_it_sorts(spark, small, tmp_path, column):
    table = pq.read_table(f"{small}/standard.parquet")
    for name in ("standard-1.parquet", "standard-2.parquet", "standard-3.parquet"):
        pq.write_table(table, tmp_path / name)
    assert read_stat_table(spark, str(tmp_path), "standard").count() == 3 * table.num_rows
    pq.write_table(table.drop_columns([column]), tmp_path / "standard-3.parquet")
    with pytest.raises(SchemaMismatch):
        read_stat_table(spark, str(tmp_path), "standard")


def test_only_new_and_changed_files_are_checked_again(spark, small, tmp_path):
    table = pq.read_table(f"{small}/standard.parquet")
    root, record = str(tmp_path / "in"), str(tmp_path / "record")
    (tmp_path / "in").mkdir()

    def land(name, rows):
        pq.write_table(rows, f"{root}/{name}")

    def unchecked():
        files = unchecked_files(spark, table_location(root, "standard"), record)
        return sorted(f.path.rsplit("/", 1)[1] for f in files.collect())

    def read():
        return read_stat_table(spark, root, "standard", record=record).count()

    land("standard-1.parquet", table.slice(0, 50))
    land("standard-2.parquet", table.slice(50, 50))
    assert unchecked() == ["standard-1.parquet", "standard-2.parquet"]
    assert read() == 100 and unchecked() == []
    land("standard-2.parquet", table.slice(50, 60))
    land("standard-3.parquet", table.slice(0, 7))
    assert unchecked() == ["standard-2.parquet", "standard-3.parquet"]
    assert read() == 117 and unchecked() == [] and read() == 117
    for drifted in (table.drop_columns(["league"]), table.append_column("extra", table["season"])):
        land("standard-4.parquet", drifted)
        for _ in range(2):
            with pytest.raises(SchemaMismatch):
                read()
        assert unchecked() == ["standard-4.parquet"]


def test_numbers_too_large_or_incomplete_are_missing(spark):
    rows = spark.createDataFrame([(t,) for t in ("12", "1.5", ".5", "5.", "9" * 20, "9" * 60)], "t string")
    got = rows.select(parse_decimal_text("t").try_cast("bigint"), whole_number_text("t")).collect()
    assert [tuple(r) for r in got] == [(12, 12), (1, None), (None, None), (None, None), (None, None), (None, None)]
    keys = rows.select(F.lit("k").alias("k"), F.lit(1).alias("fetched_at"), F.col("t").alias("playing_time_min"))
    assert refetch_conflict_report(keys, ["k"]).count() == 0


def test_empty_table_has_a_null_profile(spark):
    row = null_profile({"t": spark.createDataFrame([], "a double")}).first()
    assert (row["rows"], row["null_count"], row["null_share"]) == (0, 0, None)


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [("a\nb", 1), ('say "x",\r\nthen', 2), ("plain", None)]
    back = csv_round_trip(spark.createDataFrame(rows, "t string, n int"), str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)

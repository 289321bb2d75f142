"""Declared schemas and readers for the landed stat tables and configuration tables.

Each stat table is one landed fetch log: one row per player, team, league and
season per fetch. Reads use a declared schema, so a drifted file fails loudly
instead of silently producing NULL columns, and filters on league and season reach
the Parquet scan. Tables written partitioned by league and season are read with
``sinks.read_parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.preset import STAT_TABLES

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

_LEADING = [("league", _S), ("season", _S), ("team", _S), ("player", _S), ("nation", _S),
            ("born", _L)]
_SIDE_LEADING = _LEADING + [("pos", _S), ("age", _S), ("playing_time_90s", _D)]


def _doubles(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, _D) for n in names]


# Own columns of each stat table, in file order (all doubles unless noted).
_TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "standard": _LEADING + [
        ("pos", _S), ("age", _S), ("playing_time_mp", _L), ("playing_time_starts", _L),
        ("playing_time_min", _S), ("playing_time_90s", _D)] + _doubles(
        "performance_gls", "performance_ast", "performance_g_plus_a", "performance_pk",
        "performance_crdy", "performance_crdr", "expected_xg", "expected_npxg",
        "expected_xag", "progression_prgc", "progression_prgp", "progression_prgr",
        "per_90_minutes_gls", "per_90_minutes_ast", "per_90_minutes_xg",
        "per_90_minutes_npxg"),
    "passing": _SIDE_LEADING + _doubles(
        "total_cmp", "total_att", "total_cmppct", "total_totdist", "total_prgdist",
        "short_cmppct", "medium_cmppct", "long_cmp", "long_att", "long_cmppct", "ast", "xag",
        "expected_xa", "kp", "final_third", "ppa", "crspa", "prgp"),
    "defense": _SIDE_LEADING + _doubles(
        "tackles_tkl", "tackles_tklw", "challenges_tkl", "blocks_blocks", "interceptions",
        "tkl_plus_int", "clr", "err"),
    "possession": _SIDE_LEADING + _doubles(
        "touches_touches", "take_ons_att", "take_ons_succ", "take_ons_succpct",
        "carries_carries", "carries_prgc", "carries_cpa", "carries_mis", "carries_dis",
        "receiving_prgr"),
    "goal_shot_creation": _SIDE_LEADING + _doubles("sca_sca", "sca_sca90", "gca_gca", "gca_gca90"),
    "misc": _SIDE_LEADING + _doubles(
        "performance_crdy", "performance_fls", "performance_fld", "performance_off",
        "performance_crs", "performance_recov", "aerial_duels_won", "aerial_duels_lost",
        "aerial_duels_wonpct"),
    "shooting": _SIDE_LEADING + _doubles(
        "standard_gls", "standard_sh", "standard_sot", "standard_sotpct", "standard_dist",
        "expected_xg", "expected_npxg"),
    "playing_time": _SIDE_LEADING + _doubles(
        "playing_time_mp", "playing_time_min", "playing_time_mn_per_mp", "starts_starts",
        "team_success_ong", "team_success_onga", "team_success_plus_minus"),
}

STAT_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(c, t, True) for c, t in cols + [("fetched_at", _TS)]])
    for name, cols in _TABLE_COLUMNS.items()
}

ROLE_SPECS_SCHEMA = T.StructType([
    T.StructField("role_id", _S), T.StructField("role_name", _S),
    T.StructField("position_bucket", _S),
    T.StructField("must_have", T.ArrayType(T.StructType([
        T.StructField("metric", _S), T.StructField("min_value", _D)]))),
    T.StructField("weights", T.ArrayType(T.StructType([
        T.StructField("weight_key", _S), T.StructField("weight", _D)]))),
    T.StructField("negative_keys", T.ArrayType(_S)),
    T.StructField("similarity_features", T.ArrayType(_S)),
    T.StructField("similarity_inverted", T.ArrayType(_S)),
    T.StructField("subscores", T.ArrayType(T.StructType([
        T.StructField("subscore", _S), T.StructField("metric", _S),
        T.StructField("inverted", T.BooleanType())]))),
    T.StructField("evidence_metrics", T.ArrayType(_S)),
])

#: What a column reads as where its file lacks it, in SQL. Landed rows never hold these values.
_NO_COLUMN = {_S: "'\x01'", _D: "CAST(-1.7976931348623157E308 AS DOUBLE)",
              _L: "-9223372036854775807L", _TS: "TIMESTAMP '0001-01-01 00:00:00'"}

METRIC_ALIASES_SCHEMA = T.StructType([T.StructField("weight_key", _S),
                                      T.StructField("metric", _S)])


#: What is remembered of a landed file whose columns were found right.
CHECKED_SCHEMA = T.StructType([T.StructField("path", _S), T.StructField("length", _L),
                               T.StructField("modificationTime", _TS)])


class SchemaMismatch(ValueError):
    """A landed file's columns or types differ from the declared schema."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_location(root: str, name: str) -> str:
    """Pattern for everything that landed for table ``name``: ``<name>.parquet`` (a file or
    a folder of part files) and parts landed beside it as ``<name>-*.parquet``. Batch
    reads and streams both use it, so they see the same rows."""
    return f"{root.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        # Parquet written without a time zone reads as TIMESTAMP_NTZ; the wall-clock
        # value is the same, so both spellings are accepted for a declared timestamp.
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found.simpleString() == declared.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has exactly the declared columns and types."""
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaMismatch(f"{what}: columns {[n for n, _ in got]} differ from the declared "
                             f"{[n for n, _ in want]}")
    bad = [(n, g.simpleString(), w.simpleString())
           for (n, g), (_, w) in zip(got, want) if not _same_type(g, w)]
    if bad:
        raise SchemaMismatch(f"{what}: column types differ from the declared schema: {bad}")


def check_all_columns(spark: SparkSession, declared: T.StructType, *paths: str) -> None:
    """Raise ``SchemaMismatch`` if a file under ``paths`` lacks a declared column.

    Merged schemas hide that, as other files have the column. So each column gets a default
    that no row holds, and files are searched for it. Their footers' value ranges rule out whole
    files, whose rows aren't read."""
    marked = T.StructType([T.StructField(f.name, f.dataType, True,
                                         {"EXISTS_DEFAULT": _NO_COLUMN[f.dataType]})
                           for f in declared.fields])
    lacks = reduce(or_, [F.col(f.name) == F.expr(_NO_COLUMN[f.dataType]) for f in declared.fields])
    found = (spark.read.schema(marked).parquet(*paths).where(lacks)
             .select("_metadata.file_path").first())
    if found:
        raise SchemaMismatch(f"{found.file_path} lacks a declared column")


def unchecked_files(spark: SparkSession, path: str, record: str) -> DataFrame:
    """Path, size and time of the files under ``path`` that ``record`` doesn't list as they are now.
    The files themselves are not opened."""
    files = spark.read.format("binaryFile").load(path).select(*CHECKED_SCHEMA.fieldNames())
    if not path_exists(spark, record):
        return files
    known = spark.read.schema(CHECKED_SCHEMA).parquet(record)
    return files.join(known, CHECKED_SCHEMA.fieldNames(), "left_anti")


def check_files(spark: SparkSession, declared: T.StructType, path: str, record: str | None = None) -> None:
    """Raise ``SchemaMismatch`` unless every file under ``path`` has exactly the declared columns.

    ``record``, a folder, lists files found right before, and is added to. Only files that are new or
    have changed since are opened; a file that fails isn't recorded, so it fails again."""
    paths, fresh = [path], []
    if record is not None:
        fresh = unchecked_files(spark, path, record).collect()
        if not fresh:
            return
        paths = [f.path for f in fresh]
    check_schema(spark.read.option("mergeSchema", "true").parquet(*paths).schema, declared, path)
    if len(spark.read.schema(declared).parquet(*paths).inputFiles()) > 1:
        check_all_columns(spark, declared, *paths)
    if record is not None:
        spark.createDataFrame(fresh, CHECKED_SCHEMA).coalesce(1).write.mode("append").parquet(record)


def _in_list(column: str, values: Iterable[str] | None) -> Column | None:
    if values is None:
        return None
    return F.col(column).isin(list(values))


def read_stat_table(spark: SparkSession, root: str, name: str,
                    leagues: Sequence[str] | None = None,
                    seasons: Sequence[str] | None = None,
                    validate: bool = True, record: str | None = None) -> DataFrame:
    """Read one landed stat table with its declared schema.

    ``leagues`` and ``seasons`` narrow the read; the filter is pushed to the scan.
    With ``validate`` the files' own schemas, merged over all files (footer metadata only,
    read as a distributed job), must match the declared one, and no file may lack a column.
    With ``record``, a folder that remembers checked files, later reads check only what is new.
    """
    if name not in STAT_SCHEMAS:
        raise KeyError(f"unknown stat table {name!r}")
    path = table_location(root, name)
    declared = STAT_SCHEMAS[name]
    if validate:
        check_files(spark, declared, path, record)
    df = spark.read.schema(declared).parquet(path)
    for cond in (_in_list("league", leagues), _in_list("season", seasons)):
        if cond is not None:
            df = df.where(cond)
    return df


def read_stat_bundle(spark: SparkSession, root: str, tables: Sequence[str] = STAT_TABLES,
                     leagues: Sequence[str] | None = None,
                     seasons: Sequence[str] | None = None,
                     record: str | None = None) -> dict[str, DataFrame]:
    """Read the stat tables for chosen leagues and seasons as ``{name: DataFrame}``. ``record`` is a
    folder that remembers checked files, with a part for each table."""
    return {t: read_stat_table(spark, root, t, leagues, seasons, record=record and f"{record}/{t}")
            for t in tables}


def read_role_specs(spark: SparkSession, root: str) -> DataFrame:
    path = table_location(root, "role_specs")
    return spark.read.schema(ROLE_SPECS_SCHEMA).parquet(path)


def read_metric_aliases(spark: SparkSession, root: str) -> DataFrame:
    path = table_location(root, "metric_aliases")
    return spark.read.schema(METRIC_ALIASES_SCHEMA).parquet(path)

"""Conforming landed tables: header flattening, column dedupe, latest fetch, merge.

Deduplication and the bundle merge are aggregations, not windows: the kept row per
key is chosen with a ``min`` over an ordering struct, which Spark partially
aggregates on the map side. A key that holds a third of all rows is therefore
collapsed before the shuffle instead of being sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.functions.columns import first_by_order
from peerscope.preset import KEY, SIDE_TABLE_REPEATS


# ---------------------------------------------------------------------------
# Column names
# ---------------------------------------------------------------------------

def flatten_header_name(levels: Sequence[object]) -> str:
    """Flatten one multi-level header into a single name.

    Levels are trimmed; empty levels and ``nan`` levels are skipped; the rest are
    joined with ``_`` and outer ``_`` removed. Then spaces become ``_`` and ``%``
    becomes ``pct``; case is kept. ``("Total", "Cmp%")`` gives ``Total_Cmppct``.
    """
    kept = []
    for level in levels:
        if level is None or (isinstance(level, float) and math.isnan(level)):
            continue
        text = str(level).strip()
        if not text or text.lower() == "nan":
            continue
        kept.append(text)
    name = "_".join(kept).strip("_")
    return name.replace(" ", "_").replace("%", "pct")


def flatten_headers(df: DataFrame, separator: str | None = None) -> DataFrame:
    """Flatten a table's multi-level headers into single column names.

    Two header shapes are handled: nested struct columns (``Playing Time`` holding
    ``Min``), and flat names that encode levels with ``separator``. The result is
    one projection; no data moves.
    """
    cols: list[Column] = []

    def walk(prefix: tuple[str, ...], dtype, path: str) -> None:
        from pyspark.sql.types import StructType
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + (f.name,), f.dataType, f"{path}.`{f.name}`")
        else:
            cols.append(F.col(path).alias(flatten_header_name(prefix)))

    for field in df.schema.fields:
        levels = tuple(field.name.split(separator)) if separator else (field.name,)
        walk(levels, field.dataType, f"`{field.name}`")
    return df.select(*cols)


def dedupe_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the first of several columns that share one name.

    Returns the table and a report with a row for each column left out: its name, the positions
    (from 0) of the column kept and of the one dropped, and in how many rows the two differ. Works
    by position, so it also handles the ambiguous names a join leaves behind.
    """
    first_seen: dict[str, int] = {}
    dropped: list[tuple[str, int, int]] = []
    for i, name in enumerate(df.columns):
        if first_seen.setdefault(name, i) != i:
            dropped.append((name, first_seen[name], i))
    positional = df.toDF(*[f"_pos{i}" for i in range(len(df.columns))])
    kept = positional.select(*[F.col(f"_pos{i}").alias(n) for n, i in first_seen.items()])
    differ = [F.count_if(~F.col(f"_pos{k}").eqNullSafe(F.col(f"_pos{d}"))) for _, k, d in dropped]
    report = positional.agg(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("kept_position"),
                 F.lit(d).alias("dropped_position"), rows.alias("rows_differ"))
        for (n, k, d), rows in zip(dropped, differ, strict=True)])
        .cast("array<struct<column_name:string,kept_position:int,dropped_position:int,rows_differ:bigint>>")
        .alias("_dropped"))
    return kept, report.select(F.inline("_dropped"))


def prefix_columns(df: DataFrame, prefix: str, key: Sequence[str] = KEY,
                   drop: Sequence[str] = SIDE_TABLE_REPEATS) -> DataFrame:
    """Drop the columns a side table repeats and rename the rest to ``<prefix>__<col>``."""
    keep = [c for c in df.columns if c not in drop]
    return df.select(*[F.col(c) if c in key else F.col(c).alias(f"{prefix}__{c}") for c in keep])


def select_existing(df: DataFrame, wanted: Sequence[str], prefixes: Sequence[str] = ()) -> DataFrame:
    """Project the wanted names and all columns starting with ``prefixes`` that exist,
    each once, in the order asked for."""
    out: list[str] = []
    for name in wanted:
        if name in df.columns and name not in out:
            out.append(name)
    for p in prefixes:
        for name in df.columns:
            if name.startswith(p) and name not in out:
                out.append(name)
    return df.select(*out)


# ---------------------------------------------------------------------------
# Latest fetch per key
# ---------------------------------------------------------------------------

def _latest_order(ts: str) -> list[Column]:
    # Greatest fetch time first; a NULL time loses to any real one.
    return [F.col(ts).isNull(), -F.unix_micros(F.col(ts))]


def latest_row_struct(df: DataFrame, key: Sequence[str] = KEY, ts: str = "fetched_at") -> Column:
    """Aggregate picking a key's most recent fetch.

    Ties on the fetch time keep the row that sorts first over all columns in table
    order, NULLs first. The struct holds every non-key column under its own name.
    """
    payload = [c for c in df.columns if c not in key]
    return first_by_order(_latest_order(ts), payload)


def dedupe_latest_fetch(df: DataFrame, key: Sequence[str] = KEY, ts: str = "fetched_at",
                        also: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep one row per natural key: the most recent fetch, all columns unchanged.

    NULL key values group together and text is compared exactly. Exact repeats
    collapse to one row. The output keeps the input's column order; ``also`` adds
    aggregates over all rows of the key, by name, behind them.
    """
    also = also or {}
    payload = [c for c in df.columns if c not in key]
    kept = df.groupBy(*key).agg(latest_row_struct(df, key, ts).alias("_row"),
                                *[value.alias(name) for name, value in also.items()])
    return kept.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c)
                         for c in df.columns if c in key or c in payload], *also)


def row_versions(df: DataFrame, key: Sequence[str] = KEY, ts: str = "fetched_at") -> DataFrame:
    """Every version of each key's row, with ``version`` (from 1), ``valid_from``, ``valid_to`` (None
    for the latest) and ``changed_columns``, joined with ``|``.

    Fetches in a row that agree in all columns but ``ts`` are one version; a value that changes
    back begins a new one. Of several rows with one fetch time, the one that
    ``dedupe_latest_fetch`` keeps counts, so the versions valid at any time are what it would have
    given then. Repeats are dropped before the shuffle; a window then holds one row a fetch.
    """
    values = [c for c in df.columns if c not in (*key, ts)]
    fetches = df.groupBy(*key, ts).agg(F.min(F.struct(*values)).alias("_now"))
    order = Window.partitionBy(*key).orderBy(ts)
    differ = F.array_compact(F.array(*[
        F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]))
    starts = fetches.withColumn("_before", F.lag("_now").over(order)) \
                    .where(~F.col("_now").eqNullSafe(F.col("_before")))
    return starts.select(
        *key, F.row_number().over(order).cast("bigint").alias("version"), F.col(ts).alias("valid_from"),
        F.lead(ts).over(order).alias("valid_to"), "_now.*",
        # Last: with columns behind it, the optimiser's work would double for each of them.
        F.when(F.col("_before").isNotNull(), F.array_join(differ, "|")).alias("changed_columns"))


def merge_bundle(bundle: Mapping[str, DataFrame], driving: str = "standard",
                 key: Sequence[str] = KEY, ts: str = "fetched_at",
                 repeats: Sequence[str] = SIDE_TABLE_REPEATS) -> DataFrame:
    """Dedupe every table to its latest fetch and left-join the side tables onto
    the driving table, one to one on the null-safe natural key.

    Side-table columns are renamed ``<table>__<col>`` (minus the columns they repeat
    from the driving table). Instead of eight dedupe shuffles and seven joins, the
    tables are stacked and grouped once on the key; each table's latest row is a
    per-table ``min`` aggregate. Keys absent from the driving table are dropped, which
    is what the left join does.
    """
    if driving not in bundle:
        raise KeyError(f"the bundle has no driving table {driving!r}")
    parts = []
    for name, df in bundle.items():
        parts.append(df.select(*key, row_struct(df, key, ts).alias(f"_t_{name}")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    merged = stacked.groupBy(*key).agg(*[F.min(f"_t_{n}").alias(f"_t_{n}") for n in bundle])
    merged = merged.where(F.col(f"_t_{driving}").isNotNull())
    out: list[Column] = [F.col(c) for c in key]
    for name, df in bundle.items():
        for c in df.columns:
            if c in key:
                continue
            if name == driving:
                out.append(F.col(f"_t_{name}.{c}").alias(c))
            elif c not in repeats:
                out.append(F.col(f"_t_{name}.{c}").alias(f"{name}__{c}"))
    return merged.select(*out)


def merge_keyed(bundle: Mapping[str, DataFrame], key: str, driving: str = "standard",
                repeats: Sequence[str] = SIDE_TABLE_REPEATS) -> DataFrame:
    """As ``merge_bundle``, for tables that also have one never-missing column ``key`` with the same
    meaning as the natural key. Tables in buckets by that column are merged without a shuffle."""
    rows = {name: dedupe_latest_fetch(df, (key,)) for name, df in bundle.items()}
    merged = rows.pop(driving)
    for name, df in rows.items():
        merged = merged.join(prefix_columns(df, name, (key,), (*KEY, *repeats)), key, "left")
    return merged.drop(key)


def row_struct(df: DataFrame, key: Sequence[str] = KEY, ts: str = "fetched_at") -> Column:
    """A row's non-key columns as a struct whose minimum per key is the latest fetch."""
    payload = [c for c in df.columns if c not in key]
    order = _latest_order(ts)
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])

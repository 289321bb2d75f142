"""Data-quality reports over the landed stat tables.

All reports are aggregations keyed by the natural key or by league-season; NULL
key values group together and text is compared exactly (case, white space and
Unicode form matter). Each report is built per table and the tables are stacked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.functions.columns import null_safe_join_condition, parse_decimal_text
from peerscope.operators.conform import dedupe_latest_fetch, merge_bundle
from peerscope.preset import COMBINED_LEAGUE, IDENTITY, KEY, SIDE_TABLE_REPEATS
from peerscope.session import cut_lineage


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_struct(cols: Sequence[str] = KEY) -> Column:
    """The natural key as one value; NULL fields compare equal in distinct counts."""
    return F.struct(*[F.col(c) for c in cols])


def duplicate_report(tables: Mapping[str, DataFrame], key: Sequence[str] = KEY,
                     ts: str = "fetched_at") -> DataFrame:
    """Per table: input rows, distinct keys, rows dedupe drops, exact repeats, re-fetched keys.

    Whole rows are grouped first (NaN equals NaN, NULL equals NULL), then keys, so
    both counts come from combining aggregations.
    """
    parts = []
    for name, df in tables.items():
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(*key).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
            F.count_distinct(F.col(ts)).alias("_fetches"))
        summary = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
            F.count(F.lit(1)).cast("bigint").alias("kept_rows"),
            F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("_distinct"),
            F.count(F.when(F.col("_fetches") > 1, 1)).cast("bigint").alias("refetch_keys"))
        parts.append(summary.select(
            F.lit(name).alias("stat_type"), "input_rows", "kept_rows",
            (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows"),
            (F.col("input_rows") - F.col("_distinct")).alias("exact_repeat_rows"),
            "refetch_keys"))
    return _stack(parts)


def key_violations(tables: Mapping[str, DataFrame], key: Sequence[str] = KEY,
                   ts: str = "fetched_at") -> tuple[DataFrame, dict[str, Observation]]:
    """Per table, every natural key held by more than one row, with its distinct fetches.

    Also returns an observation for each table, filled by whatever action runs on the report:
    ``most_rows``, the most rows that any key has left after deduplication (None for an empty
    table). Counting them moves no rows, as deduplication has grouped the table by the same key.
    """
    parts, observed = [], {}
    for name, df in tables.items():
        latest = dedupe_latest_fetch(df, key, ts, also={
            "_rows": F.count(F.lit(1)), "_fetches": F.count_distinct(F.col(ts))})
        per_key = latest.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_left"), F.max("_rows").alias("row_count"),
            F.max("_fetches").alias("distinct_fetches"))
        observed[name] = Observation(f"keys of {name}")
        parts.append(per_key.observe(observed[name], F.max("_left").alias("most_rows"))
                     .where(F.col("row_count") > 1)
                     .select(F.lit(name).alias("stat_type"), *key, "row_count", "distinct_fetches"))
    return _stack(parts), observed


def coverage_report(standard: DataFrame) -> DataFrame:
    """Distinct league-season pairs with rows, distinct keys and distinct teams, sorted.

    The natural key contains the team, so the counts stack: rows per key, then keys
    per team, then teams per league-season. Three partial aggregations replace the
    row-tripling expand that several distinct counts in one aggregate would need.
    """
    per_key = standard.groupBy("league", "season", "team", "player", "nation", "born") \
                      .agg(F.count(F.lit(1)).alias("_rows"))
    per_team = per_key.groupBy("league", "season", "team") \
                      .agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_keys"))
    grouped = per_team.groupBy("league", "season").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_keys").cast("bigint").alias("keys"),
        F.count("team").alias("teams"))
    return grouped.orderBy("league", "season")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULL count, NaN count (float columns) and NULL share
    (missing for an empty table).

    One global aggregation per table (partial on every task), then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            aggs.append(F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"_null{i}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count(F.when(F.isnan(F.col(f"`{f.name}`")), 1)).alias(f"_nan{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"_nan{i}"))
        totals = df.agg(*aggs)
        per_column = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"_null{i}").alias("null_count"),
                     F.col(f"_nan{i}").cast("bigint").alias("nan_count"))
            for i, f in enumerate(df.schema.fields)]))
        parts.append(totals.select(F.lit(name).alias("stat_type"), F.col("_rows").alias("rows"),
                                   per_column.alias("_c"))
                           .select("stat_type", "_c.column_name", "rows", "_c.null_count",
                                   "_c.nan_count",
                                   F.try_divide("_c.null_count", "rows").alias("null_share")))
    return _stack(parts)


def keys_by_table(standard: DataFrame, sides: Mapping[str, DataFrame],
                  key: Sequence[str] = KEY) -> DataFrame:
    """Every natural key of any table, with ``_standard`` (rows in ``standard``) and ``_rows`` (rows in
    each side table, in the order of ``sides``).

    The tables are stacked and grouped once, so keys of a large table are neither joined nor copied
    to every task.
    """
    tables = [standard, *sides.values()]
    stacked = _stack([df.select(*key, F.lit(i).alias("_table")) for i, df in enumerate(tables)])
    counted = stacked.groupBy(*key).agg(
        *[F.count_if(F.col("_table") == i).alias(f"_n{i}") for i in range(len(tables))])
    return counted.select(*key, F.col("_n0").alias("_standard"),
                          F.array(*[F.col(f"_n{i}") for i in range(1, len(tables))]).alias("_rows"))


def _orphans(keys: DataFrame, names: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    held = F.array(*[F.struct(F.lit(n).alias("stat_type"), F.col("_rows")[i].alias("rows"))
                     for i, n in enumerate(names)])
    return keys.where(F.col("_standard") == 0).select(*key, F.inline(held)) \
               .where(F.col("rows") > 0).select("stat_type", *key, "rows")


def orphan_side_rows(standard: DataFrame, sides: Mapping[str, DataFrame],
                     key: Sequence[str] = KEY) -> DataFrame:
    """Side-table keys with no row in ``standard`` (the merge drops them), with row counts."""
    return _orphans(keys_by_table(standard, sides, key), list(sides), key)


def side_table_coverage(standard: DataFrame, sides: Mapping[str, DataFrame],
                        key: Sequence[str] = KEY) -> DataFrame:
    """Per side table and standard league-season: the share of standard keys it holds.

    Every (side table, league-season) pair appears, including zero coverage.
    """
    known = keys_by_table(standard, sides, key).where(F.col("_standard") > 0)
    totals = known.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("standard_keys"),
        *[F.count_if(F.col("_rows")[i] > 0).alias(f"_matched{i}") for i in range(len(sides))])
    per_table = F.array(*[F.struct(F.lit(n).alias("stat_type"), F.col(f"_matched{i}").alias("matched_keys"))
                          for i, n in enumerate(sides)])
    return totals.select("league", "season", "standard_keys", F.inline(per_table)).select(
        "stat_type", "league", "season", "standard_keys", "matched_keys",
        (F.col("standard_keys") - F.col("matched_keys")).alias("missing_keys"),
        (F.col("matched_keys") / F.col("standard_keys")).alias("coverage"))


def whole_number_text(c: str) -> Column:
    """Trimmed digits only as a whole number; anything else is NULL."""
    text = F.regexp_replace(F.col(c).cast("string"), r"(?U)^\s+|\s+$", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("decimal(38,0)").try_cast("bigint"))


def refetch_conflict_report(standard: DataFrame, key: Sequence[str] = KEY,
                            ts: str = "fetched_at", minutes_col: str = "playing_time_min") -> DataFrame:
    """Keys fetched more than once whose earliest and latest fetches disagree on minutes.

    On a tie of fetch times the greatest minutes wins, NULL lowest. NULL counts as a
    value when comparing.
    """
    minutes = whole_number_text(minutes_col)
    rows = standard.select(*key, F.col(ts).alias("_ts"), minutes.alias("_m"))
    first = F.min(F.struct(F.col("_ts").alias("t"), F.col("_m").isNull().alias("nul"),
                           (-F.col("_m")).alias("neg"), F.col("_m").alias("m")))
    last = F.max(F.struct(F.col("_ts").alias("t"), F.col("_m").isNotNull().alias("has"),
                          F.col("_m").alias("m")))
    grouped = rows.groupBy(*key).agg(F.count_distinct("_ts").alias("fetches"),
                                     first.alias("_f"), last.alias("_l"))
    out = grouped.where((F.col("fetches") >= 2) & ~F.col("_f.m").eqNullSafe(F.col("_l.m")))
    return out.select(*key, "fetches", F.col("_f.t").alias("first_fetched_at"),
                      F.col("_l.t").alias("last_fetched_at"), F.col("_f.m").alias("first_minutes"),
                      F.col("_l.m").alias("last_minutes"))


def combined_selector_overlap(standard: DataFrame, label: str = COMBINED_LEAGUE,
                              key: Sequence[str] = KEY) -> DataFrame:
    """Rows under the combined label matched against single-league rows of the same
    season, team and player identity (one grouping, no join)."""
    latest = dedupe_latest_fetch(standard, key)
    rest = [c for c in key if c != "league"]
    is_combined = F.col("league") == F.lit(label)
    grouped = latest.groupBy(*rest).agg(
        F.max(is_combined.cast("int")).alias("_has"),
        F.count(F.when(~is_combined, 1)).alias("matches"),
        F.min(F.when(~is_combined, F.col("league"))).alias("source_league"))
    return grouped.where(F.col("_has") == 1).select(
        F.lit(label).alias("league"), *rest, F.col("matches").cast("bigint").alias("matches"),
        "source_league").select(*key, "matches", "source_league")


def approx_distinct_players(standard: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player identities per league-season (HyperLogLog++)."""
    return standard.groupBy("league", "season").agg(
        F.approx_count_distinct(key_struct(IDENTITY), rsd=rsd).cast("bigint").alias("players_est"))


def coerce_report(standard: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Standard rows with minutes and age parsed from text (bad text gives NULL)."""
    return standard.select(*key, "fetched_at", F.col("playing_time_min").alias("minutes_text"),
                           parse_decimal_text("playing_time_min").alias("minutes"),
                           parse_decimal_text("age").alias("age"))


def landed_partition_report(name: str, df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per league-season of a landed table: rows, distinct keys and repeated rows."""
    grouped = df.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct(key_struct(key)).alias("distinct_keys"))
    return grouped.select(F.lit(name).alias("stat_type"), "league", "season", "rows_landed",
                          "distinct_keys",
                          (F.col("rows_landed") - F.col("distinct_keys")).alias("repeated_rows"))


def dropped_column_report(tables: Mapping[str, DataFrame], driving: str = "standard",
                          repeats: Sequence[str] = SIDE_TABLE_REPEATS) -> DataFrame:
    """How often the columns that the merge drops from side tables differ from those it keeps.

    Per side table and dropped column, over the keys that both tables hold: keys whose two
    values differ, and keys where only one side has a value. NULL and NaN count as missing.
    """
    held = {name: df.withColumn("_held", F.lit(True)) for name, df in tables.items()}
    merged = merge_bundle(held, driving, repeats=())
    types = dict(merged.dtypes)

    def present(c: str) -> Column:
        given = F.col(c).isNotNull()
        return given & ~F.isnan(F.col(c)) if types[c] in ("double", "float") else given

    aggs, report = [], []
    for name in tables:
        if name == driving:
            continue
        shared = F.col(f"{name}___held").isNotNull()
        for column in repeats:
            dropped, i = f"{name}__{column}", len(report)
            has_dropped, has_kept = present(dropped), present(column)
            counts = {"shared_keys": shared,
                      "differing": shared & has_dropped & has_kept & (F.col(dropped) != F.col(column)),
                      "only_dropped": shared & has_dropped & ~has_kept,
                      "only_kept": shared & has_kept & ~has_dropped}
            aggs += [F.count_if(condition).alias(f"{c}{i}") for c, condition in counts.items()]
            report.append(F.struct(F.lit(name).alias("stat_type"), F.lit(column).alias("column_name"),
                                   *[F.col(f"{c}{i}").alias(c) for c in counts]))
    return merged.agg(*aggs).select(F.inline(F.array(*report)))


def _name_words(name: Column) -> Column:
    words = F.split(F.lower(name), r"(?U)\s+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def reconcile_orphan_names(standard: DataFrame, sides: Mapping[str, DataFrame]) -> DataFrame:
    """For every side-table key that ``standard`` lacks, the player it probably belongs to.

    A candidate shares all other key fields, and one name's words contain the other's, whatever
    their case and order. If a name contains another, it holds the other's longest word, so names
    meet on that word instead of all pairs of a team. ``fills_gap`` tells whether the side table
    lacks a row under the matched key.
    """
    fields = [c for c in KEY if c != "player"]
    keys = cut_lineage(keys_by_table(standard, sides))
    orphans = _orphans(keys, list(sides)).select("stat_type", *KEY)
    lacking = F.array_compact(F.array(*[F.when(F.col("_rows")[i] == 0, F.lit(n)) for i, n in enumerate(sides)]))
    known = keys.where(F.col("_standard") > 0).select(*KEY, lacking.alias("lacking"))
    longest = F.array_max(F.transform("_words", lambda w: F.struct(F.length(w), w.alias("w"))))["w"]

    def by_word(df: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
        named = df.withColumn("_words", _name_words(F.col("player"))).where(F.size("_words") > 0)
        named = named.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns], "_words",
                             longest.alias("_longest"))
        words = F.col("_words").alias(f"{prefix}words")
        ids = [f"{prefix}{c}" for c in df.columns]
        return (named.select(*ids, words, F.col("_longest").alias(f"{prefix}word")),
                named.select(*ids, words, F.explode("_words").alias(f"{prefix}word")))

    orphan_longest, orphan_each = by_word(orphans, "o_")
    known_longest, known_each = by_word(known, "k_")
    same = F.col("o_word") == F.col("k_word")
    for c in fields:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"k_{c}"))

    def contained(inner: str, outer: str) -> Column:
        return F.size(F.array_except(inner, outer)) == 0

    pairs = orphan_longest.join(known_each, same & contained("o_words", "k_words")).unionByName(
        orphan_each.join(known_longest, same & contained("k_words", "o_words")))
    orphan_key = [F.col(f"o_{c}").alias(c) for c in orphans.columns]
    gap = F.array_contains("k_lacking", F.col("o_stat_type"))
    matches = pairs.select(*orphan_key, F.struct(F.col("k_player").alias("player"), gap.alias("gap")).alias("_match")) \
                   .distinct().groupBy(*orphans.columns) \
                   .agg(F.count(F.lit(1)).alias("_matches"), F.min("_match").alias("_match"))
    only = F.col("_matches") == 1
    return orphans.join(matches, null_safe_join_condition(orphans, matches, orphans.columns), "left") \
                  .select(*[orphans[c] for c in orphans.columns],
                          F.coalesce("_matches", F.lit(0)).cast("bigint").alias("candidates"),
                          F.when(only, F.col("_match.player")).alias("matched_player"),
                          F.when(only, F.col("_match.gap")).alias("fills_gap"))

"""Peer-group percentiles under several scopes, long and wide.

The percentile of a non-NULL value ``x`` among the non-NULL values of its peer
group is ``(L + E) / 2 / n * 100`` with ``L = 1 + #values below x`` and
``E = #values at most x`` (the average rank). NULL stays NULL and a NULL group value
forms its own group.

Scale. A peer group can be huge (the widest scope groups by position bucket alone,
a handful of groups for the whole table), so a window partitioned by the group would
sort a third of the data in one task. Percentiles of all rows are therefore ranked in bins: values
of a few sampled rows cut each large group, and a window ranks what lies between two of them. A
value that is itself such an edge has a bin of its own, whose rows need no ranking, so a frequent
value never fills a task. Only numbers are moved: a row's number, its group's hash and the value.

Where a few rows are looked up among many, and for quantiles, ``rank_stats``:

1. counts rows per distinct (group, value), aggregated map-side first, so a value
   held by millions of rows becomes one row;
2. range-partitions those counts on (group, value), so a hot group spans many
   partitions, and checkpoints them so every consumer sees the same partitioning;
3. takes running counts inside each (partition, group) slice, bounded by the
   partition size;
4. adds, per slice, the total of the same group's earlier partitions (a table of at
   most partitions + groups rows).

The result is exact and every task's work is bounded by its partition's size. When rows
look up their value's rank, a frequent value's rows (and those without a value) are
spread over many parts, and only the ranks of frequent values are copied to each part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.functions.columns import null_safe_join_condition
from peerscope.preset import DEFAULT_SCOPE, METRIC_NAMES, SCOPES
from peerscope.session import cut_lineage

#: What long rows take from their row, and all their columns.
LONG_ROWS = ("player_team_season_id", "player_id", "team_id", "league", "season", "position_bucket", "minutes")
LONG_COLUMNS = (*LONG_ROWS, "kpi_name", "kpi_value", "kpi_pct", "pct_scope")


def scope_columns(scope: str, scopes: Mapping[str, Sequence[str]] = SCOPES) -> tuple[str, ...]:
    """Peer-group columns of a scope; an unknown scope is an error."""
    if scope not in scopes:
        raise ValueError(f"unknown percentile scope {scope!r}; known: {sorted(scopes)}")
    return tuple(scopes[scope])


#: Share of all values that makes one (group, value) frequent: there are at most
#: 1 / FREQUENT_SHARE of them. Rows of each look up their rank in so many parts.
FREQUENT_SHARE, LOOKUP_PARTS = 1e-3, 256
#: Rows of a peer group that are ranked together, on average.
ROWS_PER_BIN = 100_000


def _value_counts(values: DataFrame, group_cols: Sequence[str], value_col: str,
                  held: Column | None = None) -> DataFrame:
    """Rows per distinct (group, value), range-partitioned, with the partition's id. ``held``
    says how many rows each row of ``values`` stands for."""
    counts = (values.where(F.col(value_col).isNotNull())
                    .groupBy(*group_cols, value_col)
                    .agg((F.count(F.lit(1)) if held is None else F.sum(held)).alias("_c")))
    return cut_lineage(counts.repartitionByRange(*group_cols, value_col)
                             .withColumn("_pid", F.spark_partition_id()))


def rank_stats(values: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per distinct (group, value) with a non-NULL value: ``_below`` (values below),
    ``_le`` (values at most it) and ``_n`` (non-NULL values in the group)."""
    return _running_ranks(_value_counts(values, group_cols, value_col), group_cols, value_col)


def _running_ranks(ranged: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    slice_keys = ["_pid", *group_cols]
    running = Window.partitionBy(*slice_keys).orderBy(value_col) \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_le_local", F.sum("_c").over(running))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*slice_keys).agg(F.sum("_c").alias("_t"))
                     .withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))
                     .withColumn("_n", F.sum("_t").over(Window.partitionBy(*group_cols)))
                     .drop("_t"))
    joined = local.alias("l").join(offsets.alias("o"),
                                   null_safe_join_condition(local, offsets, slice_keys))
    return joined.select(
        *[F.col(f"l.{c}").alias(c) for c in group_cols],
        F.col(f"l.{value_col}").alias(value_col),
        (F.col("o._off") + F.col("l._le_local") - F.col("l._c")).alias("_below"),
        (F.col("o._off") + F.col("l._le_local")).alias("_le"),
        F.col("o._n").alias("_n"),
    )


def average_rank_pct(below: Column, le: Column, n: Column) -> Column:
    """``(L + E) / 2 / n * 100`` with ``L = 1 + below`` and ``E = le``."""
    return (F.lit(1) + below + le) / F.lit(2) / n * F.lit(100)


def attach_rank_pct(rows: DataFrame, group_cols: Sequence[str], value_col: str,
                    out_col: str, among: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``, the average-rank percentile of ``value_col`` within its group.

    ``among`` holds what to rank among instead of ``rows`` themselves: group and value columns,
    and ``held``, the rows with that value."""
    counts = (_value_counts(rows, group_cols, value_col) if among is None
              else _value_counts(among, group_cols, value_col, F.col("held")))
    least = FREQUENT_SHARE * (counts.agg(F.sum("_c")).first()[0] or 0)
    frequent = counts.where(F.col("_c") > least).select(*group_cols, value_col,
                                                        F.lit(True).alias("_frequent"))
    same = null_safe_join_condition(rows, frequent, group_cols) & \
        (rows[value_col] == frequent[value_col])
    spread = F.pmod(F.xxhash64(*[rows[c] for c in rows.columns]), F.lit(LOOKUP_PARTS)).cast("int")
    parted = rows.join(F.broadcast(frequent), same, "left").select(
        *[rows[c] for c in rows.columns],
        F.when(frequent["_frequent"] | rows[value_col].isNull(), spread).otherwise(0).alias("_part"))
    parts = F.when(F.col("_le") - F.col("_below") > least,
                   F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))).otherwise(F.array(F.lit(0)))
    stats = _running_ranks(counts, group_cols, value_col).withColumn("_part", F.explode(parts))
    cond = null_safe_join_condition(parted, stats, group_cols) & \
        (parted[value_col] == stats[value_col]) & (parted["_part"] == stats["_part"])
    joined = parted.join(stats, cond, "left")
    return joined.select(
        *[parted[c] for c in rows.columns],
        average_rank_pct(stats["_below"], stats["_le"], stats["_n"]).alias(out_col),
    )


def _metric_long(df: DataFrame, carry: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    return df.select(*carry, *[F.col(m).cast("double").alias(m) for m in metrics]) \
             .unpivot(list(carry), list(metrics), "kpi_name", "kpi_value")


def value_counts(clean: DataFrame, metrics: Sequence[str] = METRIC_NAMES,
                 scope_defs: Mapping[str, Sequence[str]] = SCOPES) -> DataFrame:
    """Rows (``held``) for each metric, value and combination of the scopes' columns.

    Percentiles under every scope can be looked up in this table, for any rows. As it only adds
    up, a new season's counts join those of the others without counting these again."""
    cols = list(dict.fromkeys(c for columns in scope_defs.values() for c in columns))
    return (_metric_long(clean, cols, metrics).where(F.col("kpi_value").isNotNull())
            .groupBy(*cols, "kpi_name", "kpi_value").agg(F.count(F.lit(1)).alias("held")))


def ranked_under(rows: DataFrame, scopes: Sequence[str] = tuple(SCOPES), metrics: Sequence[str] = METRIC_NAMES,
                 scope_defs: Mapping[str, Sequence[str]] = SCOPES, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """The input with each metric's percentile under every scope, as ``<scope>__<metric>``.

    One wide row takes far less room than its long rows, which ``stacked`` makes without a shuffle."""
    for s in scopes:
        scope_columns(s, scope_defs)
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))

    def peers(scope: str) -> Column:
        # Two hashes (128 bits) stand for the peer group, so that only numbers are moved.
        cols = [x for c in scope_defs[scope] for x in (F.col(c).isNull(), F.col(c))]
        return F.struct(F.lit(scopes.index(scope) * len(metrics)).alias("_s"),
                        *[F.xxhash64(F.lit(f"{i}{scope}"), *cols).alias(f"_g{i}") for i in range(2)])

    def values(of: DataFrame) -> DataFrame:
        grouped = of.select("_row", F.array(*[F.col(m).cast("double") for m in metrics]).alias("_m"),
                            F.inline(F.array(*[peers(s) for s in scopes])))
        return grouped.select("_row", "_g0", "_g1", "_s", F.posexplode("_m").alias("_m", "_v")) \
                      .where(F.col("_v").isNotNull()) \
                      .select("_row", "_g0", "_g1", (F.col("_s") + F.col("_m")).alias("_m"), "_v")

    group = ["_g0", "_g1", "_m"]
    sample = rows.where(F.pmod(F.xxhash64("_row"), F.lit(rows_per_bin)) == 0)
    edges = values(sample).groupBy(*group).agg(F.array_sort(F.collect_set("_v")).alias("_edges"))
    at_edge = F.array_contains("_edges", F.col("_v"))
    place = 2 * F.size(F.filter("_edges", lambda e: e < F.col("_v"))) + at_edge.cast("int")
    binned = values(rows).join(F.broadcast(edges), group, "left") \
                         .withColumn("_bin", F.when(F.col("_edges").isNull(), 0).otherwise(place))

    in_order = Window.partitionBy(*group).orderBy("_bin")
    bins = binned.where(F.col("_edges").isNotNull()).groupBy(*group, "_bin").agg(F.count("*").alias("_held")) \
        .withColumn("_before", F.coalesce(F.sum("_held").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("_all", F.sum("_held").over(Window.partitionBy(*group)))

    # All rows of an edge's own bin are alike, so they needn't meet.
    alike = F.col("_bin") % 2 == 1
    binned = binned.select("_row", *group, "_v", "_bin",
                           F.when(alike, F.pmod("_row", F.lit(LOOKUP_PARTS))).otherwise(0).alias("_part"))
    by_value = Window.partitionBy(*group, "_bin", "_part").orderBy("_v")
    ranked = binned.select(
        "_row", *group, "_bin", (F.rank().over(by_value) - 1).alias("_below"),
        F.count("*").over(by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_le"),
        F.count("*").over(by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    before = F.coalesce("_before", F.lit(0))
    pct = average_rank_pct(before + F.when(alike, 0).otherwise(F.col("_below")),
                           before + F.when(alike, F.col("_held")).otherwise(F.col("_le")),
                           F.coalesce("_all", "_n"))
    # Moved before they are gathered: rows of twenty columns with one value each would be far larger.
    found = ranked.join(F.broadcast(bins), [*group, "_bin"], "left").select("_row", "_m", pct.alias("_pct")) \
                  .repartition("_row")
    wide = found.groupBy("_row").agg(*[
        F.max(F.when(F.col("_m") == i * len(metrics) + j, F.col("_pct"))).alias(f"{s}__{m}")
        for i, s in enumerate(scopes) for j, m in enumerate(metrics)])
    return rows.join(wide, "_row", "left").drop("_row")


def stacked(scopes: Sequence[str] = tuple(SCOPES), metrics: Sequence[str] = METRIC_NAMES) -> Column:
    """Generates a row for each scope and metric from those of ``ranked_under``: ``kpi_name``,
    ``kpi_value``, ``kpi_pct`` and ``pct_scope``."""
    return F.inline(F.array(*[
        F.struct(F.lit(m).alias("kpi_name"), F.col(m).cast("double").alias("kpi_value"),
                 F.col(f"{s}__{m}").alias("kpi_pct"), F.lit(s).alias("pct_scope"))
        for s in scopes for m in metrics]))


def percentiles_long(scored_or_clean: DataFrame, scopes: Sequence[str] = (DEFAULT_SCOPE,),
                     metrics: Sequence[str] = METRIC_NAMES,
                     scope_defs: Mapping[str, Sequence[str]] = SCOPES,
                     counts: DataFrame | None = None, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """One row per input row, metric and scope: value, percentile among the scope's peers.

    Input: cleaned rows with surrogate ids. All scopes are ranked in one pass. NULL values are kept
    with a NULL percentile.

    With ``counts`` (see ``value_counts``) the rows are ranked among the rows counted there, so
    that a few rows can be looked up without ranking all.
    """
    if counts is not None:
        return _looked_up(scored_or_clean, scopes, metrics, scope_defs, counts)
    peers = [c for s in scopes for c in scope_columns(s, scope_defs)]
    rows = scored_or_clean.select(*dict.fromkeys([*LONG_ROWS, *peers, *metrics]))
    return ranked_under(rows, scopes, metrics, scope_defs, rows_per_bin).select(*LONG_ROWS, stacked(scopes, metrics))


def _looked_up(rows: DataFrame, scopes: Sequence[str], metrics: Sequence[str],
               scope_defs: Mapping[str, Sequence[str]], counts: DataFrame) -> DataFrame:
    """Long percentiles of ``rows`` among the rows in ``counts``."""
    group_union = list(dict.fromkeys(c for s in scopes for c in scope_columns(s, scope_defs)))
    carry = list(dict.fromkeys([*LONG_ROWS, *group_union]))
    dtypes = dict(rows.dtypes)
    tags = F.explode(F.array(*[
        F.struct(F.lit(s).alias("pct_scope"),
                 *[(F.col(c) if c in scope_defs[s] else F.lit(None).cast(dtypes[c])).alias(f"_g_{c}")
                   for c in group_union])
        for s in scopes]))

    def tagged(of: DataFrame) -> DataFrame:
        return of.select("*", tags.alias("_scope")).select(*of.columns, "_scope.*")

    group_cols = ["pct_scope", *[f"_g_{c}" for c in group_union], "kpi_name"]
    ranked = attach_rank_pct(tagged(_metric_long(rows, carry, metrics)), group_cols, "kpi_value", "kpi_pct",
                             tagged(counts))
    return ranked.select(*LONG_COLUMNS)


def fact_percentiles(clean_with_ids: DataFrame, scopes: Sequence[str] = tuple(SCOPES),
                     metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Long percentiles under every scope, stacked (rows x metrics x scopes)."""
    return percentiles_long(clean_with_ids, scopes, metrics)


def pivot_metric_pcts(long: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRIC_NAMES,
                      prefix: str = "pct_") -> DataFrame:
    """Wide ``pct_<metric>`` columns from long rows, one row per ``by`` value.

    Every metric column is present even if it is NULL everywhere.
    """
    aggs = [F.max(F.when(F.col("kpi_name") == m, F.col("kpi_pct"))).alias(f"{prefix}{m}")
            for m in metrics]
    return long.groupBy(*by).agg(*aggs)


def percentiles_wide(clean_with_ids: DataFrame, metrics: Sequence[str] = METRIC_NAMES,
                     scope: str = DEFAULT_SCOPE,
                     scope_defs: Mapping[str, Sequence[str]] = SCOPES, prefix: str = "pct_",
                     rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """The input with ``pct_<metric>`` added for every metric under one scope."""
    ranked = ranked_under(clean_with_ids, (scope,), metrics, scope_defs, rows_per_bin)
    return ranked.select(*clean_with_ids.columns,
                         *[F.col(f"{scope}__{m}").alias(f"{prefix}{m}") for m in metrics])


def pivot_percentiles(fact: DataFrame, scope: str = "multi_league_season",
                      metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """One scope's long rows back to one wide row per grain id."""
    scope_columns(scope)
    rows = fact.where(F.col("pct_scope") == scope)
    return pivot_metric_pcts(rows, ["player_team_season_id"], metrics)


def attach_scope(scored: DataFrame, fact: DataFrame | None, scope: str,
                 metrics: Sequence[str] = METRIC_NAMES,
                 default_scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Swap the percentile columns of scored rows for another scope's.

    The default scope returns the input unchanged. Otherwise every ``pct_<metric>`` is
    replaced from ``pivot_percentiles`` (left join on the grain id; a missing grain id
    gives NULL) and ``pct_scope_default`` is dropped. Scores are not recomputed.

    Without ``fact``, the long percentiles, the scored rows are ranked among themselves. That gives
    what a fact of the same rows holds, but no long rows are made or joined.
    """
    scope_columns(scope)
    if scope == default_scope:
        return scored
    pct_cols = [f"pct_{m}" for m in metrics]
    base = scored.drop(*[c for c in pct_cols + ["pct_scope_default"] if c in scored.columns])
    if fact is None:
        ranked = percentiles_wide(base, metrics, scope)
        # Rows that share a grain id share their greatest percentiles, as in the pivoted fact.
        same = Window.partitionBy("player_team_season_id")
        return ranked.select(*base.columns, *[F.max(c).over(same).alias(c) for c in pct_cols])
    wide = pivot_percentiles(fact, scope, metrics)
    return base.join(wide, "player_team_season_id", "left")


def percentile_thresholds(long: DataFrame, levels: Sequence[float] = (50.0, 75.0, 90.0),
                          group_cols: Sequence[str] = ("league", "season", "position_bucket")) -> DataFrame:
    """Per peer group, metric and level: the least value whose percentile reaches the level."""
    rows = long.where(F.col("kpi_pct").isNotNull())
    aggs = [F.min(F.when(F.col("kpi_pct") >= F.lit(float(lv)), F.col("kpi_value"))).alias(f"_l{i}")
            for i, lv in enumerate(levels)]
    grouped = rows.groupBy(*group_cols, "kpi_name").agg(*aggs)
    per_level = F.explode(F.array(*[
        F.struct(F.lit(float(lv)).alias("level"), F.col(f"_l{i}").alias("value_at"))
        for i, lv in enumerate(levels)]))
    return grouped.select(*group_cols, "kpi_name", per_level.alias("_lv")) \
                  .select(*group_cols, "kpi_name", "_lv.level", "_lv.value_at")


def scope_percentile_spread(ranked: DataFrame, scopes: Sequence[str] = tuple(SCOPES),
                            metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """How far a row's percentile for each metric moves between scopes, from rows of ``ranked_under``.

    ``widest_scope`` has the greatest percentile, ties to the earlier scope in
    ``scopes`` order. Rows that share a grain id count as one. Scopes are compared within each wide
    row, so that no long rows are moved.
    """
    aggs = []
    for m in metrics:
        pcts = [F.col(f"{s}__{m}") for s in scopes]
        # One scope alone has nothing to be compared with.
        least, most = (f(*pcts) if len(pcts) > 1 else pcts[0] for f in (F.least, F.greatest))
        widest = F.struct((-most).alias("neg"), F.array_position(F.array(*pcts), most).cast("int").alias("o"))
        aggs += [F.min(least).alias(f"_l_{m}"), F.min(F.when(most.isNotNull(), widest)).alias(f"_w_{m}")]
    names = F.array(*[F.lit(s) for s in scopes])
    spreads = F.inline(F.array(*[
        F.struct(F.lit(m).alias("kpi_name"), F.col(f"_l_{m}").alias("pct_min"), (-F.col(f"_w_{m}.neg")).alias("pct_max"),
                 F.col(f"_w_{m}.o").alias("_o")) for m in metrics]))
    return ranked.groupBy("player_team_season_id").agg(*aggs).select("player_team_season_id", spreads) \
                 .where(F.col("pct_min").isNotNull()) \
                 .select("player_team_season_id", "kpi_name", "pct_min", "pct_max",
                         (F.col("pct_max") - F.col("pct_min")).alias("spread"), names[F.col("_o") - 1].alias("widest_scope"))


def season_over_season_change(scored: DataFrame, metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Change in each metric's percentile from a player's previous season in a league.

    A season with several rows (several teams) is represented by the row with the
    most minutes, then the smallest grain id. The representative is chosen with an
    aggregate, so the window that finds the previous season holds one row per season.
    """
    pct_cols = [f"pct_{m}" for m in metrics]
    order = [(-F.coalesce(F.col("minutes"), F.lit(-1))), F.col("player_team_season_id")]
    rep = scored.groupBy("player_id", "league", "season").agg(
        F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c) for c in pct_cols])).alias("_r"))
    rep = rep.select("player_id", "league", "season", *[F.col(f"_r.{c}").alias(c) for c in pct_cols])
    w = Window.partitionBy("player_id", "league").orderBy("season")
    withprev = rep.withColumn("prev_season", F.lag("season").over(w)) \
                  .withColumns({f"_prev_{c}": F.lag(c).over(w) for c in pct_cols}) \
                  .where(F.col("prev_season").isNotNull())
    deltas = F.explode(F.array(*[
        F.struct(F.lit(m).alias("kpi_name"),
                 (F.col(f"pct_{m}") - F.col(f"_prev_pct_{m}")).alias("delta_pct"))
        for m in metrics]))
    return withprev.select("player_id", "league", "season", "prev_season", deltas.alias("_d")) \
                   .select("player_id", "league", "season", "prev_season", "_d.kpi_name", "_d.delta_pct")


def approx_percentiles_wide(clean: DataFrame, metrics: Sequence[str] = METRIC_NAMES,
                            group_cols: Sequence[str] = SCOPES[DEFAULT_SCOPE],
                            grid: int = 200, accuracy: int = 10_000,
                            prefix: str = "pct_") -> DataFrame:
    """Approximate average-rank percentiles for very large peer groups.

    Per group and metric one ``percentile_approx`` sketch gives ``grid + 1`` quantiles
    (rank error at most ``n / accuracy``). A value's share of values below it, and of
    values at most it, is read off the quantile grid to within ``1 / (2 grid)``; the
    percentile is then ``(1/n + below_share + at_most_share) / 2 * 100``, clamped to
    (0, 100]. With the defaults the error is at most about 0.26 percentage points.
    One aggregation and one join on the group: no per-row ranking.
    """
    group_cols = list(group_cols)
    probs = [i / grid for i in range(grid + 1)]
    aggs = []
    for m in metrics:
        aggs.append(F.percentile_approx(F.col(m), probs, accuracy).alias(f"_q_{m}"))
        aggs.append(F.count(F.col(m)).alias(f"_n_{m}"))
    sketches = clean.groupBy(*group_cols).agg(*aggs)
    left, right = clean.alias("r"), sketches.alias("s")
    joined = left.join(right, null_safe_join_condition(left, right, group_cols), "left")
    outs = []
    for m in metrics:
        x, q, n = F.col(f"r.{m}"), F.col(f"s._q_{m}"), F.col(f"s._n_{m}")
        below = (F.size(F.filter(q, lambda v: v < x)) - F.lit(0.5)) / F.lit(grid)
        at_most = (F.size(F.filter(q, lambda v: v <= x)) - F.lit(0.5)) / F.lit(grid)
        below = F.least(F.greatest(below, F.lit(0.0)), F.lit(1.0))
        at_most = F.least(F.greatest(at_most, F.lit(0.0)), F.lit(1.0))
        pct = (F.lit(1.0) / n + below + at_most) / F.lit(2) * F.lit(100)
        outs.append(F.when(x.isNotNull(), F.least(pct, F.lit(100.0))).alias(f"{prefix}{m}"))
    return joined.select(*[F.col(f"r.{c}") for c in clean.columns], *outs)

"""Cleaning: numeric coercion, canonical per-90 metrics and position classification.

All of it is projection and filtering over the merged base table, so the whole
stage runs inside one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.functions.columns import nan_to_null, parse_decimal_text, per90, trim_unicode
from peerscope.preset import (
    IDENTITY,
    KEY,
    METRICS,
    MIN_MINUTES,
    MINUTES_SOURCE,
    NINETIES_SOURCE,
    POSITION_RULES,
    Metric,
    PositionRules,
)

CLEAN_LEAD = KEY + ("pos", "age", "minutes", "nineties", "position_bucket",
                    "position_bucket_reason")


def coerce_numeric(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Parse the listed columns as numbers (double); bad text becomes NULL.

    Absent columns are skipped. With ``suffix`` the parsed value is added as
    ``<col><suffix>`` and the original kept.
    """
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withColumn(f"{c}{suffix}", parse_decimal_text(c))
    return out


def _source(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name).cast("double")
    return F.lit(None).cast(T.DoubleType())


def metric_column(df: DataFrame, metric: Metric, nineties: Column) -> Column:
    """Expression of one canonical metric over the base table."""
    if metric.kind == "as_is":
        return nan_to_null(_source(df, metric.sources[0]))
    total = None
    for src in metric.sources:
        rate = per90(_source(df, src), nineties)
        total = rate if total is None else total + rate
    return total


def canonical_metrics(base: DataFrame, metrics: Sequence[Metric] = METRICS,
                      nineties_source: str = NINETIES_SOURCE) -> DataFrame:
    """Add ``nineties`` and the canonical metrics to the base table.

    A rate divides a season total by ``nineties``; NULL when the total or nineties
    is NULL or NaN, or nineties is 0. Values taken as landed turn NaN into NULL.
    """
    nineties = nan_to_null(_source(base, nineties_source))
    return base.withColumns({"nineties": nineties,
                             **{m.name: metric_column(base, m, nineties) for m in metrics}})


def normalize_position(pos: Column | str) -> Column:
    """NULL becomes empty; all white space is removed; case is kept."""
    c = F.col(pos) if isinstance(pos, str) else pos
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)\s+", "")


def position_bucket(pos: Column | str, rules: PositionRules = POSITION_RULES) -> Column:
    """Struct ``(bucket, reason)`` from the first matching rule.

    A NULL metric never meets a threshold. Unmapped positions are ``OTHER`` with
    ``POS_UNKNOWN``; mapped classes without a rule are ``OTHER`` with ``POS_<class>``.
    """
    norm = normalize_position(pos)
    mapping = F.create_map(*[F.lit(x) for pair in rules.base_classes for x in pair])
    base = F.try_element_at(mapping, norm)

    def out(bucket: str | Column, reason: str | Column) -> Column:
        b = F.lit(bucket) if isinstance(bucket, str) else bucket
        r = F.lit(reason) if isinstance(reason, str) else reason
        return F.struct(b.alias("position_bucket"), r.alias("position_bucket_reason"))

    chain = F.when(norm.contains(rules.gk_marker), out(rules.goalkeeper_bucket, "POS_HAS_GK"))
    for cls, bucket, reason in rules.fixed:
        chain = chain.when(base == cls, out(bucket, reason))
    for metric, threshold, bucket, reason in rules.df_rules:
        chain = chain.when((base == "DF") & (F.col(metric) >= threshold), out(bucket, reason))
    chain = chain.when(base == "DF", out(*rules.df_default))
    for metric, threshold, bucket, reason in rules.dfmf_rules:
        chain = chain.when((base == "DFMF") & (F.col(metric) >= threshold), out(bucket, reason))
    chain = chain.when(base == "DFMF", out(*rules.dfmf_default))
    chain = chain.when(base.isNotNull(), out(rules.other_bucket, F.concat(F.lit("POS_"), base)))
    return chain.otherwise(out(rules.other_bucket, "POS_UNKNOWN"))


def classify_position(df: DataFrame, pos: str = "pos",
                      rules: PositionRules = POSITION_RULES) -> DataFrame:
    """Add ``position_bucket`` and ``position_bucket_reason`` (needs the split metrics)."""
    return (df.withColumn("_pb", position_bucket(pos, rules))
              .withColumns({"position_bucket": F.col("_pb.position_bucket"),
                            "position_bucket_reason": F.col("_pb.position_bucket_reason")})
              .drop("_pb"))


def player_season_clean(base: DataFrame, min_minutes: float | None = MIN_MINUTES,
                        exclude_goalkeepers: bool = True,
                        rules: PositionRules = POSITION_RULES,
                        metrics: Sequence[Metric] = METRICS,
                        minutes_source: str = MINUTES_SOURCE) -> DataFrame:
    """Regular outfield player-seasons with exposure, position bucket and metrics.

    ``minutes`` and ``age`` are parsed as in ``coerce_numeric`` and kept as whole
    numbers; one too large for that counts as missing. Rows below ``min_minutes`` (and NULL minutes) are dropped unless
    ``min_minutes`` is None; goalkeepers are dropped when ``exclude_goalkeepers``.
    One row per base row, so the natural key stays unique.
    """
    df = base.withColumns({
        "minutes": parse_decimal_text(minutes_source).try_cast("bigint"),
        "age": parse_decimal_text("age").try_cast("bigint"),
    })
    df = canonical_metrics(df, metrics)
    if min_minutes is not None:
        df = df.where(F.col("minutes") >= F.lit(min_minutes))
    df = classify_position(df, "pos", rules)
    if exclude_goalkeepers:
        df = df.where(F.col("position_bucket") != rules.goalkeeper_bucket)
    return df.select(*CLEAN_LEAD, *[m.name for m in metrics])


def excluded_players(base: DataFrame, min_minutes: float = MIN_MINUTES,
                     rules: PositionRules = POSITION_RULES) -> DataFrame:
    """Merged rows that ``player_season_clean`` leaves out at its defaults, with the first
    reason that holds: minutes missing, unreadable or too low, or a goalkeeper.

    ``other_minutes`` shows what the playing-time table holds for the same key, so that a
    player lost to bad text can be recovered.
    """
    minutes = parse_decimal_text(MINUTES_SOURCE).try_cast("bigint")
    rows = classify_position(canonical_metrics(base), "pos", rules)
    reason = (F.when(F.coalesce(trim_unicode(MINUTES_SOURCE), F.lit("")) == "", "MINUTES_MISSING")
              .when(minutes.isNull(), "MINUTES_UNREADABLE")
              .when(minutes < min_minutes, "MINUTES_LOW")
              .when(~F.coalesce(F.col("position_bucket") != rules.goalkeeper_bucket, F.lit(False)),
                    "GOALKEEPER"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *KEY, "reason", F.col(MINUTES_SOURCE).alias("minutes_text"),
        nan_to_null("playing_time__playing_time_min").alias("other_minutes"), "position_bucket")


def position_bucket_mix(clean: DataFrame) -> DataFrame:
    """Rows per league, season, bucket and reason, with their share of the league-season."""
    counts = clean.groupBy("league", "season", "position_bucket", "position_bucket_reason") \
                  .agg(F.count(F.lit(1)).alias("players"))
    # The window runs over the aggregated table: a few dozen rows per league-season.
    total = F.sum("players").over(_league_season_window())
    return counts.withColumn("share", F.col("players") / total)


def _league_season_window():
    from pyspark.sql import Window
    return Window.partitionBy("league", "season")


def transfer_splits(clean_all_minutes: DataFrame) -> DataFrame:
    """Players with rows for more than one team in one league-season, with their minutes.

    Input: cleaned rows without the minutes filter. NULL minutes count as 0.
    """
    minutes = F.coalesce(F.col("minutes"), F.lit(0).cast("bigint"))
    grouped = clean_all_minutes.groupBy("league", "season", *IDENTITY).agg(
        F.count_distinct("team").alias("teams"),
        F.array_join(F.array_sort(F.collect_set("team")), "|").alias("team_list"),
        F.sum(minutes).alias("total_minutes"),
        F.max(minutes).alias("max_team_minutes"),
    )
    return grouped.where(F.col("teams") >= 2)

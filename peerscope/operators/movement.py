"""Change over time: players who move between leagues, scores to expect next season, and rows that
enter or leave a shortlist."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.operators.roles import RoleSpec, unpivot_scores
from peerscope.operators.shortlist import top_n_ranked
from peerscope.preset import COMBINED_LEAGUE, METRIC_NAMES, SHORTLIST_SIZE
from peerscope.session import cut_lineage

#: What a score still counts for in a forecast with each season that has passed.
FADE = 0.9


def league_move_effects(fact: DataFrame, metrics: Sequence[str] = METRIC_NAMES,
                        combined: str = COMBINED_LEAGUE) -> DataFrame:
    """Mean value and percentile of each metric before and after moves between two leagues.

    A player counts once a season, with the row of most minutes. The combined selector is left
    out, because it repeats other leagues' rows. Only moves with the metric on both sides count.
    """
    measures = [F.struct(F.col(m).cast("double").alias("value"), F.col(f"pct_{m}").alias("pct")).alias(m)
                for m in metrics]
    main = fact.where(~F.col("league").eqNullSafe(F.lit(combined))) \
               .groupBy("player_id", "season") \
               .agg(F.min(F.struct((-F.col("minutes")).alias("_m"), "player_team_season_id", "league",
                                   F.struct(*measures).alias("measures"))).alias("now"))
    seasons = Window.partitionBy("player_id").orderBy("season")
    moves = main.withColumn("before", F.lag("now").over(seasons)) \
                .where(F.col("before").isNotNull() & (F.col("before.league") != F.col("now.league")))
    per_metric = F.inline(F.array(*[
        F.struct(F.lit(m).alias("kpi_name"), F.col(f"before.measures.{m}").alias("b"),
                 F.col(f"now.measures.{m}").alias("a")) for m in metrics]))
    rows = moves.select(F.col("before.league").alias("from_league"),
                        F.col("now.league").alias("to_league"), per_metric)
    return rows.where(F.col("b.value").isNotNull() & F.col("a.value").isNotNull()) \
               .groupBy("from_league", "to_league", "kpi_name").agg(
                   F.count(F.lit(1)).alias("moves"),
                   F.avg("b.value").alias("value_before"), F.avg("a.value").alias("value_after"),
                   F.avg("b.pct").alias("pct_before"), F.avg("a.pct").alias("pct_after"))


def league_strengths(pool: DataFrame) -> DataFrame:
    """``league, league_strength, league_moves`` for every league of ``pool`` (role scores per row).

    A player who changes leagues and scores lower than before has gone to a stronger one. Strengths
    are those that best explain all such changes at once (least squares), and average 0 over the
    leagues that moves link. Per role and season the row with most minutes counts for a player.
    Only one row of sums for each pair of leagues reaches the driver.
    """
    main = pool.groupBy("role_id", "player_id", "season").agg(F.min(F.struct(
        (-F.coalesce("minutes", F.lit(-1))).alias("_m"), "player_team_season_id", "league", "role_score")).alias("now"))
    seasons = Window.partitionBy("role_id", "player_id").orderBy("season")
    moves = (main.withColumn("before", F.lag("now").over(seasons))
             .where(F.col("before.league") != F.col("now.league"))
             .groupBy(F.col("before.league").alias("old"), F.col("now.league").alias("new"))
             .agg(F.count("*").alias("n"), F.sum(F.col("before.role_score") - F.col("now.role_score")).alias("drop"))
             .orderBy("old", "new").collect())
    leagues = [r.league for r in pool.select("league").distinct().orderBy("league").collect()]
    place = {league: i for i, league in enumerate(leagues)}
    linked, drops = np.zeros((len(leagues), len(leagues))), np.zeros(len(leagues))
    for old, new, n, drop in moves:
        a, b = place[old], place[new]
        linked[[a, b], [a, b]] += n
        linked[[a, b], [b, a]] -= n
        drops[[a, b]] += -drop, drop
    # The shortest solution is the one whose linked leagues average 0.
    strength = np.linalg.lstsq(linked, drops, rcond=1e-9)[0] if leagues else drops
    return pool.sparkSession.createDataFrame(
        [(name, float(strength[i]), int(linked[i, i])) for name, i in place.items()],
        "league string, league_strength double, league_moves bigint")


def league_adjusted_shortlist(fact: DataFrame, specs: Sequence[RoleSpec], n: int = SHORTLIST_SIZE,
                              combined: str = COMBINED_LEAGUE) -> DataFrame:
    """Per role, the top ``n`` rows of all leagues by score plus the strength of their league. The
    combined selector is left out, because it repeats other leagues' rows."""
    carry = ["player_team_season_id", "player_id", "league", "season", "minutes"]
    pool = unpivot_scores(fact.where(F.col("league") != combined), specs, carry)
    rows = pool.join(F.broadcast(league_strengths(pool)), "league") \
               .withColumn("adjusted_score", F.col("role_score") + F.col("league_strength"))
    order = [F.round("adjusted_score", 6).desc(), F.col("minutes").desc_nulls_last(), F.col("player_team_season_id")]
    return top_n_ranked(rows, n, order=order).select(
        "role_id", "rank", *carry[:4], "role_score", "league_strength", "adjusted_score", "league_moves")


def score_forecast(fact: DataFrame, specs: Sequence[RoleSpec], target: str, fade: float = FADE,
                   combined: str = COMBINED_LEAGUE) -> DataFrame:
    """Role scores to expect in season ``target`` from all earlier ones, for players who scored in the
    latest of them.

    One good season is partly luck. So a player's mean score, in which older seasons count for less
    by ``fade``, is drawn towards the role's mean: the more so, the fewer seasons there are, and the more
    players vary from season to season compared with how they differ from each other. Per role and
    season the row with most minutes counts for a player. The combined selector is left out, because
    it repeats other leagues' rows.
    """
    earlier = fact.where((F.col("season") < target) & (F.col("league") != combined))
    main = unpivot_scores(earlier, specs, ["player_team_season_id", "player_id", "season", "minutes"]) \
        .groupBy("role_id", "player_id", "season").agg(F.min(F.struct(
            (-F.coalesce("minutes", F.lit(-1))).alias("_m"), "player_team_season_id", "role_score")).alias("_r"))
    score = F.col("_r.role_score")
    passed = F.pmod(F.lit(int(target[:2])) - F.substring("season", 1, 2).cast("int"), F.lit(100)) - 1
    counts = F.pow(F.lit(fade), passed)
    players = cut_lineage(main.groupBy("role_id", "player_id").agg(
        F.max(F.struct("season", score.alias("score"))).alias("_last"), F.count("*").alias("_n"),
        F.avg(score).alias("_mean"), F.var_pop(score).alias("_var"),
        F.sum(counts).alias("_weight"), (F.sum(counts * score) / F.sum(counts)).alias("_form")))
    apart = F.coalesce(F.var_samp("_mean"), F.lit(0.0))
    # Without anyone seen twice, half of the differences are taken for luck.
    luck = F.coalesce(F.try_divide(F.sum(F.col("_n") * F.col("_var")), F.sum(F.col("_n") - 1)), apart / 2)
    roles = players.groupBy("role_id").agg(
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_usual"), luck.alias("_luck"),
        F.greatest(apart - luck * F.avg(1 / F.col("_n")), F.lit(0.0)).alias("_skill"))
    own = F.coalesce(F.try_divide(F.col("_skill"), F.col("_skill") + F.col("_luck") / F.col("_weight")), F.lit(0.0))
    latest = players.agg(F.max("_last.season")).first()[0]
    return players.where(F.col("_last.season") == latest).join(F.broadcast(roles), "role_id").select(
        "player_id", "role_id", F.col("_last.season").alias("last_season"), F.col("_last.score").alias("last_score"),
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("_usual") + own * (F.col("_form") - F.col("_usual"))))
        .alias("forecast"))


def _place() -> Column:
    # Sorts like the shortlist: score, then minutes, both descending, then id.
    return F.struct((-F.round("role_score", 9)).alias("s"), (-F.col("minutes")).alias("m"),
                    F.col("player_team_season_id").alias("i"))


def shortlist_changes(previous: DataFrame, current: DataFrame, specs: Sequence[RoleSpec],
                      n: int = SHORTLIST_SIZE) -> DataFrame:
    """Rows that entered or left a role's top ``n`` between two scored tables, with both ranks.

    Ranks count the whole pool without sorting it: only the changed rows, at most ``2 n`` a role,
    are sent to all tasks, which count the rows placed before them.
    """
    carry = ["player_team_season_id", "player_id", "team_id", "league", "season", "minutes"]

    def pool(scored: DataFrame, when: str) -> DataFrame:
        return unpivot_scores(scored, specs, carry).select(
            "*", _place().alias("place"), F.lit(when).alias("refresh"))

    pools = cut_lineage(pool(previous, "previous").unionByName(pool(current, "current")))
    keys = ["role_id", "player_team_season_id"]
    tops = [top_n_ranked(pools.where(F.col("refresh") == when), n, order=[F.col("place")])
            for when in ("previous", "current")]
    changed = cut_lineage(
        tops[0].unionByName(tops[1]).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_in"), F.first("refresh").alias("_top"),
             *[F.first(c).alias(c) for c in carry[1:5]])
        .where(F.col("_in") == 1).drop("_in"))
    places = pools.join(F.broadcast(changed.select(*keys)), keys) \
                  .select(*keys, "refresh", F.col("place").alias("_own"))
    before = pools.select("role_id", "refresh", "place") \
                  .join(F.broadcast(places), ["role_id", "refresh"]) \
                  .where(F.col("place") <= F.col("_own"))
    ranks = before.groupBy(*keys).agg(*[
        F.nullif(F.count_if(F.col("refresh") == when), F.lit(0)).alias(f"{when}_rank")
        for when in ("previous", "current")])
    return changed.join(ranks, keys).select(
        *keys, "player_id", "team_id", "league", "season",
        F.when(F.col("_top") == "current", "entered").otherwise("left").alias("change"),
        "previous_rank", "current_rank",
        (F.col("previous_rank") - F.col("current_rank")).alias("rank_change"))

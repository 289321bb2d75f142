"""Star-schema marts: player and team dimensions, wide and card facts.

"First row" is explicit: rows sort by season, league, team, player, nation, born
ascending with NULLs first. It is taken with a ``min`` over an ordering struct, an
aggregate that combines map-side, so a hot id never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.functions.columns import first_by_order
from peerscope.operators.ranking import stacked
from peerscope.operators.roles import UNPIVOT_IDS, RoleSpec, ordered_role_specs, score_column, unpivot_scores
from peerscope.preset import METRIC_NAMES

FIRST_ROW_ORDER = ("season", "league", "team", "player", "nation", "born")


def first_row_per(df: DataFrame, by: str, payload: Sequence[str],
                  order: Sequence[str] = FIRST_ROW_ORDER) -> DataFrame:
    """One row per ``by`` value: the payload of its first row in ``order``."""
    picked = df.groupBy(by).agg(first_by_order([F.col(c) for c in order], payload).alias("_f"))
    return picked.select(by, *[F.col(f"_f.{c}").alias(c) for c in payload if c != by])


def dim_player(scored: DataFrame) -> DataFrame:
    """One row per player id from its first scored row."""
    first = first_row_per(scored, "player_id",
                          ["player", "nation", "age", "born", "pos", "position_bucket"])
    return first.select("player_id", F.col("player").alias("player_name"), "nation", "age", "born",
                        F.col("pos").alias("position_raw"), "position_bucket",
                        F.col("position_bucket").alias("primary_pos_bucket"))


def dim_team(scored: DataFrame) -> DataFrame:
    """One row per team id (a club's league-season) with its name, league and season."""
    first = first_row_per(scored, "team_id", ["team", "league", "season"])
    return first.select("team_id", F.col("team").alias("team_name"), "league", "season")


def fact_player_season_columns(specs: Sequence[RoleSpec],
                               metrics: Sequence[str] = METRIC_NAMES) -> list[str]:
    return ["player_team_season_id", "player_id", "team_id", "league", "season", "minutes",
            "nineties", "position_bucket", "pct_scope_default", *metrics,
            *[f"pct_{m}" for m in metrics],
            *[score_column(s.role_id) for s in ordered_role_specs(specs)]]


def fact_player_season(scored: DataFrame, specs: Sequence[RoleSpec],
                       metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """The wide fact: one row per grain id (its first row if several share it)."""
    cols = fact_player_season_columns(specs, metrics)
    payload = [c for c in cols if c != "player_team_season_id"] + [
        c for c in FIRST_ROW_ORDER if c not in cols]
    first = first_row_per(scored, "player_team_season_id", payload)
    return first.select(*cols)


def fact_role_profile_card(unpivoted: DataFrame, fact_pct: DataFrame) -> DataFrame:
    """Each scored (grain id, role) joined to all its long percentile rows.

    Both sides are keyed by grain id; the card has metrics x scopes rows per pair.
    """
    pct = fact_pct.select("player_team_season_id", "kpi_name", "kpi_value", "kpi_pct", "pct_scope")
    card = unpivoted.join(pct, "player_team_season_id", "left")
    return card.select("player_team_season_id", "player_id", "team_id", "league", "season",
                       "minutes", "position_bucket", "role_id", "role_score", "kpi_name",
                       "kpi_value", "kpi_pct", "pct_scope")


def role_profile_card(scored: DataFrame, specs: Sequence[RoleSpec], ranked: DataFrame) -> DataFrame:
    """The rows of ``fact_role_profile_card``, from scored rows and those of ``ranked_under``.

    Wide rows are joined and stacked afterwards, so the card's many rows are never moved."""
    pct = ranked.select(*[c for c in ranked.columns if c in METRIC_NAMES or "__" in c], "player_team_season_id")
    scores = [score_column(s.role_id) for s in specs]
    rows = scored.select(*UNPIVOT_IDS, *scores).join(pct, "player_team_season_id")
    roles = unpivot_scores(rows, specs, [*UNPIVOT_IDS, *pct.columns[:-1]])
    return roles.select("player_team_season_id", "player_id", "team_id", "league", "season", "minutes",
                        "position_bucket", "role_id", "role_score", stacked())


def enrich_from_dim(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact row once with the player dimension's age (many to one, left join)."""
    ages = dim.select("player_id", F.col("age").alias("dim_age"))
    return fact.join(ages, "player_id", "left") \
               .select("player_team_season_id", "player_id", "season", "dim_age")

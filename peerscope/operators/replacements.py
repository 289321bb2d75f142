"""Who could replace the players that clubs have lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope.operators.marts import FIRST_ROW_ORDER, first_row_per
from peerscope.operators.roles import RoleSpec, score_column, unpivot_scores
from peerscope.operators.similarity import cosine_knn, row_key
from peerscope.preset import COMBINED_LEAGUE, NEIGHBOURS
from peerscope.session import cut_lineage


def lost_player_replacements(scored: DataFrame, squads: DataFrame, vectors: DataFrame, width: int,
                             specs: Sequence[RoleSpec], season: str, k: int = NEIGHBOURS,
                             combined: str = COMBINED_LEAGUE) -> DataFrame:
    """For each role and player that a club no longer has in ``season``, the ``k`` most similar players
    who are at other clubs then.

    ``squads`` (``team, player_id``) lists everyone at a club in ``season``. A player is lost if they
    scored in the season before and their club still plays, without them. A player who has only moved
    doesn't replace themselves. ``vectors`` are those of ``role_vectors`` for all of ``scored``, so
    distances are those of other comparables. Without any candidate a lost player keeps one row.
    """
    scores = [score_column(s.role_id) for s in specs]
    rows = first_row_per(
        scored.where(F.col("league") != combined).withColumn("_rk", row_key()), "player_team_season_id",
        [*FIRST_ROW_ORDER, "player_id", "_rk", *scores])
    before = rows.where(F.col("season") < season).agg(F.max("season")).first()[0]
    roles = cut_lineage(unpivot_scores(
        rows.where(F.col("season").isin([season] if before is None else [season, before])), specs,
        ["player_team_season_id", "player_id", "team", "season", "_rk"]))
    now = roles.where(F.col("season") == season)
    lost = cut_lineage(roles.where(F.col("season") == before)
                       .join(squads.select("team").distinct(), "team", "left_semi")
                       .join(squads.select("team", "player_id").distinct(), ["team", "player_id"], "left_anti"))

    # A lost player's own new rows can be among the nearest, so that many more are searched.
    own = now.join(lost.select("role_id", "player_id").distinct(), ["role_id", "player_id"], "left_semi") \
             .groupBy("role_id", "player_id").count().agg(F.max("count")).first()[0] or 0
    teams = roles.select("_rk", "team").distinct()
    pairs = cosine_knn(vectors.join(teams, "_rk"), width, k + own, exclude_same="team", anchors=lost, candidates=now)

    comp = now.select("role_id", F.col("_rk").alias("comp_rk"), F.col("player_id").alias("_comp_player"),
                      F.col("role_score").alias("_comp_score"))
    gone = lost.select("role_id", "team", F.col("player_team_season_id").alias("lost_pts_id"),
                       F.col("_rk").alias("anchor_rk"), F.col("player_id").alias("_player"),
                       F.col("role_score").alias("_score"))
    nearest = Window.partitionBy("role_id", "anchor_rk").orderBy("distance", "comp_pts_id")
    found = pairs.drop("rank").join(comp, ["role_id", "comp_rk"]) \
                 .join(gone.select("role_id", "anchor_rk", "_player", "_score"), ["role_id", "anchor_rk"]) \
                 .where(F.col("_player") != F.col("_comp_player")) \
                 .withColumn("distance", F.round("distance", 9)) \
                 .withColumn("rank", F.row_number().over(nearest).cast("bigint")).where(F.col("rank") <= k) \
                 .select("role_id", "anchor_rk", "rank", "comp_pts_id", "distance",
                         (F.col("_comp_score") - F.col("_score")).alias("score_change"))
    return gone.join(found, ["role_id", "anchor_rk"], "left").select(
        "role_id", "team", "lost_pts_id", "rank", "comp_pts_id", "distance", "score_change")

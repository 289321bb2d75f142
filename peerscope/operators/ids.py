"""Surrogate keys: SHA-1 ids for players, team-seasons and player-team-seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.functions.columns import norm_identity_text, sha1_hex


def surrogate_ids(df: DataFrame) -> DataFrame:
    """Add ``player_id``, ``team_id`` and ``player_team_season_id``.

    ``player_id`` hashes the normalised player, nation and birth year, so names that
    differ only in case or outer white space share an id. ``team_id`` hashes team,
    league and season. The grain id hashes both ids with league and season as landed.
    """
    player_id = sha1_hex(norm_identity_text("player"), norm_identity_text("nation"),
                         norm_identity_text("born"))
    team_id = sha1_hex(norm_identity_text("team"), norm_identity_text("league"),
                       norm_identity_text("season"))
    out = df.withColumns({"player_id": player_id, "team_id": team_id})
    grain = sha1_hex(F.col("player_id"), F.col("team_id"),
                     F.coalesce(F.col("league").cast("string"), F.lit("nan")),
                     F.coalesce(F.col("season").cast("string"), F.lit("nan")))
    return out.withColumn("player_team_season_id", grain)


def player_identity_variants(with_ids: DataFrame) -> DataFrame:
    """Player ids that merge several raw spellings of name, nation or birth year."""
    triple = F.struct("player", "nation", "born")
    grouped = with_ids.groupBy("player_id").agg(
        F.count_distinct(triple).alias("variants"),
        F.array_join(F.array_sort(F.collect_set("player")), "|").alias("example_names"),
    )
    return grouped.where(F.col("variants") > 1)

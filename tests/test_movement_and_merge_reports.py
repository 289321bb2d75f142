"""Reports on changes over time and on what the merge leaves out, on rows made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerscope.operators.movement import league_move_effects, shortlist_changes
from peerscope.operators.quality import (
    dropped_column_report, orphan_side_rows, reconcile_orphan_names, side_table_coverage)
from peerscope.operators.roles import RoleSpec, score_breakdown
from peerscope.preset import COMBINED_LEAGUE

KEY_SCHEMA = "league string, season string, team string, player string, nation string, born bigint"


def _role(weights=(), negatives=()):
    return RoleSpec("R", "R", "CB", (), tuple(weights), frozenset(negatives), (), frozenset(), (), ())


def test_dropped_columns_count_differences_over_shared_keys(spark):
    schema = KEY_SCHEMA + ", pos string, age string, playing_time_90s double, fetched_at timestamp"

    def table(*rows):
        df = spark.createDataFrame([("L", "S", "T", *r, "2024-01-01") for r in rows],
                                   schema.replace("timestamp", "string"))
        return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))

    standard = table(("a", None, 1, "DF", "27", 3.0), ("b", "X", None, None, "", float("nan")),
                     ("c", None, 1, "FW", "20", 1.0))
    side = table(("a", None, 1, "DF", "27-145", None), ("b", "X", None, "MF", None, 2.0),
                 ("elsewhere", None, 1, "GK", "1", 9.0))
    got = {tuple(r) for r in dropped_column_report({"standard": standard, "side": side}).collect()}
    assert got == {("side", "pos", 2, 0, 1, 0), ("side", "age", 2, 1, 0, 1),
                   ("side", "playing_time_90s", 2, 0, 1, 1)}
    empty = dropped_column_report({"standard": standard.limit(0), "side": side}).collect()
    assert len(empty) == 3 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in empty)


def test_orphans_are_matched_on_the_words_of_their_names(spark):
    def keys(*rows):
        return spark.createDataFrame([("L", "S", *r) for r in rows], KEY_SCHEMA)

    standard = keys(("T", "Ana Lopez", None, 1), ("T", "Jo Bo", "X", 2), ("T", "Jo Bo Jr", "X", 2),
                    ("U", "Ana Lopez", None, 1), ("T", "Kim", "X", None))
    side = keys(("T", "LOPEZ  ana ana Jr", None, 1), ("T", "jo bo", "X", 2), ("T", "Lopéz Ana", None, 1),
                ("T", " ", None, 1), ("T", "kim Ko", "X", None), ("T", "Kim", "X", None))
    got = {r["player"]: (r["candidates"], r["matched_player"], r["fills_gap"])
           for r in reconcile_orphan_names(standard, {"side": side}).collect()}
    assert got == {"LOPEZ  ana ana Jr": (1, "Ana Lopez", True), "jo bo": (2, None, None),
                   "Lopéz Ana": (0, None, None), " ": (0, None, None), "kim Ko": (1, "Kim", False)}


def test_keys_of_all_tables_are_compared_without_copying_them_to_every_task(spark):
    def keys(*players):
        return spark.createDataFrame([("L", None, "T", p, None, None) for p in players], KEY_SCHEMA)

    standard, sides = keys("a", "a", "b"), {"one": keys("a", "c", "c"), "two": keys("c", "b", "a")}
    orphans, coverage = orphan_side_rows(standard, sides), side_table_coverage(standard, sides)
    assert {(r.stat_type, r.season, r.player, r.rows) for r in orphans.collect()} == {
        ("one", None, "c", 2), ("two", None, "c", 1)}
    assert {tuple(r) for r in coverage.collect()} == {("one", "L", None, 2, 1, 1, 0.5), ("two", "L", None, 2, 2, 0, 1.0)}
    for report in (orphans, coverage):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "BroadcastExchange" not in plan


def test_contributions_add_up_to_the_score(spark):
    role = _role([("a", 1.0), ("b_neg", 2.0), ("a", 1.0), ("unknown", 5.0)], ["b_neg"])
    df = spark.createDataFrame([("x", 80.0, 30.0, 75.0), ("unscored", 1.0, 1.0, None)],
                               "player_team_season_id string, pct_a double, pct_b double, score_R double")
    got = {tuple(r) for r in score_breakdown(df, [role], {"b_neg": "b"}, ("a", "b")).collect()}
    assert got == {("R", "x", "a", "a", 0.5, 80.0, 40.0), ("R", "x", "b_neg", "b", 0.5, 70.0, 35.0)}


def test_league_moves_compare_main_rows_of_following_seasons(spark):
    rows = [("p", "1", "A", "i1", 900, 1.0, 10.0), ("p", "1", "B", "i2", 800, 9.0, 90.0),
            ("p", "3", "B", "i3", 900, 3.0, 30.0), ("p", "4", "B", "i4", 900, 5.0, 50.0),
            ("p", "4", COMBINED_LEAGUE, "i0", 990, 5.0, 50.0),
            ("q", "1", "A", "i5", 900, 3.0, 20.0), ("q", "2", "B", "i6", 900, 4.0, 40.0),
            ("r", "1", "A", "i7", 900, None, None), ("r", "2", "B", "i8", 900, 4.0, 40.0)]
    fact = spark.createDataFrame(rows, "player_id string, season string, league string, "
                                       "player_team_season_id string, minutes bigint, m double, pct_m double")
    assert [tuple(r) for r in league_move_effects(fact, ["m"]).collect()] == \
        [("A", "B", "m", 2, 2.0, 3.5, 15.0, 35.0)]


def test_shortlist_changes_rank_the_whole_pool(spark):
    def scored(scores):
        rows = [(i, f"p{i}", "t", "L", "S", 900, s) for i, s in scores.items()]
        return spark.createDataFrame(rows, "player_team_season_id string, player_id string, team_id string, "
                                           "league string, season string, minutes bigint, score_R double")

    before = scored({"a": 9.0, "b": 8.0, "c": 7.0, "d": 6.0, "gone": 8.5})
    after = scored({"a": 9.0, "b": 5.0, "c": 7.0, "d": 7.0, "e": None})

    def changes(x, y):
        return {r["player_team_season_id"]: (r["change"], r["previous_rank"], r["current_rank"], r["rank_change"])
                for r in shortlist_changes(x, y, [_role()], n=2).collect()}

    assert changes(before, after) == {"gone": ("left", 2, None, None), "c": ("entered", 4, 2, 2)}
    assert changes(after, before) == {"gone": ("entered", None, 2, None), "c": ("left", 2, 4, -2)}

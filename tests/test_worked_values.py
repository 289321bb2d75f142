"""Operators on a few rows whose results are worked out by hand."""

from __future__ import annotations

from datetime import datetime

from peerscope.operators.clean import canonical_metrics
from peerscope.operators.conform import prefix_columns, select_existing
from peerscope.operators.marts import dim_player, dim_team, fact_player_season
from peerscope.operators.quality import coverage_report, duplicate_report
from peerscope.operators.ranking import percentiles_long, pivot_percentiles, value_counts
from peerscope.operators.roles import RoleSpec, role_eligibility
from peerscope.preset import KEY


def spec(must_have=(), subs=()):
    return RoleSpec("R", "R", "CB", must_have, (), frozenset(), (), frozenset(), subs, ())


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_first_failed_rule_is_named(spark):
    s = spec(must_have=(("minutes", 1000.0), ("clr_p90", 2.0)))
    df = spark.createDataFrame([("CB", 1000, 2.0), ("CF", 5, 0.0), ("CB", 999, 0.0), ("CB", 1200, None), (None, 1200, 3.0)],
                               "position_bucket string, minutes long, clr_p90 double")
    assert rows(role_eligibility(df, [s], carry=()), "eligible", "failed_rule") == [
        (True, None), (False, "bucket"), (False, "minutes"), (False, "clr_p90"), (False, "bucket")]


CLEAN = ("player_team_season_id string, player_id string, team_id string, league string, season string, "
         "position_bucket string, minutes long, x double")


def test_percentiles_of_a_few_rows_among_all(spark):
    league = [("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 4.0), ("e", None)]
    df = spark.createDataFrame([(i, i, "t", "L", "1", "CB", 900, x) for i, x in league]
                               + [("f", "f", "t", "M", "1", "CB", 900, 3.0)], CLEAN)
    counts = value_counts(df, ("x",))
    few = df.where("player_id in ('b', 'd', 'e')")
    long = percentiles_long(few, ("league_season", "multi_league_season"), ("x",), counts=counts)
    got = {(r.player_id, r.pct_scope): r.kpi_pct for r in long.collect()}
    assert got == {("b", "league_season"): 62.5, ("d", "league_season"): 100.0, ("e", "league_season"): None,
                   ("b", "multi_league_season"): 50.0, ("d", "multi_league_season"): 100.0,
                   ("e", "multi_league_season"): None}
    wide = pivot_percentiles(long, "multi_league_season", ("x", "y"))
    assert sorted(rows(wide, "player_team_season_id", "pct_x", "pct_y")) == [("b", 50.0, None), ("d", 100.0, None), ("e", None, None)]


def test_metrics_of_one_row(spark):
    base = spark.createDataFrame([(3.0, 4.0, 5.0, 6.0, 71.5, float("nan")), (0.0, 4.0, 5.0, 6.0, None, 0.25)],
                                 "playing_time_90s double, possession__carries_mis double, possession__carries_dis double, "
                                 "passing__kp double, passing__total_cmppct double, per_90_minutes_npxg double")
    out = canonical_metrics(base)
    assert rows(out, "mis_dis_p90", "key_passes_p90", "pass_cmp_pct", "Per_90_Minutes_npxG", "clr_p90") == [
        (4.0 / 3 + 5.0 / 3, 2.0, 71.5, None, None), (None, None, None, 0.25, None)]


def test_marts_take_the_first_row(spark):
    held = [("2425", "L", "t2", "p", "xx", 1990, 34, "FW", "CF"), ("2324", "M", "t1", "P ", "xx", 1990, 33, "MF", "DMCM"),
            ("2324", "L", "t3", "P", None, 1990, 32, "", "OTHER")]
    df = spark.createDataFrame([("same", "team", "row", *r, 900, 10.0, "league_season") for r in held],
                               "player_id string, team_id string, player_team_season_id string, season string, league string, "
                               "team string, player string, nation string, born long, age long, pos string, "
                               "position_bucket string, minutes long, nineties double, pct_scope_default string")
    assert rows(dim_player(df), "player_name", "nation", "age", "position_raw", "position_bucket") == [("P", None, 32, "", "OTHER")]
    assert rows(dim_team(df), "team_name", "league", "season") == [("t3", "L", "2324")]
    assert rows(fact_player_season(df, [], ()), "league", "season", "position_bucket") == [("L", "2324", "OTHER")]


def test_repeats_and_coverage(spark):
    at = [datetime(2025, 1, d) for d in (1, 2)]
    keys = [("L", "1", "t", "p", None, 1), ("L", "1", "u", "q", "xx", None)]
    df = spark.createDataFrame([(*keys[0], 5, at[0]), (*keys[0], 5, at[0]), (*keys[0], 6, at[1]), (*keys[1], 5, at[0])],
                               ", ".join(f"{k} {'long' if k == 'born' else 'string'}" for k in KEY) + ", v int, fetched_at timestamp")
    assert rows(duplicate_report({"s": df}), "input_rows", "kept_rows", "dropped_rows", "exact_repeat_rows", "refetch_keys") == [
        (4, 2, 2, 1, 1)]
    assert rows(coverage_report(df), "*") == [("L", "1", 4, 2, 2)]


def test_columns_are_prefixed_and_picked(spark):
    df = spark.createDataFrame([("L", 1, 2, 3)], "league string, pos int, kp int, ast int")
    assert prefix_columns(df, "passing").columns == ["league", "passing__kp", "passing__ast"]
    assert select_existing(df, ["kp", "none", "kp"], ["a", "k"]).columns == ["kp", "ast"]

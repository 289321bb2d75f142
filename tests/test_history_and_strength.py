"""Row versions, upserted logs and league strengths against plain Python."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscope.operators.conform import dedupe_latest_fetch, row_versions
from peerscope.operators.movement import league_adjusted_shortlist, league_strengths
from peerscope.operators.roles import RoleSpec
from peerscope.preset import COMBINED_LEAGUE
from peerscope.sources.stat_tables import read_stat_table


def test_versions_by_hand(spark):
    day = [datetime(2025, 1, d) for d in range(1, 9)]
    nan = float("nan")
    rows = [("a", 1.0, "x", day[0]), ("a", 1.0, "x", day[1]), ("a", 2.0, None, day[2]), ("a", 1.0, "x", day[3]),
            ("a", 1.0, "x", day[3]), ("b", nan, None, day[0]), ("b", nan, None, day[4]), ("b", None, None, day[5]),
            ("b", 9.0, None, day[5]), (None, 0.0, "", day[0]), (None, 0.0, None, day[6])]
    df = spark.createDataFrame(rows, "k string, v double, t string, fetched_at timestamp")
    out = row_versions(df, ("k",)).orderBy("k", "version")
    out = out.select("k", "version", "valid_from", "valid_to", "changed_columns")
    assert [tuple(r) for r in out.collect()] == [
        (None, 1, day[0], day[6], None), (None, 2, day[6], None, "t"),
        ("a", 1, day[0], day[2], None), ("a", 2, day[2], day[3], "v|t"), ("a", 3, day[3], None, "v|t"),
        ("b", 1, day[0], day[5], None), ("b", 2, day[5], None, "v")]


@pytest.mark.parametrize("when", ["2019-06-01", "2025-03-01", "2100-01-01"])
def test_versions_valid_at_a_time_are_what_was_known_then(spark, odd, when):
    rows = read_stat_table(spark, odd, "passing")
    history = row_versions(rows).where((F.col("valid_from") <= when) & (F.coalesce("valid_to", F.lit("2200-01-01")) > when))
    values = [c for c in rows.columns if c != "fetched_at"]
    known = dedupe_latest_fetch(rows.where(F.col("fetched_at") <= when)).select(*values)
    held = history.select(*values)
    assert held.count() == known.count() and held.exceptAll(known).count() == 0


SPEC = RoleSpec("R", "R", "CB", (), (), frozenset(), (), frozenset(), (), ())


def _pool(spark, rows):
    return spark.createDataFrame(
        [(f"id{i:03}", f"p{p}", lg, s, m, x) for i, (p, lg, s, m, x) in enumerate(rows)],
        "player_team_season_id string, player_id string, league string, season string, minutes long, score_R double")


def test_strengths_explain_what_moves_cost(spark):
    rows = [(1, "A", "1", 900, 70.0), (1, "B", "2", 900, 60.0),     # B is 10 stronger than A
            (2, "B", "1", 900, 50.0), (2, "C", "3", 900, 54.0),     # C is 4 weaker than B
            (3, "D", "1", 900, 90.0), (3, "D", "2", 900, 10.0),     # no move
            (4, "A", "1", 100, 1.0), (4, "B", "1", 999, 80.0), (4, "B", "2", 900, 10.0),  # played in B most
            (5, COMBINED_LEAGUE, "1", 900, 99.0), (6, "E", "1", 900, None)]
    out = league_adjusted_shortlist(_pool(spark, rows), [SPEC], 4).collect()
    mean = (0 + 10 + 6) / 3
    strength = {"A": -mean, "B": 10 - mean, "C": 6 - mean, "D": 0.0}
    kept = [(x + strength[lg], f"id{i:03}") for i, (_, lg, _, _, x) in enumerate(rows) if lg in strength]
    assert [r.player_team_season_id for r in out] == [i for _, i in sorted(kept, key=lambda k: (-k[0], k[1]))[:4]]
    assert all(abs(r.adjusted_score - r.role_score - strength[r.league]) < 1e-9 for r in out)
    assert {r.league: r.league_moves for r in out}["B"] == 2


def test_strengths_are_least_squares(spark):
    rng = np.random.default_rng(3)
    names = "ABCDEF"
    rows = [(p, names[rng.integers(0, 3) + 3 * (p % 2)], str(s), 900, float(rng.uniform(0, 100)))
            for p in range(60) for s in range(3)]
    pool = _pool(spark, rows).withColumnRenamed("score_R", "role_score").withColumn("role_id", F.lit("R"))
    got = {r.league: r.league_strength for r in league_strengths(pool).collect()}
    left, right = [], []
    for before, now in zip(rows, rows[1:]):
        if before[0] == now[0] and before[1] != now[1]:
            left.append([(n == now[1]) - (n == before[1]) for n in names])
            right.append(before[4] - now[4])
    want = np.linalg.lstsq(np.array(left, float), np.array(right), rcond=None)[0]
    assert np.allclose([got[n] for n in names], want)
    assert abs(sum(got[n] for n in "ABC")) < 1e-9 and abs(sum(got[n] for n in "DEF")) < 1e-9

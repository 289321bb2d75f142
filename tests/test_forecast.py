"""Forecasts of role scores: worked by hand, from the past alone, and closer than simpler guesses."""

from __future__ import annotations

import numpy as np
import pytest

from peerscope.operators.movement import score_forecast
from peerscope.operators.roles import RoleSpec, unpivot_scores
from peerscope.plans import stages
from peerscope.preset import COMBINED_LEAGUE

SPEC = RoleSpec("R", "R", "CB", (), (), frozenset(), (), frozenset(), (), ())


def _fact(spark, rows):
    return spark.createDataFrame(
        [(f"id{i}", p, league, s, m, x) for i, (p, league, s, m, x) in enumerate(rows)],
        "player_team_season_id string, player_id string, league string, season string, minutes long, score_R double")


def test_forecast_by_hand(spark):
    rows = [("a", "A", "2122", 900, 80.0), ("a", "A", "2223", 900, 90.0), ("a", "B", "2223", 100, 0.0),
            ("b", "A", "2122", 900, 20.0), ("b", "A", "2223", 900, 30.0), ("c", "A", "2223", 900, 50.0),
            ("gone", "A", "2122", 900, 45.0), ("b", COMBINED_LEAGUE, "2223", 999, 1.0),
            ("a", "A", "2324", 900, 5.0), ("new", "A", "2324", 900, 5.0), ("c", "A", "2122", 900, None)]
    got = {r.player_id: r for r in score_forecast(_fact(spark, rows), [SPEC], "2324", fade=0.5).collect()}
    assert {p: (r.last_season, r.last_score) for p, r in got.items()} == {
        "a": ("2223", 90.0), "b": ("2223", 30.0), "c": ("2223", 50.0)}
    usual = (80 + 90 + 20 + 30 + 50 + 45) / 6
    luck = (2 * 25 + 2 * 25) / 2  # a and b each vary by 5 around their means
    skill = np.var([85, 25, 50, 45], ddof=1) - luck * (0.5 + 0.5 + 1 + 1) / 4
    for player, weight, form in (("a", 1.5, (90 + 40) / 1.5), ("b", 1.5, (30 + 10) / 1.5), ("c", 1.0, 50.0)):
        assert got[player].forecast == pytest.approx(usual + skill / (skill + luck / weight) * (form - usual))


@pytest.mark.parametrize("rows, want", [
    ([], []), ([("a", "A", "2223", 900, 70.0)], [70.0]),
    ([("a", "A", "9900", 900, 0.0), ("a", "A", "9899", None, 0.0)], [0.0])])
def test_forecast_of_few_rows(spark, rows, want):
    assert [r.forecast for r in score_forecast(_fact(spark, rows), [SPEC], "9999").collect()] == want


def test_forecast_beats_last_score_and_mean(spark, medium):
    config = stages.role_config(spark, medium)
    fact = stages.scored_from_clean(stages.clean_with_ids(spark, medium), config).where(f"league != '{COMBINED_LEAGUE}'")
    scores = unpivot_scores(fact, config.specs, ["player_id", "season", "minutes", "player_team_season_id"]).toPandas()
    scores = scores.sort_values(["minutes", "player_team_season_id"], ascending=[False, True]) \
                   .drop_duplicates(["player_id", "role_id", "season"])
    errors = []
    for target in ("2021", "2122", "2223", "2324"):
        got = score_forecast(fact, config.specs, target).toPandas()
        usual = scores[scores.season < target].groupby("role_id").role_score.mean().rename("usual")
        both = got.merge(scores[scores.season == target], on=["player_id", "role_id"]).join(usual, "role_id")
        errors.append(both[["forecast", "last_score", "usual"]].sub(both.role_score, axis=0))
    forecast, last, usual = np.sqrt(np.mean(np.concatenate(errors) ** 2, 0))
    assert sum(map(len, errors)) > 50 and forecast < 0.95 * last and forecast < usual

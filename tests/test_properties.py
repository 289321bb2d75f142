"""Laws the percentile, score and approximation operators must keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscope.operators.ranking import (
    approx_percentiles_wide, attach_scope, percentiles_long, ranked_under, scope_percentile_spread)
from peerscope.operators.roles import RoleSpec, score_roles
from peerscope.plans import stages
from peerscope.preset import KEY, METRIC_NAMES

PCTS = [f"pct_{m}" for m in METRIC_NAMES]


@pytest.fixture(scope="module")
def scored(spark, medium):
    config = stages.role_config(spark, medium)
    return config, stages.player_season_scored(spark, medium, config)


def test_percentiles_in_range_and_max_is_100(scored):
    _, df = scored
    for c in PCTS:
        assert df.where((F.col(c) <= 0) | (F.col(c) > 100)).count() == 0
    m = METRIC_NAMES[1]
    top = df.groupBy("league", "season", "position_bucket").agg(F.max(f"pct_{m}").alias("t"),
                                                               F.count(m).alias("n"))
    assert top.where((F.col("n") > 0) & (F.col("t") != 100.0)).count() == 0


def test_percentiles_ignore_partitioning(spark, medium, scored):
    _, df = scored
    shuffled = stages.scored_from_clean(
        stages.clean_with_ids(spark, medium).repartition(13, "player"),
        stages.role_config(spark, medium))
    diff = df.select(*KEY, *PCTS).exceptAll(shuffled.select(*KEY, *PCTS))
    assert diff.count() == 0


def test_wide_and_long_agree(spark, medium, scored):
    _, df = scored
    long = percentiles_long(stages.clean_with_ids(spark, medium))
    wide = df.select("player_team_season_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("kpi_name"), F.col(f"pct_{m}").alias("w")) for m in METRIC_NAMES])).alias("x")) \
        .select("player_team_season_id", "x.*")
    joined = long.join(wide, ["player_team_season_id", "kpi_name"])
    assert joined.count() == long.count()
    assert joined.where(~F.col("kpi_pct").eqNullSafe(F.col("w"))).count() == 0


def test_scores_in_range_and_scale_free(spark, scored):
    config, df = scored
    for c in [f"score_{r}" for r in config.role_ids]:
        assert df.where((F.col(c) < 0) | (F.col(c) > 100)).count() == 0
    scaled_specs = [RoleSpec(s.role_id, s.role_name, s.position_bucket, s.must_have,
                             tuple((k, w * 7.0) for k, w in s.weights), s.negative_keys,
                             s.similarity_features, s.similarity_inverted, s.subscores,
                             s.evidence_metrics) for s in config.specs]
    again = score_roles(df.drop(*[f"score_{r}" for r in config.role_ids]), scaled_specs, config.aliases)
    for r in config.role_ids:
        bad = df.join(again.select(*KEY, F.col(f"score_{r}").alias("again")),
                      [df[k].eqNullSafe(again[k]) for k in KEY]) \
                .where(F.abs(F.coalesce(F.col(f"score_{r}"), F.lit(-1.0)) -
                             F.coalesce(F.col("again"), F.lit(-1.0))) > 1e-9)
        assert bad.count() == 0


def test_approx_percentiles_within_one_point(spark, medium, scored):
    _, df = scored
    approx = approx_percentiles_wide(stages.clean_rows(spark, medium))
    a = approx.select(*KEY, *[F.col(c).alias(f"a_{c}") for c in PCTS])
    joined = df.join(a, [df[k].eqNullSafe(a[k]) for k in KEY])
    assert joined.count() == df.count()
    for c in PCTS:
        assert joined.where(~(F.col(c).isNull() == F.col(f"a_{c}").isNull())).count() == 0
        assert joined.where(F.abs(F.col(c) - F.col(f"a_{c}")) > 1.0).count() == 0
        assert joined.where((F.col(f"a_{c}") <= 0) | (F.col(f"a_{c}") > 100)).count() == 0


def test_large_peer_groups_are_ranked_in_bins(spark):
    """Groups cut into many bins, one value that most rows share, and missing values."""
    rows = [(i, "ab"[i % 2], None if i % 11 == 0 else 0.0 if i % 3 else float(i * 37 % 101)) for i in range(3000)]
    data = spark.createDataFrame(rows, "id int, g string, x double")
    got = ranked_under(data, ("own", "all"), ("x",), {"own": ("g",), "all": ()}, rows_per_bin=40).toPandas()
    assert sorted(got["id"]) == list(range(3000))
    assert np.allclose(got["own__x"], got.groupby("g")["x"].rank(pct=True) * 100, equal_nan=True)
    assert np.allclose(got["all__x"], got["x"].rank(pct=True) * 100, equal_nan=True)


def test_scope_spread_compares_scopes_within_wide_rows(spark):
    """Rows that share an id count as one, equal percentiles name the earlier scope, and missing
    values give no row. Twenty-fold long rows are made only after rows were gathered by id."""
    rows = [("a", 10.0, 30.0, None, None), ("a", 40.0, 20.0, None, None), ("b", 50.0, 50.0, 5.0, 7.0)]
    wide = spark.createDataFrame(rows, "player_team_season_id string, own__x double, all__x double, "
                                       "own__y double, all__y double")
    out = scope_percentile_spread(wide, ("own", "all"), ("x", "y"))
    assert sorted(map(tuple, out.collect())) == [
        ("a", "x", 10.0, 40.0, 30.0, "own"), ("b", "x", 50.0, 50.0, 0.0, "own"), ("b", "y", 5.0, 7.0, 2.0, "all")]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # what comes first in a plan runs last


def test_another_scope_is_attached_without_long_rows(spark):
    """Ranking scored rows themselves gives what their long percentiles hold, also where rows share an id."""
    rows = [(f"id{i % 35}", "p", "t", "AB"[i % 2], str(i % 3), "CB", i, None if i % 7 == 0 else float(i * 37 % 11), -1.0)
            for i in range(40)]
    scored = spark.createDataFrame(rows, "player_team_season_id string, player_id string, team_id string, league string, "
                                         "season string, position_bucket string, minutes int, x double, pct_x double")
    scope = "league_multi_season"
    long = percentiles_long(scored, (scope,), ("x",))
    got, want = (sorted(map(tuple, attach_scope(scored, fact, scope, ("x",)).select("minutes", "x", "pct_x").collect()), key=lambda r: r[0])
                 for fact in (None, long))
    assert len(got) == 40 and [r[0] for r in got] == [r[0] for r in want]
    assert all(a[2] == b[2] for a, b in zip(got, want, strict=True)) and any(r[2] is not None for r in got)

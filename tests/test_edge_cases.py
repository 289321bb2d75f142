"""Hand-computed edge cases for single operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerscope.functions.columns import evidence_text, parse_decimal_text
from peerscope.operators.clean import classify_position, player_season_clean
from peerscope.operators.conform import dedupe_columns, dedupe_latest_fetch, flatten_header_name
from peerscope.operators.ids import surrogate_ids
from peerscope.operators.ranking import attach_rank_pct
from peerscope.operators.roles import RoleSpec, score_roles

KEY_SCHEMA = "league string, season string, team string, player string, nation string, born bigint"


def test_flatten_header_names():
    assert flatten_header_name(("Total", "Cmp%")) == "Total_Cmppct"
    assert flatten_header_name(("Playing Time", "Min")) == "Playing_Time_Min"
    assert flatten_header_name(("PrgP", "")) == "PrgP"
    assert flatten_header_name((float("nan"), "KP")) == "KP"


def test_coerce_numeric_text(spark):
    rows = [(" 12 ",), ("x",), ("1,234",), ("NaN",), ("1d",), ("27-145",), ("",), (None,), ("-3.5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(parse_decimal_text("t")).collect()]
    assert got == [12.0, None, None, None, None, None, None, None, -3.5]


def test_dedupe_keeps_latest_then_first_row(spark):
    # Made-up fetch log rows for one key.
    rows = [("L", "2425", "T", "P", None, None, None, "2024-01-01 00:00:00"),
            ("L", "2425", "T", "P", None, None, 5.0, "2024-01-01 00:00:00"),
            ("L", "2425", "T", "P", None, None, 1.0, "2023-01-01 00:00:00")]
    df = spark.createDataFrame(rows, KEY_SCHEMA + ", x double, ts string") \
              .withColumn("fetched_at", F.to_timestamp("ts")).drop("ts")
    out = dedupe_latest_fetch(df).collect()
    assert len(out) == 1 and out[0]["x"] is None


def test_dedupe_columns_keeps_first(spark):
    rows = [(1, 2, 3, 1), (5, 0, 5, None), (None, 0, None, 2)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int").toDF("a", "b", "a", "a")
    kept, dropped = dedupe_columns(df)
    assert kept.columns == ["a", "b"] and [r["a"] for r in kept.collect()] == [1, 5, None]
    assert [tuple(r) for r in dropped.collect()] == [("a", 0, 2, 1), ("a", 0, 3, 2)]
    assert dedupe_columns(kept)[1].count() == 0


def _classify(spark, pos, aerial=None, crosses=None, xa=None, clr=None):
    df = spark.createDataFrame([(pos, aerial, crosses, xa, clr)],
                               "pos string, aerial_win_pct double, crosses_pa_p90 double, "
                               "xa_p90 double, clr_p90 double")
    r = classify_position(df).first()
    return r["position_bucket"], r["position_bucket_reason"]


def test_classify_position_rules(spark):
    assert _classify(spark, "DF", aerial=55.0, crosses=2.0) == ("CB", "DF_CB_AERIAL")
    assert _classify(spark, "DF, MF") == ("DMCM", "DFMF_DEFAULT")
    assert _classify(spark, "DF,GK") == ("GK", "POS_HAS_GK")
    assert _classify(spark, "DF,FW") == ("OTHER", "POS_DFFW")
    assert _classify(spark, "df") == ("OTHER", "POS_UNKNOWN")
    assert _classify(spark, None) == ("OTHER", "POS_UNKNOWN")
    assert _classify(spark, "FW, MF") == ("WIDE", "POS_MF_FW")
    assert _classify(spark, "DF", crosses=1.2) == ("FB", "DF_FB_CROSSES")


def test_min_minutes_filter(spark):
    rows = [("L", "1", "T", f"P{i}", "n", 1990, "MF", "27", m, 10.0) for i, m in
            enumerate(["899", "900", None])]
    base = spark.createDataFrame(rows, KEY_SCHEMA + ", pos string, age string, "
                                 "playing_time_min string, playing_time_90s double")
    out = player_season_clean(base).select("minutes").collect()
    assert [r[0] for r in out] == [900]


def test_surrogate_ids_known_values(spark):
    df = spark.createDataFrame([("L1", "2425", "Alpha FC", "  Ana Ríos ", "ESP", 1998)], KEY_SCHEMA)
    r = surrogate_ids(df).first()
    assert r["player_id"] == "96bbad22d28cb8e1ab230007d57a11b98d680b7c"
    assert r["team_id"] == "d3ddbec1dc45678467e96f2cd0ba25b2f8846cb5"
    assert r["player_team_season_id"] == "b261c74fcb2d5293da3b91399914c0b2c2afd09e"


def test_average_rank_percentiles(spark):
    rows = [("a", 10.0), ("a", 20.0), ("a", 20.0), ("a", 40.0), ("a", None),
            ("b", 7.0), (None, 3.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = sorted((r["g"] or "", r["x"] if r["x"] is not None else -1, r["p"])
                 for r in attach_rank_pct(df, ["g"], "x", "p").collect())
    assert got == [("", 3.0, 75.0), ("", 3.0, 75.0), ("a", -1, None), ("a", 10.0, 25.0),
                   ("a", 20.0, 62.5), ("a", 20.0, 62.5), ("a", 40.0, 100.0), ("b", 7.0, 100.0)]


# Invented roles and percentiles; the expected scores below are worked out by hand.
ALIASES = {"errors_or_dispossessed_neg": "errors_p90", "fouls_committed_neg": "fouls_p90"}


def _role(rid, bucket, minutes, weights, negatives):
    return RoleSpec(rid, rid, bucket, (("minutes", minutes),), tuple(weights), frozenset(negatives),
                    (), frozenset(), (), ())


ROLES = [
    _role("STOPPER", "CB", 450, [("clr_p90", .5), ("errors_or_dispossessed_neg", .25), ("pass_cmp_pct", .25)],
          ["errors_or_dispossessed_neg"]),
    _role("ANCHOR", "DMCM", 700, [("tkl_int_p90", .75), ("fouls_committed_neg", .25)],
          ["fouls_committed_neg"]),
    _role("RUNNER", "WIDE", 700, [("xa_p90", .2), ("sca_p90", .8)], []),
]
BASE_ROW = {"position_bucket": "CB", "minutes": 820, "pct_clr_p90": 44.0, "pct_errors_p90": 20.0,
            "pct_pass_cmp_pct": 52.0, "pct_tkl_int_p90": 36.0, "pct_fouls_p90": 8.0,
            "pct_xa_p90": 15.0, "pct_sca_p90": 65.0}


def _scores(spark, **override):
    row = {**BASE_ROW, **override}
    cols = [c for c in BASE_ROW if c in row]
    schema = ", ".join(f"`{c}` {'string' if c == 'position_bucket' else 'bigint' if c == 'minutes' else 'double'}"
                       for c in cols)
    df = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    return score_roles(df, ROLES, ALIASES).first().asDict()


@pytest.mark.parametrize("override,role,expected", [
    ({}, "STOPPER", 55.0),  # 22 + 0.25 * 80 + 13
    ({"pct_clr_p90": 96.0}, "STOPPER", 81.0),
    ({"pct_errors_p90": 60.0}, "STOPPER", 45.0),
    ({"position_bucket": "DMCM"}, "ANCHOR", 50.0),  # 27 + 0.25 * 92
    ({"position_bucket": "DMCM", "pct_tkl_int_p90": 88.0}, "ANCHOR", 89.0),
    ({"position_bucket": "WIDE"}, "RUNNER", 55.0),  # 3 + 52
    ({"position_bucket": "WIDE", "pct_sca_p90": 5.0}, "RUNNER", 7.0),
])
def test_role_scores(spark, override, role, expected):
    assert _scores(spark, **override)[f"score_{role}"] == pytest.approx(expected, abs=1e-9)


def test_role_score_nulls_and_eligibility(spark):
    base = _scores(spark)
    assert base["score_ANCHOR"] is None and base["score_RUNNER"] is None
    assert _scores(spark, position_bucket="WIDE")["score_STOPPER"] is None
    assert _scores(spark, pct_clr_p90=None)["score_STOPPER"] is None
    all50 = {k: 50.0 for k in BASE_ROW if k.startswith("pct_")}
    assert _scores(spark, **all50)["score_STOPPER"] == pytest.approx(50.0, abs=1e-9)


def test_evidence_text_rounds_half_even(spark):
    df = spark.createDataFrame([(0.125, 62.5), (2.675, 87.5), (None, 1.0)], "v double, p double")
    got = [r[0] for r in df.select(evidence_text("xa_p90", "v", "p")).collect()]
    assert got == ["xa_p90=0.12 (p62)", "xa_p90=2.67 (p88)", None]


def _long(spark, values, inverted=False):
    rows = [("R", f"k{i}", f"id{i}", "f", 0, inverted, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "role_id string, _rk string, player_team_season_id string, "
                                       "feature string, fidx int, inverted boolean, raw_value double")

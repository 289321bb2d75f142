"""Mart grains, shortlist rules and CSV round trips."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peerscope.operators import quality
from peerscope.operators.marts import dim_player, fact_role_profile_card, role_profile_card
from peerscope.operators.ranking import fact_percentiles, ranked_under
from peerscope.operators.roles import unpivot_scores
from peerscope.plans import stages
from peerscope.preset import STAT_TABLES
from peerscope.sources import sinks
from peerscope.sources.stat_tables import read_stat_table


def _unique(df, cols):
    return df.groupBy(*cols).count().where("count > 1").count() == 0


def test_csv_keeps_empty_and_missing_values_apart(spark, scratch):
    rows = [("", None, 1.5), (None, "", None), (" a ", '"', float("nan")), (",\n", "\\N", 0.1 + 0.2), ('""', "null", -0.0)]
    table = spark.createDataFrame(rows, "s string, t string, x double")
    path = tempfile.mkdtemp(prefix="csv-", dir=scratch) + "/t"
    assert sorted(map(str, sinks.csv_round_trip(table, path).collect())) == sorted(map(str, table.collect()))


def test_a_changed_value_fails_the_export(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, None)], "i int, t string")
    written = sinks.contents(table)
    for i, rows in enumerate(([(1, "b"), (2, None)], [(1, None), (2, "a")], [(1, "a"), (2, "")], [(1, "a")])):
        path = f"{tempfile.mkdtemp(prefix='csv-', dir=scratch)}/{i}"
        sinks.write_csv(spark.createDataFrame(rows, table.schema), path)
        with pytest.raises(sinks.ExportMismatch):
            sinks.check_csv(spark, path, table.schema, written)
    assert sinks.contents(table.orderBy("t")) == written


def test_small_partitions_get_one_file(spark, tmp_path):
    table = spark.range(3000).withColumn("p", F.col("id") % 4).repartition(50)
    sinks.write_parquet(table, f"{tmp_path}/t", ("p",))
    assert [len(list(p.glob("*.parquet"))) for p in (tmp_path / "t").glob("p=*")] == [1] * 4


def test_rows_of_large_partitions_stay_where_they_are(spark, tmp_path):
    table = spark.range(3000).withColumn("p", F.col("id") % 4).repartition(5)
    back = sinks.write_and_read_parquet(table, f"{tmp_path}/t", ("p",), gather=False)
    assert [len(list(p.glob("*.parquet"))) for p in (tmp_path / "t").glob("p=*")] == [5] * 4
    assert sorted(map(tuple, back.collect())) == [(i, i % 4) for i in range(3000)]


def test_dimensions_need_no_percentiles(spark, small):
    dims = stages.clean_with_ids(spark, small, materialize=False)
    plan = dim_player(dims)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "kpi_name" not in plan


def test_keys_are_checked_in_one_pass(spark, odd):
    tables = {t: read_stat_table(spark, odd, t) for t in STAT_TABLES}
    report, observed = quality.key_violations(tables)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(STAT_TABLES)
    assert "performance_gls" not in plan  # only keys and fetch times are read
    none, empty = quality.key_violations({"standard": tables["standard"].where("false")})
    assert none.collect() == [] and empty["standard"].get == {"most_rows": None}


def test_unlisted_roles_follow_by_id():
    from peerscope.operators.roles import RoleSpec, ordered_role_specs

    def spec(rid):
        return RoleSpec(rid, rid, "CB", (), (), frozenset(), (), frozenset(), (), ())
    got = [s.role_id for s in ordered_role_specs([spec("ZZ"), spec("PCF"), spec("AA"),
                                                  spec("BPCB")])]
    assert got == ["BPCB", "PCF", "AA", "ZZ"]


def test_cards_from_wide_rows_hold_what_a_join_of_long_rows_gives(spark, small):
    """Also where several rows share a grain id."""
    specs = stages.role_config(spark, small).specs
    scored = stages.player_season_scored(spark, small)
    scored = scored.unionByName(scored.where(F.col("season") == "2425"))
    wide = role_profile_card(scored, specs, ranked_under(scored))
    long = fact_role_profile_card(unpivot_scores(scored, specs), fact_percentiles(scored))
    assert wide.count() > 0
    assert wide.exceptAll(long).isEmpty() and long.exceptAll(wide).isEmpty()

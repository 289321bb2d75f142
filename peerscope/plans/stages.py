"""Stage builders: landed tables -> base -> clean -> scored, as lazy DataFrames.

Each builder takes the folder holding the landed tables (``root``). Stages that
several consumers read (cleaned rows with ids) are checkpointed to the shared
checkpoint folder so the merge runs once per job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.operators import conform
from peerscope.operators.clean import player_season_clean
from peerscope.operators.ids import surrogate_ids
from peerscope.operators.marts import dim_player
from peerscope.operators.ranking import (
    LONG_ROWS,
    attach_scope,
    percentiles_wide,
    ranked_under,
)
from peerscope.operators.roles import (
    RoleSpec,
    load_metric_aliases,
    load_role_specs,
    ordered_role_specs,
    score_column,
    score_roles,
)
from peerscope.preset import DEFAULT_SCOPE, METRIC_NAMES, MIN_MINUTES, SCOPES, STAT_TABLES
from peerscope.session import cut_lineage
from peerscope.sources.stat_tables import (
    read_metric_aliases,
    read_role_specs,
    read_stat_bundle,
)


@dataclass(frozen=True)
class RoleConfig:
    specs: tuple[RoleSpec, ...]
    aliases: dict

    @property
    def role_ids(self) -> list[str]:
        return [s.role_id for s in ordered_role_specs(self.specs)]


def role_config(spark: SparkSession, root: str) -> RoleConfig:
    """Role specs and weight-key aliases from the configuration tables."""
    return RoleConfig(tuple(load_role_specs(read_role_specs(spark, root))),
                      load_metric_aliases(read_metric_aliases(spark, root)))


def player_season_base(spark: SparkSession, root: str, leagues: Sequence[str] | None = None,
                       seasons: Sequence[str] | None = None,
                       fetched_by: str | None = None, record: str | None = None) -> DataFrame:
    """All stat tables deduped to their latest fetch and merged onto ``standard``.

    ``fetched_by`` (a UTC time) leaves out later fetches; ``record`` is the folder that remembers
    which landed files were checked."""
    tables = read_stat_bundle(spark, root, STAT_TABLES, leagues, seasons, record)
    return conform.merge_bundle({t: fetched_between(df, None, fetched_by) for t, df in tables.items()})


def fetched_between(stats: DataFrame, since: str | None, until: str | None) -> DataFrame:
    """Stat rows fetched after ``since`` and at or before ``until`` (UTC times; None: no bound)."""
    def time(text: str):
        return F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))

    if since is not None:
        stats = stats.where(F.col("fetched_at") > time(since))
    return stats if until is None else stats.where(F.col("fetched_at") <= time(until))


def clean_rows(spark: SparkSession, root: str, min_minutes: float | None = MIN_MINUTES,
               exclude_goalkeepers: bool = True, **read) -> DataFrame:
    return player_season_clean(player_season_base(spark, root, **read), min_minutes,
                               exclude_goalkeepers)


def clean_with_ids(spark: SparkSession, root: str, materialize: bool = True, **kw) -> DataFrame:
    """Cleaned rows plus surrogate ids; checkpointed when ``materialize``."""
    df = surrogate_ids(clean_rows(spark, root, **kw))
    return cut_lineage(df) if materialize else df


def scored_from_clean(clean_ids: DataFrame, config: RoleConfig,
                      scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Cleaned rows with ids -> default-scope percentiles -> role scores."""
    clean_cols = [c for c in clean_ids.columns
                  if c not in ("player_id", "team_id", "player_team_season_id")]
    ordered = clean_ids.select(*clean_cols, "player_id", "team_id", "player_team_season_id")
    wide = percentiles_wide(ordered, METRIC_NAMES, scope)
    wide = wide.withColumn("pct_scope_default", F.lit(scope))
    return score_roles(wide, config.specs, config.aliases)


def player_season_scored(spark: SparkSession, root: str, config: RoleConfig | None = None,
                         materialize: bool = True) -> DataFrame:
    """The scored stage table: clean + ids + default-scope percentiles + role scores."""
    config = config or role_config(spark, root)
    scored = scored_from_clean(clean_with_ids(spark, root, materialize=False), config)
    return cut_lineage(scored) if materialize else scored


def ranked_in_all_scopes(scored: DataFrame, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Ids, metrics and percentiles under all scopes (see ``ranked_under``) of scored rows. Those under
    ``scope``, by which the rows were scored, aren't ranked again."""
    known = [F.col(f"pct_{m}").alias(f"{scope}__{m}") for m in METRIC_NAMES]
    return ranked_under(scored.select(*LONG_ROWS, *METRIC_NAMES, *known), [s for s in SCOPES if s != scope])


def scored_for_scope(scored: DataFrame, scope: str) -> DataFrame:
    """Scored rows with the percentile columns of ``scope`` (scores unchanged)."""
    return attach_scope(scored, None, scope)


def player_ages(scored: DataFrame) -> DataFrame:
    return dim_player(scored).select("player_id", "age")


def score_columns(config: RoleConfig) -> list[str]:
    return [score_column(r) for r in config.role_ids]

"""Role specifications, eligibility and weighted role scores.

A role names a position bucket, must-have minimums on raw metrics, weights on
percentiles (some inverted), similarity features, subscore groups and evidence
metrics. Role specs are configuration: a handful of rows read once to build column
expressions, so every role is scored in a single projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.preset import METRIC_NAMES, ROLE_ORDER


@dataclass(frozen=True)
class RoleSpec:
    role_id: str
    role_name: str
    position_bucket: str
    must_have: tuple[tuple[str, float], ...]
    weights: tuple[tuple[str, float], ...]
    negative_keys: frozenset[str]
    similarity_features: tuple[str, ...]
    similarity_inverted: frozenset[str]
    subscores: tuple[tuple[str, str, bool], ...]
    evidence_metrics: tuple[str, ...]


def load_role_specs(role_specs: DataFrame) -> list[RoleSpec]:
    """Role specs in role order (see ``ordered_role_specs``); a small configuration table."""
    specs = []
    for r in role_specs.collect():
        specs.append(RoleSpec(
            role_id=r["role_id"], role_name=r["role_name"], position_bucket=r["position_bucket"],
            must_have=tuple((m["metric"], float(m["min_value"])) for m in (r["must_have"] or [])),
            weights=tuple((w["weight_key"], float(w["weight"])) for w in (r["weights"] or [])),
            negative_keys=frozenset(r["negative_keys"] or []),
            similarity_features=tuple(r["similarity_features"] or []),
            similarity_inverted=frozenset(r["similarity_inverted"] or []),
            subscores=tuple((s["subscore"], s["metric"], bool(s["inverted"]))
                            for s in (r["subscores"] or [])),
            evidence_metrics=tuple(r["evidence_metrics"] or []),
        ))
    return ordered_role_specs(specs)


def load_metric_aliases(metric_aliases: DataFrame) -> dict[str, str]:
    """``{weight_key: metric}`` for weight keys that stand for a metric."""
    return {r["weight_key"]: r["metric"] for r in metric_aliases.collect()}


def ordered_role_specs(specs: Sequence[RoleSpec],
                       role_order: Sequence[str] = ROLE_ORDER) -> list[RoleSpec]:
    """Roles in ``role_order``, then any others by ``role_id``; the table's own row
    order carries no meaning."""
    rank = {r: i for i, r in enumerate(role_order)}
    return sorted(specs, key=lambda s: (rank.get(s.role_id, len(rank)), s.role_id))


def score_column(role_id: str) -> str:
    return f"score_{role_id}"


# ---------------------------------------------------------------------------
# Eligibility
# ---------------------------------------------------------------------------

def _must_have_value(metric: str, available: Sequence[str]) -> Column:
    if metric in available:
        return F.col(metric)
    return F.lit(None).cast("double")  # an unknown metric always fails


def eligibility(spec: RoleSpec, available: Sequence[str]) -> Column:
    """True iff the bucket matches and every must-have holds; NULL fails."""
    cond = F.col("position_bucket") == F.lit(spec.position_bucket)
    for metric, minimum in spec.must_have:
        cond = cond & (_must_have_value(metric, available) >= F.lit(minimum))
    return F.coalesce(cond, F.lit(False))


def failed_rule(spec: RoleSpec, available: Sequence[str]) -> Column:
    """NULL when eligible, ``bucket`` when the bucket differs, else the first failing metric."""
    chain = F.when(~F.coalesce(F.col("position_bucket") == F.lit(spec.position_bucket),
                               F.lit(False)), F.lit("bucket"))
    for metric, minimum in spec.must_have:
        passes = F.coalesce(_must_have_value(metric, available) >= F.lit(minimum), F.lit(False))
        chain = chain.when(~passes, F.lit(metric))
    return chain


def role_eligibility(clean: DataFrame, specs: Sequence[RoleSpec],
                     carry: Sequence[str] = ("league", "season", "team", "player", "nation", "born")) -> DataFrame:
    """One row per input row and role: ``eligible`` and ``failed_rule``.

    Roles are attached with a per-row explode of a literal array: no join.
    """
    available = clean.columns
    per_role = F.explode(F.array(*[
        F.struct(F.lit(s.role_id).alias("role_id"), eligibility(s, available).alias("eligible"),
                 failed_rule(s, available).alias("failed_rule"))
        for s in ordered_role_specs(specs)]))
    return clean.select(*carry, per_role.alias("_r")).select(*carry, "_r.*")


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------

def resolve_weights(spec: RoleSpec, aliases: Mapping[str, str],
                    metrics: Sequence[str] = METRIC_NAMES) -> list[tuple[str, str, float, bool]]:
    """Usable weights in file order as ``(key, metric, weight, inverted)``.

    A key maps through the aliases, else names a metric itself; keys whose metric is
    not computed are left out of both sums. Inversion is matched on the key.
    """
    out = []
    for key, weight in spec.weights:
        metric = aliases.get(key, key)
        if metric in metrics:
            out.append((key, metric, weight, key in spec.negative_keys))
    return out


def role_score(spec: RoleSpec, aliases: Mapping[str, str], available: Sequence[str],
               metrics: Sequence[str] = METRIC_NAMES) -> Column:
    """``sum(w * v) / sum(w)`` over usable weights, summed in file order.

    ``v`` is ``pct_<metric>`` or ``100 - pct_<metric>`` for an inverted key. NULL when
    the row is ineligible, any used percentile is NULL, or no weight is usable.
    """
    used = resolve_weights(spec, aliases, metrics)
    used = [u for u in used if f"pct_{u[1]}" in available]
    if not used:
        return F.lit(None).cast("double")
    total = None
    weight_sum = 0.0
    for _, metric, weight, inverted in used:
        v = F.col(f"pct_{metric}")
        if inverted:
            v = F.lit(100.0) - v
        term = F.lit(weight) * v
        total = term if total is None else total + term
        weight_sum += weight
    return F.when(eligibility(spec, available), total / F.lit(weight_sum))


def score_roles(df: DataFrame, specs: Sequence[RoleSpec], aliases: Mapping[str, str],
                metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Add ``score_<role_id>`` for every role (one projection, no shuffle)."""
    available = df.columns
    return df.withColumns({score_column(s.role_id): role_score(s, aliases, available, metrics)
                           for s in ordered_role_specs(specs)})


UNPIVOT_IDS = ("player_team_season_id", "player_id", "team_id", "league", "season",
               "position_bucket", "minutes")


def unpivot_scores(scored: DataFrame, specs: Sequence[RoleSpec],
                   carry: Sequence[str] = UNPIVOT_IDS) -> DataFrame:
    """One row per scored row and role with a non-NULL score: ids, role_id, role_score."""
    per_role = F.explode(F.array(*[
        F.struct(F.lit(s.role_id).alias("role_id"),
                 F.col(score_column(s.role_id)).alias("role_score"))
        for s in ordered_role_specs(specs)]))
    return (scored.select(*carry, per_role.alias("_r"))
                  .select(*carry, "_r.role_id", "_r.role_score")
                  .where(F.col("role_score").isNotNull()))


def best_role_fit(unpivoted: DataFrame) -> DataFrame:
    """Per grain id with any score: the best role (ties to the smallest role id)."""
    best = F.min(F.struct((-F.col("role_score")).alias("neg"), F.col("role_id").alias("rid"),
                          F.col("role_score").alias("score")))
    grouped = unpivoted.groupBy("player_team_season_id").agg(
        best.alias("_b"), F.count("role_score").alias("roles_scored"))
    return grouped.select("player_team_season_id", F.col("_b.rid").alias("best_role_id"),
                          F.col("_b.score").alias("best_score"), "roles_scored")


def role_pool_sizes(clean_scored: DataFrame, specs: Sequence[RoleSpec]) -> DataFrame:
    """Per role, league and season: rows in the role's bucket, eligible, and scored.

    Only league-seasons with at least one row of the role's bucket appear.
    """
    available = clean_scored.columns
    per_role = F.explode(F.array(*[
        F.struct(F.lit(s.role_id).alias("role_id"),
                 (F.col("position_bucket") == F.lit(s.position_bucket)).alias("in_bucket"),
                 eligibility(s, available).alias("eligible"),
                 F.col(score_column(s.role_id)).isNotNull().alias("scored"))
        for s in ordered_role_specs(specs)]))
    rows = clean_scored.select("league", "season", per_role.alias("_r")) \
                       .select("league", "season", "_r.*").where(F.col("in_bucket"))
    return rows.groupBy("role_id", "league", "season").agg(
        F.count(F.lit(1)).alias("bucket_rows"),
        F.count(F.when(F.col("eligible"), 1)).alias("eligible_rows"),
        F.count(F.when(F.col("scored"), 1)).alias("scored_rows"))


def team_role_depth(unpivoted: DataFrame) -> DataFrame:
    """Per team-season and role: scored players, best and mean score, best row.

    The best row breaks ties on higher minutes, then the smaller grain id.
    """
    best = F.min(F.struct((-F.col("role_score")).alias("a"),
                          (-F.coalesce(F.col("minutes"), F.lit(-1))).alias("b"),
                          F.col("player_team_season_id").alias("id")))
    grouped = unpivoted.groupBy("team_id", "league", "season", "role_id").agg(
        F.count(F.lit(1)).alias("eligible_players"), F.max("role_score").alias("best_score"),
        F.avg("role_score").alias("mean_score"), best.alias("_b"))
    return grouped.select("team_id", "league", "season", "role_id", "eligible_players",
                          "best_score", "mean_score", F.col("_b.id").alias("best_pts_id"))


def score_trajectory(unpivoted: DataFrame) -> DataFrame:
    """Per player and role: seasons scored, first and last season, best and latest score."""
    best = F.min(F.struct((-F.col("role_score")).alias("neg"), F.col("season").alias("s"),
                          F.col("role_score").alias("v")))
    latest = F.max(F.struct(F.col("season").alias("s"), F.col("role_score").alias("v")))
    grouped = unpivoted.groupBy("player_id", "role_id").agg(
        F.count_distinct("season").alias("seasons_scored"), F.min("season").alias("first_season"),
        F.max("season").alias("last_season"), best.alias("_b"), latest.alias("_l"))
    return grouped.select("player_id", "role_id", "seasons_scored", "first_season", "last_season",
                          F.col("_b.v").alias("best_score"), F.col("_b.s").alias("best_season"),
                          F.col("_l.v").alias("latest_score"))


def score_breakdown(scored: DataFrame, specs: Sequence[RoleSpec], aliases: Mapping[str, str],
                    metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """What each weighted metric adds to a role score: one row per scored row, role and weight key.

    ``share`` is the key's part of the role's usable weights, ``points`` the percentile it
    counts (turned round for a negative key), and the contributions add up to the score. A key
    that a role lists twice counts once, with both weights.
    """
    per_role = []
    for spec in ordered_role_specs(specs):
        weights: dict[tuple[str, str, bool], float] = {}
        for key, metric, weight, inverted in resolve_weights(spec, aliases, metrics):
            weights[key, metric, inverted] = weights.get((key, metric, inverted), 0.0) + weight
        total = sum(weights.values())
        parts = []
        for (key, metric, inverted), weight in weights.items():
            pct = F.col(f"pct_{metric}")
            parts.append(F.struct(
                F.lit(spec.role_id).alias("role_id"), F.lit(key).alias("weight_key"),
                F.lit(metric).alias("metric"), F.lit(weight / total if total else None).cast("double").alias("share"),
                (F.lit(100.0) - pct if inverted else pct).alias("points")))
        if parts:
            per_role.append(F.when(F.col(score_column(spec.role_id)).isNotNull(), F.array(*parts)))
    exploded = scored.select("player_team_season_id",
                             F.explode(F.flatten(F.array_compact(F.array(*per_role)))).alias("_p"))
    return exploded.select("_p.role_id", "player_team_season_id", "_p.weight_key", "_p.metric",
                           "_p.share", "_p.points",
                           (F.col("_p.share") * F.col("_p.points")).alias("contribution"))

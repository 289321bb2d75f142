"""The shipped football-recruitment preset.

Operators take metrics, rules, scopes and roles as arguments; this module holds the
values the football setup uses. Roles themselves come from the ``role_specs`` and
``metric_aliases`` tables (see ``peerscope.operators.roles``).
"""

from __future__ import annotations

from dataclasses import dataclass

#: Natural key of every stat table and of the cleaned rows.
KEY = ("league", "season", "team", "player", "nation", "born")

#: Player identity inside a league-season (the key without team and league/season).
IDENTITY = ("player", "nation", "born")

#: The eight landed stat tables; ``standard`` is the driving table of the merge.
STAT_TABLES = ("standard", "passing", "defense", "possession", "goal_shot_creation",
               "misc", "shooting", "playing_time")
SIDE_TABLES = STAT_TABLES[1:]

#: Columns a side table repeats from ``standard``; dropped before the merge.
SIDE_TABLE_REPEATS = ("pos", "age", "playing_time_90s")


@dataclass(frozen=True)
class Metric:
    """A canonical metric: a per-90 rate of a season total, or a value taken as landed.

    ``sources`` are base-table columns (``<table>__<column>`` for side tables). A rate
    with two sources is the sum of both rates.
    """

    name: str
    kind: str  # "rate" or "as_is"
    sources: tuple[str, ...]


#: The twenty canonical metrics, in output order, with the base column each comes from.
METRICS: tuple[Metric, ...] = (
    Metric("pass_cmp_pct", "as_is", ("passing__total_cmppct",)),
    Metric("passes_att_p90", "rate", ("passing__total_att",)),
    Metric("prog_passes_p90", "rate", ("passing__prgp",)),
    Metric("passes_final_third_p90", "rate", ("passing__final_third",)),
    Metric("long_pass_cmp_pct", "as_is", ("passing__long_cmppct",)),
    Metric("key_passes_p90", "rate", ("passing__kp",)),
    Metric("xa_p90", "rate", ("passing__expected_xa",)),
    Metric("crosses_pa_p90", "rate", ("passing__crspa",)),
    Metric("tkl_int_p90", "rate", ("defense__tkl_plus_int",)),
    Metric("clr_p90", "rate", ("defense__clr",)),
    Metric("errors_p90", "rate", ("defense__err",)),
    Metric("aerial_win_pct", "as_is", ("misc__aerial_duels_wonpct",)),
    Metric("prog_carries_p90", "rate", ("possession__carries_prgc",)),
    Metric("carries_pa_p90", "rate", ("possession__carries_cpa",)),
    Metric("succ_takeons_p90", "rate", ("possession__take_ons_succ",)),
    Metric("takeon_succ_pct", "as_is", ("possession__take_ons_succpct",)),
    Metric("sca_p90", "as_is", ("goal_shot_creation__sca_sca90",)),
    Metric("mis_dis_p90", "rate", ("possession__carries_mis", "possession__carries_dis")),
    Metric("fouls_p90", "rate", ("misc__performance_fls",)),
    Metric("Per_90_Minutes_npxG", "as_is", ("per_90_minutes_npxg",)),
)
METRIC_NAMES: tuple[str, ...] = tuple(m.name for m in METRICS)

#: Base columns for exposure: minutes as landed text and the 90-minute count.
MINUTES_SOURCE = "playing_time_min"
NINETIES_SOURCE = "playing_time_90s"

#: Peer scopes: the columns whose values define a peer group.
SCOPES: dict[str, tuple[str, ...]] = {
    "league_season": ("league", "season", "position_bucket"),
    "league_multi_season": ("league", "position_bucket"),
    "multi_league_season": ("season", "position_bucket"),
    "multi_league_multi_season": ("position_bucket",),
}
DEFAULT_SCOPE = "league_season"


@dataclass(frozen=True)
class PositionRules:
    """Explainable position classification.

    ``base_classes`` maps a normalised position string to a base class. The first
    matching rule wins: a position containing ``gk_marker`` is a goalkeeper; fixed
    classes map straight to a bucket; the DF and DF,MF classes split on thresholds.
    """

    base_classes: tuple[tuple[str, str], ...]
    fixed: tuple[tuple[str, str, str], ...]          # (base class, bucket, reason)
    df_rules: tuple[tuple[str, float, str, str], ...]  # (metric, min, bucket, reason)
    df_default: tuple[str, str]
    dfmf_rules: tuple[tuple[str, float, str, str], ...]
    dfmf_default: tuple[str, str]
    gk_marker: str = "GK"
    goalkeeper_bucket: str = "GK"
    other_bucket: str = "OTHER"


#: Shipped position map and split thresholds.
POSITION_RULES = PositionRules(
    # normalised position -> base class
    base_classes=(
        ("GK", "GK"), ("DF", "DF"), ("MF", "MF"), ("FW", "FW"),
        ("DF,MF", "DFMF"), ("MF,DF", "MFDF"), ("MF,FW", "MFFW"),
        ("FW,MF", "FWMF"), ("DF,FW", "DFFW"), ("FW,DF", "FWDF"),
    ),
    # base class -> bucket, reason (checked in this order after the goalkeeper rule)
    fixed=(
        ("FW", "CF", "POS_FW_ONLY"),
        ("MFFW", "WIDE", "POS_MF_FW"),
        ("FWMF", "WIDE", "POS_MF_FW"),
        ("MF", "DMCM", "POS_MF_ONLY"),
        ("MFDF", "DMCM", "POS_MF_DF"),
    ),
    # DF split: centre-back signals first, then full-back signals
    df_rules=(
        ("aerial_win_pct", 55.0, "CB", "DF_CB_AERIAL"),
        ("clr_p90", 4.0, "CB", "DF_CB_CLEARANCES"),
        ("crosses_pa_p90", 1.2, "FB", "DF_FB_CROSSES"),
        ("xa_p90", 0.08, "FB", "DF_FB_XA"),
    ),
    df_default=("CB", "DF_DEFAULT"),
    # DF,MF split
    dfmf_rules=(
        ("crosses_pa_p90", 1.0, "FB", "DFMF_FB_CROSSES"),
        ("xa_p90", 0.06, "FB", "DFMF_FB_XA"),
    ),
    dfmf_default=("DMCM", "DFMF_DEFAULT"),
)

MIN_MINUTES = 900

#: Label of the combined selector that copies rows of the five largest leagues.
COMBINED_LEAGUE = "Core 5 Leagues Combined"

#: Leagues and seasons of a configured refresh.
REFRESH_LEAGUES = (COMBINED_LEAGUE, "BRN-Eerste Divisie", "CDR-Superliga", "DUN-Premier Division",
                   "ELS-Liga Mayor")
REFRESH_SEASONS = ("2324", "2425")

#: Risk flags: (flag, column, low bound, high bound); a NULL input raises no flag.
RISK_FLAGS: tuple[tuple[str, str, float | None, float | None], ...] = (
    ("LOW_MINUTES", "minutes", 900, 1200),
    ("HIGH_ERRORS", "pct_errors_p90", 90, None),
    ("HIGH_TURNOVERS", "pct_mis_dis_p90", 90, None),
    ("VERY_YOUNG", "age", None, 19),
    ("OLDER_PROFILE", "age", 32, None),
)

#: Subscore groups of the shortlist, in output order.
SUBSCORE_GROUPS = ("progression", "defending", "creation", "finishing", "security")
EVIDENCE_SLOTS = 5
SHORTLIST_SIZE = 50
NEIGHBOURS = 10

#: Order of the preset's roles in score columns and role lists. Roles the spec table
#: holds beyond these follow in ``role_id`` order.
ROLE_ORDER = ("BPCB", "DLP", "WCR", "ATFB", "PCF")

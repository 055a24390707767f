"""Oblast comparisons and rankings. These describe recorded activity and are not forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.dashboard.activity import Activity
from skyledger.dashboard.periods import IN_PERIOD, Period, expand_by_period, period_sum
from skyledger.errors import InvalidInputError
from skyledger.functions.expressions import Sql, literal, named_columns, is_in
from skyledger.functions.numbers import bucket_by_upper_bound, percent, ratio
from skyledger.operators.columns import with_columns
from skyledger.register.events import TYPE_COLUMNS

DEFAULT_COMPARISON_SIZE = 4
MAX_COMPARISON_SIZE = 5
LEADERBOARD_SIZE = 15

# Relative activity index: component weights and the upper bound of each level, in percent.
INDEX_WEIGHTS = {
    "attacks_30d": 0.45,
    "attacks_90d": 0.25,
    "recency": 0.10,
    "alerts_14d": 0.20,
}
INDEX_LEVELS = {"lower": 2.5, "moderate": 5.0, "elevated": 8.0}
RECENCY_DECAY_DAYS = 30
NEVER_SEEN_DAYS = 365

_SHARES = ("consensus_share_pct", "attack_share_pct", "incident_share_pct")


def oblast_consensus(
    activity: Activity, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Compute every known oblast's share of recorded activity.

    Shares are computed per source and then averaged over the sources that have data, so the
    higher-volume source does not dominate. Alerts are reported but excluded from the shares.
    """
    return _rank_oblasts(activity, periods).select(
        "period",
        "oblast",
        "attack_events",
        "incidents",
        "alert_count",
        "alert_minutes",
        "attack_share_pct",
        "incident_share_pct",
        "consensus_share_pct",
        "evidence_sources",
        "active_sources",
    )


def oblast_map_layer(
    activity: Activity, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return metrics for oblasts on the map. Shares and ranks are relative to all known oblasts."""
    map_oblasts = _rank_oblasts(activity, periods).filter("on_map")
    return map_oblasts.select(
        "period",
        "oblast",
        "position",
        "consensus_share_pct",
        "attack_events",
        "incidents",
        "alert_count",
        "active_days",
        *TYPE_COLUMNS.values(),
    )


def oblast_comparison(
    activity: Activity,
    periods: Sequence[Period] | None = None,
    oblasts: Sequence[str] = (),
) -> DataFrame:
    """Compare the per-source shares of the selected oblasts, or of the top four by default."""
    if len(set(oblasts)) > MAX_COMPARISON_SIZE:
        raise InvalidInputError(
            f"At most {MAX_COMPARISON_SIZE} oblasts can be compared"
        )
    is_selected = (
        is_in("oblast", oblasts)
        if oblasts
        else f"position <= {DEFAULT_COMPARISON_SIZE}"
    )
    selected = _rank_oblasts(activity, periods).filter(
        f"active_sources > 0 AND {is_selected}"
    )
    return selected.select("period", "oblast", "position", *_SHARES, "alert_share_pct")


def oblast_leaderboard(
    activity: Activity,
    periods: Sequence[Period] | None = None,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top oblasts by consensus share, each with its number of supporting sources."""
    top_oblasts = _rank_oblasts(activity, periods).filter(
        f"active_sources > 0 AND position <= {size}"
    )
    return top_oblasts.select(
        "period",
        "position",
        "oblast",
        *_SHARES,
        "attack_events",
        "incidents",
        "alert_count",
        "evidence_sources",
        "active_sources",
    )


def compute_relative_activity_index(activity: Activity) -> DataFrame:
    """Rank oblasts by a weighted score of recent attacks, recency and recent alerts.

    Each source's lookback window ends on its own latest day. Components without data are excluded
    and the remaining weights are renormalized, so the index always sums to 100.
    """
    link_age, alert_age = (
        f"datediff({literal(activity.last_day(source))}, day)"
        for source in ("links", "alerts")
    )
    days_since_attack = (
        f"coalesce(min(if(attack_events > 0, {link_age}, NULL)), {NEVER_SEEN_DAYS})"
    )
    recency = f"exp(-{days_since_attack} / {RECENCY_DECAY_DAYS})"
    components = activity.oblast_rows.groupBy("oblast").agg(
        *named_columns(
            attacks_30d=period_sum("attack_events", f"{link_age} < 30"),
            attacks_90d=period_sum("attack_events", f"{link_age} < 90"),
            recency=recency if "links" in activity.spans else "0D",
            alerts_14d=period_sum("alert_count", f"{alert_age} < 14"),
        )
    )
    totals = {name: f"sum({name}) OVER ()" for name in INDEX_WEIGHTS}
    score = _weighted_sum(
        {name: ratio(name, total, 0.0) for name, total in totals.items()}
    )
    total_weight = _weighted_sum(
        {name: f"int({total} > 0)" for name, total in totals.items()}
    )
    index = components.selectExpr(
        "oblast", f"{percent(score, total_weight)} AS index_pct"
    )
    return with_columns(
        index.filter("index_pct IS NOT NULL"),
        level=bucket_by_upper_bound(
            _round_percentage("index_pct"), INDEX_LEVELS, "highest"
        ),
        position="row_number() OVER (ORDER BY index_pct DESC, oblast)",
    )


def _round_percentage(percentage: Sql) -> Sql:
    """Round to 9 decimals so floating-point error does not break ties or cross thresholds."""
    return f"round({percentage}, 9)"


def _weighted_sum(components: dict[str, Sql]) -> Sql:
    terms = (
        f"{literal(INDEX_WEIGHTS[name])} * {value}"
        for name, value in components.items()
    )
    return f"({' + '.join(terms)})"


def _rank_oblasts(activity: Activity, periods: Sequence[Period] | None) -> DataFrame:
    """Compute totals, shares and rank for each period and known oblast."""
    measures = (
        "attack_events",
        "incidents",
        "alert_count",
        "alert_minutes",
        *TYPE_COLUMNS.values(),
    )
    agg_exprs = named_columns(
        **{name: period_sum(name) for name in measures},
        active_days=f"count_if({IN_PERIOD} AND attack_events > 0)",
        on_map="bool_or(on_map)",
    )
    df = expand_by_period(
        activity.within(periods).oblast_rows, periods or activity.periods()
    )

    def period_total(measure: str) -> Sql:
        return f"sum({measure}) OVER (PARTITION BY period)"

    shares = with_columns(
        df.groupBy("period", "oblast").agg(*agg_exprs),
        attack_share_pct=percent("attack_events", period_total("attack_events"), 0.0),
        incident_share_pct=percent("incidents", period_total("incidents"), 0.0),
        alert_share_pct=percent("alert_count", period_total("alert_count"), 0.0),
        evidence_sources="int(attack_events > 0) + int(incidents > 0)",
        active_sources=f"int({period_total('attack_events')} > 0) + int({period_total('incidents')} > 0)",
    )
    consensus = ratio("attack_share_pct + incident_share_pct", "active_sources", 0.0)
    order_by = f"{_round_percentage(consensus)} DESC, oblast"
    return with_columns(
        shares,
        consensus_share_pct=consensus,
        position=f"row_number() OVER (PARTITION BY period ORDER BY {order_by})",
    )

"""Query entry points for dashboard views, over source tables or a published snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.context.tables import DAILY_TABLES
from skyledger.dashboard import cards, interception, overview, regions
from skyledger.dashboard.activity import Activity, load_activity
from skyledger.dashboard.periods import Period, build_standard_periods
from skyledger.dashboard.rollups import (
    attack_days,
    load_context_rollup,
    load_daily_rollup,
    get_latest_attack_day,
)
from skyledger.dashboard.serving import METADATA, get_snapshot_day
from skyledger.sources.inputs import open_tables, read_tables
from skyledger.sources.store import Store

# Default end date for card feeds read from plain files. Snapshots use the date in their metadata.
SNAPSHOT_DAY = date(2025, 12, 31)

# Default allowlist of hosts that cards may cite.
OFFICIAL_HOSTS = (
    "rescue.example",
    "north.example",
    "south.example",
    "www.council.example",
    "press.example",
)

Periods = Sequence[Period] | None


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = None,
    oblast: str | None = None,
) -> DataFrame:
    """Return KPIs per period and territory."""
    return overview.period_kpis(_load_activity(spark, data_dir), periods, oblast)


def period_comparison(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return period-over-period changes, by default for the last 30 and 90 days."""
    return overview.period_comparison(
        _load_activity(spark, data_dir, count_incidents=False), periods
    )


def activity_trend(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return time series of attacks and incidents per territory."""
    return overview.activity_trend(_load_activity(spark, data_dir), periods)


def event_type_breakdown(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return event counts by source and event type, per period and territory."""
    return overview.event_type_breakdown(
        _load_activity(spark, data_dir, ["incidents"]), periods
    )


def alert_calendar(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return alerts by week and weekday per territory, by default for the last 90 days."""
    tables = open_tables(spark, data_dir)
    daily = load_daily_rollup(tables, DAILY_TABLES["alerts"])
    if period:
        return overview.build_period_calendar(daily, period)
    return overview.alert_calendar(daily, get_latest_attack_day(tables))


def oblast_consensus(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return each oblast's share of recorded activity, weighting both sources equally."""
    return regions.oblast_consensus(_load_activity(spark, data_dir), periods)


def oblast_map_layer(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return the share, rank and attack details of every oblast on the map."""
    return regions.oblast_map_layer(_load_activity(spark, data_dir), periods)


def oblast_comparison(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = None,
    oblasts: Sequence[str] = (),
) -> DataFrame:
    """Compare up to five selected oblasts, or the top four by default."""
    return regions.oblast_comparison(_load_activity(spark, data_dir), periods, oblasts)


def oblast_leaderboard(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return the top 15 oblasts by share of recorded activity in each period."""
    return regions.oblast_leaderboard(_load_activity(spark, data_dir), periods)


def relative_activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank oblasts by recent attacks, recency and alerts. This is not a forecast."""
    return regions.compute_relative_activity_index(
        _load_activity(spark, data_dir, count_incidents=False)
    )


def interception_rates(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Return the claimed interception rate per period, by category and overall."""
    daily = _load_interceptions(spark, data_dir)
    return interception.interception_rates(
        daily, periods or _get_attack_periods(spark, data_dir)
    )


def launch_structure(
    spark: SparkSession, data_dir: str, periods: Periods = None
) -> DataFrame:
    """Compare UAV and missile launches in each period."""
    daily = _load_interceptions(spark, data_dir)
    return interception.launch_structure(
        daily, periods or _get_attack_periods(spark, data_dir)
    )


def interception_trend(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return zero-filled time series of launches and interceptions by day, week and month."""
    daily = _load_interceptions(spark, data_dir)
    if period:
        return interception.compute_period_trend(daily, period)
    return interception.interception_trend(daily)


def card_feed_violations(
    spark: SparkSession, data_dir: str, official_hosts: Sequence[str] = OFFICIAL_HOSTS
) -> DataFrame:
    """Return the publication rule violations for each curated card."""
    return cards.find_feed_violations(
        *read_tables(spark, data_dir, "event_cards"), official_hosts
    )


def recent_verified_cards(
    spark: SparkSession,
    data_dir: str,
    snapshot_day: date | None = None,
    oblast: str | None = None,
) -> DataFrame:
    """Return the four latest verified cards per oblast, with captioned photos."""
    return cards.build_oblast_feeds(
        _load_recent_cards(spark, data_dir, snapshot_day, oblast)
    )


def featured_cards(
    spark: SparkSession, data_dir: str, snapshot_day: date | None = None
) -> DataFrame:
    """Return the three latest verified cards with photos, at most one per oblast."""
    return cards.featured_cards(_load_recent_cards(spark, data_dir, snapshot_day))


def card_feed_metrics(
    spark: SparkSession, data_dir: str, snapshot_day: date | None = None
) -> DataFrame:
    """Count recent verified cards, their distinct sources and their photos per oblast."""
    return cards.compute_feed_metrics(_load_recent_cards(spark, data_dir, snapshot_day))


def _load_activity(
    spark: SparkSession,
    data_dir: str,
    context: Sequence[str] = tuple(DAILY_TABLES),
    count_incidents: bool = True,
) -> Activity:
    return load_activity(open_tables(spark, data_dir), context, count_incidents)


def _load_interceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_daily_rollup(open_tables(spark, data_dir), "interception_by_type_daily")


def _get_attack_periods(spark: SparkSession, data_dir: str) -> list[Period]:
    return build_standard_periods(get_latest_attack_day(open_tables(spark, data_dir)))


def _load_recent_cards(
    spark: SparkSession,
    data_dir: str,
    snapshot_day: date | None,
    oblast: str | None = None,
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    if isinstance(tables, Store):
        snapshot_day = snapshot_day or get_snapshot_day(tables.document(METADATA))
    return cards.filter_recent_cards(
        tables.table("event_cards"), snapshot_day or SNAPSHOT_DAY, oblast
    )

"""Air alerts from volunteer reports. Alerts provide context and do not confirm an attack."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.numbers import percent
from skyledger.functions.text import is_blank
from skyledger.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    micros_between,
    month_start,
    parse_time,
    utc_day,
)
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.columns import with_columns, with_cached_expressions
from skyledger.operators.intervals import count_covered, merge_intervals
from skyledger.sources.schemas import check_columns

# Longer alerts are most likely missing their all-clear.
MAX_ALERT_MICROS = MICROS_PER_DAY

DURATION_PERCENTILES = (50, 90, 99)

# A KLL sketch of this size has a rank error of about 0.0007 and uses about 100 kB.
SKETCH_SIZE = 4_096


def read_alerts(raw_alerts: DataFrame, dictionary: OblastDictionary) -> DataFrame:
    """Parse alerts that have a region and a valid start time, keeping duplicates.

    `micros` is the duration clamped to between zero and 24 hours, or null for an open alert.
    """
    check_columns(raw_alerts.columns, "raw_alerts")
    with_region = raw_alerts.filter(f"NOT {is_blank('region')}")
    with_start = with_cached_expressions(
        with_region, start=parse_time("started_at")
    ).filter("start IS NOT NULL")
    with_duration = with_columns(
        with_start, length=micros_between("start", parse_time("finished_at"))
    )
    return dictionary.with_canonical_name(
        with_duration, "region", "canonical_region"
    ).selectExpr(
        "canonical_region AS oblast",
        "start AS started_at",
        f"{utc_day('start')} AS day",
        f"if(length IS NULL, NULL, least(greatest(length, 0), {MAX_ALERT_MICROS})) AS micros",
    )


def alert_oblast_daily(alerts: DataFrame) -> DataFrame:
    """Aggregate alert counts and minutes by start day and oblast, without merging overlaps."""
    minutes_expr = f"coalesce(sum(double(micros)), 0) / {MICROS_PER_MINUTE}"
    agg_exprs = named_columns(alert_count="count(*)", alert_minutes=minutes_expr)
    return alerts.groupBy("day", "oblast").agg(*agg_exprs)


def merge_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each oblast's alerts into continuous episodes to avoid double-counting minutes."""
    return merge_intervals(_get_alert_intervals(alerts), "oblast").selectExpr(
        "oblast",
        "started_at",
        "ended_at",
        "intervals AS alert_count",
        f"{micros_between('started_at', 'ended_at')} / {MICROS_PER_MINUTE} AS minutes",
    )


def attacks_under_alert(links: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count linked attacks that started during an alert in the same oblast, by oblast and month."""
    monthly_counts = (
        count_covered(links, _get_alert_intervals(alerts), "oblast", "started_at")
        .groupBy("oblast", *named_columns(month=month_start("day")))
        .agg(*named_columns(attack_events="sum(instants)", under_alert="sum(covered)"))
    )
    return with_columns(
        monthly_counts, under_alert_pct=percent("under_alert", "attack_events")
    )


def compute_duration_quantiles(alerts: DataFrame) -> DataFrame:
    """Estimate duration quantiles of finished alerts per oblast and nationwide (null oblast).

    Each task aggregates its alerts into a small KLL sketch per oblast, which avoids sorting any
    group. The oblast sketches are then merged into the nationwide sketch.
    """
    sketches = alerts.groupBy("oblast").agg(
        *named_columns(
            finished="count(micros)",
            sketch=f"kll_sketch_agg_bigint(micros, {SKETCH_SIZE})",
        )
    )
    merge_exprs = named_columns(
        alert_count="sum(finished)",
        sketch=f"kll_merge_agg_bigint(sketch, {SKETCH_SIZE})",
    )
    quantile_exprs = [
        f"kll_sketch_get_quantile_bigint(sketch, {pct} / 100) / {MICROS_PER_MINUTE} AS p{pct}_minutes"
        for pct in DURATION_PERCENTILES
    ]
    merged_sketches = sketches.filter("finished > 0").rollup("oblast").agg(*merge_exprs)
    return merged_sketches.selectExpr("oblast", "alert_count", *quantile_exprs)


def _get_alert_intervals(alerts: DataFrame) -> DataFrame:
    """Return the time intervals of alerts with a positive duration."""
    with_end = with_cached_expressions(
        alerts, ended_at="timestamp_micros(unix_micros(started_at) + micros)"
    )
    return with_end.filter("ended_at > started_at").select(
        "oblast", "started_at", "ended_at"
    )

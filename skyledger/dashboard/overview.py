"""KPIs, trends and calendars at the national level (null oblast) and per oblast.

Views default to the standard periods.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from skyledger.context.incidents import AERIAL_TAGS
from skyledger.dashboard.activity import (
    Activity,
    create_national_row,
    with_national_rows,
)
from skyledger.dashboard.periods import (
    IN_PERIOD,
    TRAILING_PERIODS,
    Period,
    expand_by_period,
    period_sum,
    build_standard_periods,
)
from skyledger.functions.expressions import (
    between,
    literal,
    named_columns,
    explode_structs,
    struct_of,
)
from skyledger.functions.numbers import bucket_by_lower_bound, percent, percent_change
from skyledger.functions.times import chart_bucket, chart_step, week_start
from skyledger.operators.columns import union_all, with_columns
from skyledger.operators.series import fill_calendar
from skyledger.register.events import TYPE_COLUMNS

# Lower bound of each level, as a percentage of days with an alert.
ALERT_LEVELS = {"very_high": 75.0, "high": 50.0, "moderate": 25.0}

CALENDAR_DAYS = 90


def period_kpis(
    activity: Activity,
    periods: Sequence[Period] | None = None,
    oblast: str | None = None,
) -> DataFrame:
    """Compute KPIs per period, for every territory or for one oblast.

    Incidents are null, not 0, for a period outside the incident source's date range.
    """
    df = activity.within(periods).of_oblast(oblast).daily
    has_coverage = "false"
    if span := activity.spans.get("incidents"):
        has_coverage = f"period_start <= {literal(span.last_day)} AND period_end >= {literal(span.first_day)}"
    agg_exprs = named_columns(
        attack_events=period_sum("attack_events"),
        incidents=f"if(bool_or({has_coverage}), {period_sum('incidents')}, NULL)",
        alert_count=period_sum("alert_count"),
        alert_hours=f"{period_sum('alert_minutes')} / 60",
        alert_days=f"int(count_if({IN_PERIOD} AND alert_count > 0))",
    )
    df = expand_by_period(df, periods or activity.periods())
    alert_day_pct = percent("alert_days", "period_days")
    return with_columns(
        df.groupBy("period", "oblast", "period_days").agg(*agg_exprs),
        alert_day_pct=alert_day_pct,
        alert_level=bucket_by_lower_bound(alert_day_pct, ALERT_LEVELS, "low"),
    )


def period_comparison(
    activity: Activity, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Compare each period with the preceding period of equal length.

    Defaults to the last 30 and 90 days.
    """
    unclipped_periods = build_standard_periods(activity.last_day("attacks"))
    periods = periods or [
        period for period in unclipped_periods if period.name in TRAILING_PERIODS
    ]
    measures = {
        "attack_events": "attack_events",
        "alert_count": "alert_count",
        "alert_days": "bigint(alert_count > 0)",
    }
    unpivot_expr = explode_structs(
        struct_of(measure=literal(name), value=sql) for name, sql in measures.items()
    )
    in_previous = "(day >= date_sub(period_start, period_days) AND day < period_start)"
    agg_exprs = named_columns(
        current_value=period_sum("value"),
        previous_value=period_sum("value", in_previous),
    )
    filtered = activity.within([*periods, *(period.previous for period in periods)])
    df = expand_by_period(
        filtered.daily.selectExpr("day", "oblast", unpivot_expr), periods
    )
    return with_columns(
        df.groupBy("period", "oblast", "measure").agg(*agg_exprs),
        change_pct=percent_change("current_value", "previous_value"),
    )


def activity_trend(
    activity: Activity, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Build zero-filled time series of attacks and incidents at each period's grain."""
    unpivot_expr = (
        "stack(2, 'attacks', attack_events, 'incidents', incidents) AS (source, events)"
    )
    df = activity.within(periods).daily.selectExpr("day", "oblast", unpivot_expr)
    series_keys = ["period", "source", "oblast", "grain"]
    buckets = (
        expand_by_period(df, periods or activity.periods())
        .filter(f"{IN_PERIOD} AND events IS NOT NULL")
        .groupBy(*series_keys, *named_columns(bucket=chart_bucket("day", "grain")))
        .agg(*named_columns(events="sum(events)"))
    )
    return fill_calendar(
        buckets, series_keys, "bucket", {"events": 0}, step=chart_step("grain")
    )


def event_type_breakdown(
    activity: Activity, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Count events by source and event type, per period and territory.

    Shares are computed only for attacks: an incident can have both types, so incident shares
    would double count.
    """
    event_types = [
        *(
            ("attacks", attack_type, column)
            for attack_type, column in TYPE_COLUMNS.items()
        ),
        *(("incidents", tag, f"{tag}_incidents") for tag in AERIAL_TAGS),
    ]
    unpivot_expr = explode_structs(
        struct_of(source=literal(source), event_type=literal(event_type), events=column)
        for source, event_type, column in event_types
    )
    df = activity.within(periods).daily.selectExpr("day", "oblast", unpivot_expr)
    totals = (
        expand_by_period(df, periods or activity.periods())
        .filter(f"{IN_PERIOD} AND events > 0")
        .groupBy("period", "oblast", "source", "event_type")
        .agg(*named_columns(events="sum(events)"))
    )
    share = percent("events", "sum(events) OVER (PARTITION BY period, oblast, source)")
    return with_columns(totals, share_pct=f"if(source = 'attacks', {share}, NULL)")


def alert_calendar(
    alert_daily: DataFrame, last_day: date | None, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build a calendar of daily alert metrics by week and weekday, ending on `last_day`.

    Covers the national total and every oblast that has ever had an alert.
    """
    if last_day is None:
        return alert_calendar(alert_daily, date.max, days).limit(0)
    first_day = last_day - timedelta(days - 1)
    in_range = between("day", first_day, last_day)
    fill_values = {"alert_count": 0, "alert_minutes": 0.0}
    # Map out-of-range rows to zeros on the first day so that their territory is not dropped.
    cells = (
        union_all(
            [
                with_national_rows(alert_daily),
                create_national_row(alert_daily.sparkSession),
            ]
        )
        .groupBy(
            "oblast", *named_columns(cell=f"if({in_range}, day, {literal(first_day)})")
        )
        .agg(
            *named_columns(**{name: period_sum(name, in_range) for name in fill_values})
        )
    )
    return fill_calendar(
        cells, ["oblast"], "cell", fill_values, (first_day, last_day)
    ).selectExpr(
        "oblast",
        "cell AS day",
        f"{week_start('cell')} AS week_start",
        "weekday(cell) AS weekday",
        "alert_count",
        "alert_minutes / 60 AS alert_hours",
        f"dayofmonth(cell) = 1 OR cell = {literal(first_day)} AS month_tick",
        "int(count_if(alert_count > 0) OVER (PARTITION BY oblast)) AS active_days",
        "int(count_if(alert_count = 0) OVER (PARTITION BY oblast)) AS quiet_days",
    )


def build_period_calendar(alert_daily: DataFrame, period: Period) -> DataFrame:
    """Build the `alert_calendar` for a period, limited to its last 90 days."""
    return alert_calendar(alert_daily, period.last_day, min(period.days, CALENDAR_DAYS))

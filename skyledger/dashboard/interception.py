"""Launches and claimed interceptions, from the `interception_by_type_daily` rollup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.dashboard.periods import IN_PERIOD, Period, expand_by_period
from skyledger.functions.expressions import Sql, between, literal, named_columns
from skyledger.functions.numbers import percent, ratio
from skyledger.functions.times import GRAINS, chart_bucket, chart_step
from skyledger.operators.columns import with_columns
from skyledger.operators.series import fill_calendar

_COUNTS = ("launched", "intercepted", "not_confirmed_intercepted")


def interception_rates(daily: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute the claimed rate per period and category. The overall rate is a ratio of sums."""
    return with_columns(
        _aggregate_by_category(daily, periods),
        intercepted_pct=percent("intercepted", "launched"),
        overall_intercepted_pct=percent(
            _sum_over_period("intercepted"), _sum_over_period("launched")
        ),
    )


def launch_structure(daily: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute UAV and missile launch counts, shares and the UAV-to-missile ratio per period."""
    uav_total, missile_total = (
        _sum_over_period(f"if(category = '{category}', launched, 0)")
        for category in ("uav", "missile")
    )
    return _aggregate_by_category(
        daily.filter("category IN ('uav', 'missile')"), periods
    ).selectExpr(
        "period",
        "category",
        "launched",
        f"{percent('launched', _sum_over_period('launched'))} AS share_pct",
        f"{ratio(uav_total, missile_total)} AS uav_per_missile",
    )


def interception_trend(daily: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Build zero-filled time series of launches and interceptions by day, week and month."""
    buckets = (
        with_columns(daily, grain=f"explode(array({', '.join(map(literal, grains))}))")
        .groupBy("grain", *named_columns(bucket=chart_bucket("day", "grain")))
        .agg(*named_columns(**{name: f"sum({name})" for name in _COUNTS}))
    )
    fill_values = dict.fromkeys(_COUNTS, 0)
    return fill_calendar(
        buckets, ["grain"], "bucket", fill_values, step=chart_step("grain")
    )


def compute_period_trend(daily: DataFrame, period: Period) -> DataFrame:
    """Compute `interception_trend` for one period, at a grain based on its length."""
    return interception_trend(_filter_to_periods(daily, [period]), [period.grain])


def _filter_to_periods(daily: DataFrame, periods: Sequence[Period]) -> DataFrame:
    predicates = [
        between("day", period.first_day, period.last_day) for period in periods
    ]
    return daily.filter(" OR ".join(predicates) or "false")


def _aggregate_by_category(daily: DataFrame, periods: Sequence[Period]) -> DataFrame:
    return (
        expand_by_period(_filter_to_periods(daily, periods), periods)
        .filter(IN_PERIOD)
        .groupBy("period", "category")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in (*_COUNTS, "source_records")}
            )
        )
        .filter("launched > 0")
    )


def _sum_over_period(measure: Sql) -> Sql:
    return f"sum({measure}) OVER (PARTITION BY period)"

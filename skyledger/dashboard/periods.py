"""Reporting periods for dashboard views."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from skyledger.errors import InvalidInputError
from skyledger.functions.expressions import Sql, literal, explode_structs, struct_of

TRAILING_PERIODS = {"last_90": 90, "last_30": 30}

# Periods longer than these thresholds are charted at monthly and weekly grain, respectively.
MONTHLY_ABOVE_DAYS = 180
WEEKLY_ABOVE_DAYS = 45

IN_PERIOD: Sql = "(day >= period_start AND day <= period_end)"


@dataclass(frozen=True)
class Period:
    """A named, inclusive range of UTC dates."""

    name: str
    first_day: date
    last_day: date

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise InvalidInputError(f"Period {self.name} ends before it starts")

    @property
    def days(self) -> int:
        """The period's length in days."""
        return (self.last_day - self.first_day).days + 1

    @property
    def previous(self) -> "Period":
        """The immediately preceding period of equal length, clipped to `date.min`."""
        start, end = (
            max(self.first_day.toordinal() - offset, 1) for offset in (self.days, 1)
        )
        return Period(self.name, date.fromordinal(start), date.fromordinal(end))

    @property
    def grain(self) -> str:
        """The time grain for charts, based on the period's length."""
        if self.days > MONTHLY_ABOVE_DAYS:
            return "month"
        return "week" if self.days > WEEKLY_ABOVE_DAYS else "day"


def build_standard_periods(
    last_day: date | None, earliest: date = date.min
) -> list[Period]:
    """Return the `all`, `last_90` and `last_30` periods, or an empty list if there is no data.

    Periods end on the latest day in the data rather than today, so source lag is not mistaken
    for inactivity.
    """
    if last_day is None:
        return []
    trailing = [
        Period(name, max(earliest, last_day - timedelta(days - 1)), last_day)
        for name, days in TRAILING_PERIODS.items()
    ]
    return [Period("all", earliest, last_day), *trailing]


def expand_by_period(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Explode each daily row by period, adding the period's name, bounds, length and grain.

    Rows outside a period are retained so that inactive territories still get zero totals.
    """
    if not periods:
        return expand_by_period(df, [Period("", date.min, date.min)]).limit(0)
    explode_expr = explode_structs(
        struct_of(
            period=literal(period.name),
            period_start=literal(period.first_day),
            period_end=literal(period.last_day),
            period_days=literal(period.days),
            grain=literal(period.grain),
        )
        for period in periods
    )
    return df.selectExpr("*", explode_expr)


def period_sum(measure: Sql, predicate: Sql = IN_PERIOD) -> Sql:
    """Build an expression that sums `measure` over a period's days, defaulting to 0."""
    return f"coalesce(sum(if({predicate}, {measure}, NULL)), 0)"

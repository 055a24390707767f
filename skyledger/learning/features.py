"""Features per attack, and the leakage-safe table of oblasts and days."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from skyledger.errors import InvalidInputError
from skyledger.functions.expressions import between, literal, named_columns
from skyledger.functions.times import utc_day, utc_hour
from skyledger.operators.columns import union_all, with_columns
from skyledger.operators.series import (
    find_consecutive_runs,
    fill_calendar,
    with_prior_counts,
)
from skyledger.quality.certificates import certified_days
from skyledger.register.events import get_dated_attacks, join_on_attack
from skyledger.scratch import checkpoint, checkpoint_with_metrics
from skyledger.sources.schemas import check_columns
from skyledger.sources.tables import Tables

TARGET = "target_next_24h"

# The lengths of the windows that look back from an attack, in hours, and from a day, in days.
RECENT_HOURS = (6, 24, 168)
HISTORY_DAYS = (1, 7, 30)

NUMERIC_FEATURES = (
    "day_of_week",
    "month",
    *(f"attacks_prev_{days}d" for days in HISTORY_DAYS),
    "days_since_last_attack",
)

WARM_UP_DAYS = 30
HOLDOUT_FRACTION = 0.2
MIN_DAYS_TO_SPLIT = 10


@dataclass(frozen=True)
class DayTable:
    """Rows per oblast and day, with their days in order, so that cutting by time needs no job."""

    rows: DataFrame
    days: tuple[date, ...]

    @classmethod
    def of(cls, rows: DataFrame) -> "DayTable":
        """Wrap a stored table by looking up its distinct days."""
        return cls(
            rows,
            tuple(sorted(row.day for row in rows.select("day").distinct().collect())),
        )

    def __getitem__(self, stretch: slice) -> "DayTable":
        """The rows of a stretch of the days, such as `table[30:-1]`."""
        days = self.days[stretch]
        within = between("day", days[0], days[-1]) if days else "false"
        return DayTable(self.rows.filter(within), days)

    @property
    def verified(self) -> DataFrame:
        """The rows whose outcome is known."""
        return self.rows.filter(f"{TARGET} IS NOT NULL")

    def split(
        self, holdout_fraction: float = HOLDOUT_FRACTION
    ) -> tuple["DayTable", "DayTable"]:
        """The earlier days for training and the later ones as holdout; never at random."""
        if not 0 < holdout_fraction < 0.5:
            raise InvalidInputError(
                "The holdout fraction must lie strictly between 0 and 0.5"
            )
        training_days = math.floor(
            len(self.days) * (1 - Fraction(str(holdout_fraction)))
        )
        return self[:training_days], self[training_days:]

    def checkpoint(self) -> "DayTable":
        """Compute the rows once, for callers that pass over them many times."""
        return DayTable(checkpoint(self.rows), self.days)


def with_time_features(attacks: DataFrame) -> DataFrame:
    """Add the UTC hour, weekday (0 is Monday) and month of each attack's start."""
    day = utc_day("started_at")
    return with_columns(
        attacks,
        hour=utc_hour("started_at"),
        day_of_week=f"weekday({day})",
        month=f"month({day})",
    )


def with_recent_counts(
    attacks: DataFrame, hours: tuple[int, ...] = RECENT_HOURS
) -> DataFrame:
    """Add to each dated row how many rows of its oblast started in the hours before it."""
    windows = {f"attacks_last_{length}h": length for length in hours}
    dated = attacks.filter("started_at IS NOT NULL")
    return with_prior_counts(dated, "oblast", "started_at", windows)


def build_daily_outcomes(
    attacks: DataFrame,
    attack_regions: DataFrame,
    observation_days: DataFrame | None = None,
) -> DayTable:
    """Every linked oblast on every day from the first to the last link, with its outcome.

    The target is 1 on a day with records, 0 on a day certified to have none, and else null.
    This is the only step of the feature table whose work grows with the register.
    """
    check_columns(attack_regions.columns, "attack_regions")
    links = (
        attack_regions.filter("oblast IS NOT NULL")
        .groupBy("attack_id", "oblast")
        .count()
    )
    evidence = [
        join_on_attack(links, get_dated_attacks(attacks)).select(
            "oblast", "day", "count"
        )
    ]
    if observation_days is not None:
        evidence.append(with_columns(certified_days(observation_days), count="0L"))
    known, seen = checkpoint_with_metrics(
        union_all(evidence)
        .groupBy("oblast", "day")
        .agg(*named_columns(attack_count="sum(count)")),
        first="min(if(attack_count > 0, day, NULL))",
        last="max(if(attack_count > 0, day, NULL))",
    )
    known = with_columns(known, **{TARGET: "int(attack_count > 0)"})
    first, last = seen["first"], seen["last"]
    if first is None:
        return DayTable(known.limit(0), ())

    linked = (
        known.filter(between("day", first, last))
        .selectExpr(
            "*", "max(attack_count) OVER (PARTITION BY oblast) > 0 AS is_linked"
        )
        .filter("is_linked")
        .drop("is_linked")
    )
    unknown = {"attack_count": 0, TARGET: None}
    grid = fill_calendar(linked, ["oblast"], "day", unknown, (first, last))
    return DayTable(
        grid, tuple(first + timedelta(n) for n in range((last - first).days + 1))
    )


def load_daily_outcomes(tables: Tables) -> DayTable:
    """`daily_outcomes` of a register and the certificates beside it, if there are any."""
    register = tables.require("attacks", "attack_regions")
    return build_daily_outcomes(*register, tables.optional("observation_days"))


def with_history_features(outcomes: DayTable) -> DayTable:
    """Add the model's inputs. Every window ends on the day before the row's own."""

    def earlier(days: int | str) -> str:
        frame = f"ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY oblast ORDER BY day {frame})"

    counts = {
        f"attacks_prev_{days}d": f"coalesce(sum(attack_count) {earlier(days)}, 0)"
        for days in HISTORY_DAYS
    }
    last_attack_day = f"max(if(attack_count > 0, day, NULL)) {earlier('UNBOUNDED')}"
    rows = with_columns(
        outcomes.rows,
        **counts,
        day_of_week="weekday(day)",
        month="month(day)",
        days_since_last_attack=f"datediff(day, {last_attack_day})",
    )
    return DayTable(rows, outcomes.days)


def build_feature_table(
    outcomes: DayTable, warm_up_days: int = WARM_UP_DAYS
) -> DayTable:
    """The rows to learn from.

    The first days lack a full history and the newest may be incomplete, so both are left out.
    """
    return with_history_features(outcomes)[warm_up_days:-1]


def assign_splits(
    features: DayTable, holdout_fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Each row's side of the split. Too few days to split give no rows."""
    _, holdout = features.split(holdout_fraction)
    start = literal(holdout.days[0] if holdout.days else None)
    assigned = features.rows.selectExpr(
        "oblast",
        "day",
        TARGET,
        f"if(day < {start}, 'train', 'holdout') AS side",
        f"date({start}) AS holdout_start",
    )
    return assigned if len(features.days) >= MIN_DAYS_TO_SPLIT else assigned.limit(0)


def find_unverified_gaps(outcomes: DayTable) -> DataFrame:
    """Each oblast's stretches of days that must be audited before training may start."""
    return find_consecutive_runs(
        outcomes.rows.filter(f"{TARGET} IS NULL"), "oblast", "day"
    )

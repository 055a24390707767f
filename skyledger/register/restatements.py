"""Daily attack counts versioned by weekly run, to track restatements from late-arriving data."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, named_columns
from skyledger.functions.times import MICROS_PER_DAY, utc_day
from skyledger.operators.columns import union_all
from skyledger.register.events import deduplicate_links, join_on_attack
from skyledger.sources.documents import to_utc
from skyledger.sources.schemas import require_columns

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROS_PER_WEEK = 7 * MICROS_PER_DAY

# Runs are scheduled weekly, on Mondays at 03:00 UTC.
SCHEDULE_ANCHOR = datetime(1970, 1, 5, 3, tzinfo=timezone.utc)


def build_versioned_counts(attacks: DataFrame, attack_regions: DataFrame) -> DataFrame:
    """Return attack counts per day and oblast, with one version per run that added attacks.

    An attack and its links are counted from the first run at or after its `created_at`, falling
    back to `started_at` if that is null. A version is valid from `valid_from` until `valid_to`,
    and is `restated` if the previous run could already have published the complete day. Rows with
    a null oblast hold the national total.
    """
    require_columns(
        attacks.columns, ("attack_id", "started_at", "created_at"), "attacks"
    )
    created_micros = "unix_micros(coalesce(min(created_at), min(started_at)))"
    attack_runs = (
        attacks.filter("attack_id IS NOT NULL AND started_at IS NOT NULL")
        .groupBy("attack_id")
        .agg(
            *named_columns(
                day=utc_day("min(started_at)"), run=_next_run_micros(created_micros)
            )
        )
    )
    national_and_oblast_rows = union_all(
        [attack_runs, join_on_attack(deduplicate_links(attack_regions), attack_runs)]
    )
    # Each (day, oblast) has at most one row per week, so the window partitions stay small.
    window_spec = "OVER (PARTITION BY day, oblast ORDER BY run)"
    return (
        national_and_oblast_rows.groupBy("day", "oblast", "run")
        .count()
        .selectExpr(
            "day",
            "oblast",
            "timestamp_micros(run) AS valid_from",
            f"timestamp_micros(lead(run) {window_spec}) AS valid_to",
            "count AS added",
            f"sum(count) {window_spec} AS attack_events",
            f"(unix_date(day) + 1L) * {MICROS_PER_DAY} <= run - {_MICROS_PER_WEEK} AS restated",
        )
    )


def get_counts_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return `attack_events` per day and oblast as published at the given point in time."""
    as_of_expr = f"timestamp_micros({_to_epoch_micros(as_of)})"
    snapshot = versions.filter(
        f"valid_from <= {as_of_expr} AND (valid_to IS NULL OR valid_to > {as_of_expr})"
    )
    return snapshot.select("day", "oblast", "attack_events")


def _next_run_micros(micros: Sql) -> Sql:
    return f"({micros} + pmod({_to_epoch_micros(SCHEDULE_ANCHOR)} - {micros}, {_MICROS_PER_WEEK}))"


def _to_epoch_micros(timestamp: datetime) -> int:
    return (to_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)

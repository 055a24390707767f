"""Merge time intervals and check timestamps against them without a range join.

Intervals have `started_at` and `ended_at` columns, with `started_at <= ended_at`. Both operators
first merge most overlaps with a plain aggregation, then run a sweep line over each group in short
time buckets, so no task processes a whole group.
"""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_micros,
    utc_day,
)
from skyledger.operators.columns import union_all, with_columns

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Internally, interval bounds are `low` and `high`, in microseconds since the Unix epoch.
_MERGE_AGGREGATES = {
    "low": "min(low)",
    "high": "max(high)",
    "intervals": "sum(intervals)",
}


def merge_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    """Merge overlapping or touching intervals within each group.

    Returns `started_at`, `ended_at` and the number of merged `intervals`. Each day is merged
    independently first. Only a day's first and last intervals can cross a day boundary, so the
    cross-day merge processes at most two rows per group and day.
    """
    daily_intervals = _merge_within_partition(
        _bucket_intervals(intervals, group_col, MICROS_PER_DAY), "slice", group_col
    )
    at_boundary = f"low = slice OR high >= slice + {MICROS_PER_DAY}"
    keyed = with_columns(daily_intervals, inner_slice=f"if({at_boundary}, NULL, slice)")
    return _merge_within_partition(keyed, "inner_slice", group_col).selectExpr(
        group_col,
        "timestamp_micros(low) AS started_at",
        "timestamp_micros(high) AS ended_at",
        "intervals",
    )


def count_covered(
    events: DataFrame, intervals: DataFrame, group_col: str, time_col: str
) -> DataFrame:
    """Count all events (`instants`) and those inside an interval (`covered`).

    Counts are per group and UTC `day`. Intervals are half-open: start inclusive, end exclusive.
    """
    event_counts = events.groupBy(
        group_col, *named_columns(low=f"unix_micros({time_col})")
    ).count()
    timeline = union_all(
        [
            _bucket_intervals(intervals, group_col, MICROS_PER_HOUR),
            with_columns(event_counts, slice=floor_micros("low", str(MICROS_PER_HOUR))),
        ]
    )
    running_max_end = f"max(high) OVER (PARTITION BY slice, {group_col} ORDER BY low, high NULLS LAST {_CUMULATIVE_FRAME})"
    return (
        with_columns(timeline, covered=f"if({running_max_end} > low, count, 0)")
        .filter("count IS NOT NULL")
        .groupBy(group_col, *named_columns(day=utc_day("timestamp_micros(low)")))
        .agg(*named_columns(instants="sum(count)", covered="sum(covered)"))
    )


def _bucket_intervals(
    intervals: DataFrame, group_col: str, bucket_micros: int
) -> DataFrame:
    """Partially merge intervals, then emit one row for each time bucket an interval touches.

    Intervals that contain the same timestamp overlap. Each is therefore keyed by the timestamp in
    its range with the most trailing zero bits, which nearby intervals tend to share, so map-side
    aggregation merges most of a skewed day. Segments after an interval's first start at their
    bucket boundary and have a count of zero.
    """
    bounds = intervals.selectExpr(
        group_col,
        "unix_micros(started_at) AS low",
        "unix_micros(ended_at) AS high",
        "1L AS intervals",
    )
    shift = "int(log2(low ^ high))"
    merge_key = f"greatest(low, shiftleft(shiftright(high, {shift}), {shift}))"
    first_bucket, last_bucket = (
        floor_micros(bound, str(bucket_micros)) for bound in ("low", "high")
    )
    return (
        bounds.groupBy(group_col, *named_columns(shared_instant=merge_key))
        .agg(*named_columns(**_MERGE_AGGREGATES))
        .selectExpr(
            "*",
            f"explode(sequence({first_bucket}, {last_bucket}, {bucket_micros}L)) AS slice",
        )
        .selectExpr(
            group_col,
            "slice",
            "greatest(low, slice) AS low",
            "high",
            "if(low >= slice, intervals, 0) AS intervals",
        )
    )


def _merge_within_partition(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge by gaps and islands: a row starts a new island if all earlier rows end before it."""
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY low"
    starts_island = f"if(max(high) OVER ({window} {_PRECEDING_FRAME}) >= low, 0, 1)"
    return (
        with_columns(intervals, begins=starts_island)
        .selectExpr("*", f"sum(begins) OVER ({window}) AS stretch")
        .groupBy(*partition_cols, "stretch")
        .agg(*named_columns(**_MERGE_AGGREGATES))
        .drop("stretch")
    )

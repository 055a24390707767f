"""Time series operators: date gap filling, consecutive-day runs and rolling event counts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    Sql,
    Value,
    literal,
    named_columns,
    explode_structs,
    struct_of,
)
from skyledger.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_micros
from skyledger.operators.columns import union_all, with_columns
from skyledger.operators.skew import (
    HOT_KEY_ROWS,
    compute_salt_counts,
    salted_join,
    with_salt_count,
)
from skyledger.scratch import checkpoint_with_metrics


def fill_calendar(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    fill_values: Mapping[str, Value],
    date_range: tuple[date, date] | None = None,
    step: Sql = "make_interval(0, 0, 0, 1)",
) -> DataFrame:
    """Fill in missing dates in series that have at most one row per day.

    New rows use `fill_values` and copy their other columns from an adjacent row. Each series
    covers its own first to last date, or `date_range` if given, which must contain all rows. Each
    row generates the dates up to the next row, which avoids joining a calendar table.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    window = f"OVER ({partition_clause} ORDER BY {date_col})"
    start, end = map(literal, date_range) if date_range else (date_col, date_col)
    ranges_df = with_columns(
        df,
        _from=f"if(lag({date_col}) {window} IS NULL, {start}, {date_col})",
        _to=f"coalesce(date_sub(lead({date_col}) {window}, 1), {end})",
    )
    exprs = {
        name: f"if(_day = {date_col}, {name}, {literal(value)})"
        for name, value in fill_values.items()
    }
    exprs[date_col] = "_day"
    return with_columns(
        ranges_df, _day=f"explode(sequence(_from, _to, {step}))"
    ).selectExpr(*(f"{exprs.get(name, name)} AS {name}" for name in df.columns))


def find_consecutive_runs(df: DataFrame, group_col: str, date_col: str) -> DataFrame:
    """Return the maximal runs of consecutive days in series with at most one row per day."""
    run_key = f"unix_date({date_col}) - row_number() OVER (PARTITION BY {group_col} ORDER BY {date_col})"
    return (
        with_columns(df, _run=run_key)
        .groupBy(group_col, "_run")
        .agg(
            *named_columns(
                first_day=f"min({date_col})",
                last_day=f"max({date_col})",
                days="int(count(*))",
            )
        )
        .drop("_run")
    )


def with_prior_counts(
    events_df: DataFrame,
    group_col: str,
    timestamp_col: str,
    window_hours: Mapping[str, int],
    slice_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """For each event at time t, count its group's events in `[t - window, t)`.

    `window_hours` maps each new column to its window length. Timestamps must not be null.

    A range window would sort a whole group in one task and rescan every row in the frame. Instead,
    each event emits a positive delta when it occurs and a negative delta when it leaves a window.
    Running sums are computed per time slice, starting from the total of all earlier slices. A slice
    is one day of a group, or part of a day if that day has more than `slice_rows` deltas.
    """
    timestamped_df = with_columns(events_df, _at=f"unix_micros({timestamp_col})")
    deltas_df = _build_window_deltas(timestamped_df, group_col, window_hours, "1L")
    hot_slices_df, metrics = checkpoint_with_metrics(
        compute_salt_counts(deltas_df, ["_slice", group_col], slice_rows), n="count(*)"
    )
    if not metrics["n"]:
        return _accumulate_deltas(deltas_df, group_col, window_hours).drop("_at")
    if compute_salt_counts(timestamped_df, ["_at", group_col], slice_rows).isEmpty():
        return _accumulate_deltas(
            _split_skewed_slices(deltas_df, hot_slices_df, group_col),
            group_col,
            window_hours,
        ).drop("_at")

    # Events with the same timestamp cannot be split across slices, so pre-aggregate them.
    weighted_deltas_df = _build_window_deltas(
        timestamped_df.groupBy("_at", group_col).count(),
        group_col,
        window_hours,
        "count",
    )
    counts_df = _accumulate_deltas(
        _split_skewed_slices(weighted_deltas_df, hot_slices_df, group_col),
        group_col,
        window_hours,
    ).drop("count")
    return salted_join(timestamped_df, counts_df, ["_at", group_col]).drop("_at")


def _build_window_deltas(
    events_df: DataFrame, group_col: str, window_hours: Mapping[str, int], weight: Sql
) -> DataFrame:
    """Expand each event into one entry delta, carrying `_event`, and one exit delta per window."""

    def build_delta(offset_micros: int, event: Sql, amounts: Mapping[str, Sql]) -> Sql:
        amounts = {name: amounts.get(name, "0L") for name in window_hours}
        return struct_of(_at=f"_at + {offset_micros}L", _event=event, **amounts)

    entry_delta = build_delta(0, "_event", dict.fromkeys(window_hours, weight))
    exit_deltas = [
        build_delta(hours * MICROS_PER_HOUR, "NULL", {name: f"-{weight}"})
        for name, hours in window_hours.items()
    ]
    deltas_df = with_columns(events_df, _event="struct(*)").selectExpr(
        group_col, explode_structs([entry_delta, *exit_deltas])
    )
    return with_columns(deltas_df, _slice=floor_micros("_at", str(MICROS_PER_DAY)))


def _split_skewed_slices(
    deltas_df: DataFrame, hot_slices_df: DataFrame, group_col: str
) -> DataFrame:
    subslice_start = floor_micros("_at", f"({MICROS_PER_DAY} DIV _parts)")
    with_counts_df = with_salt_count(deltas_df, hot_slices_df, ["_slice", group_col])
    return with_counts_df.selectExpr(
        "* EXCEPT (_slice, _parts)", f"greatest(_slice, {subslice_start}) AS _slice"
    )


def _accumulate_deltas(
    deltas_df: DataFrame, group_col: str, window_hours: Mapping[str, int]
) -> DataFrame:
    def build_prior_sums(partition_by: Sql, order_by: Sql) -> list[Sql]:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"
        return [f"coalesce(sum({name}) {window}, 0) AS {name}" for name in window_hours]

    slice_offsets_df = (
        deltas_df.groupBy(group_col, "_slice")
        .agg(*named_columns(**{name: f"sum({name})" for name in window_hours}))
        .selectExpr(group_col, "_slice", *build_prior_sums(group_col, "_slice"))
    )
    # The first row at a timestamp has the counts before that timestamp's deltas apply: they
    # exclude tied events and still include events exactly one window earlier.
    partition_by = f"_slice, {group_col}"
    order_by = "_at NULLS FIRST"
    running_totals_df = union_all([deltas_df, slice_offsets_df]).selectExpr(
        group_col, "_slice", "_at", "_event", *build_prior_sums(partition_by, order_by)
    )
    timestamp_window = (
        f"PARTITION BY {partition_by}, _at ORDER BY _at ROWS UNBOUNDED PRECEDING"
    )
    count_exprs = (
        f"first({name}) OVER ({timestamp_window}) AS {name}" for name in window_hours
    )
    events_df = running_totals_df.selectExpr("_event", *count_exprs).filter(
        "_event IS NOT NULL"
    )
    return events_df.select("_event.*", *window_hours)

"""Daily activity from all sources by day and territory: the base table for regional views."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.context.boundaries import filter_oblast_features
from skyledger.context.tables import DAILY_TABLES
from skyledger.dashboard.periods import Period, build_standard_periods
from skyledger.dashboard.rollups import load_context_rollup, load_daily_rollup
from skyledger.functions.expressions import Sql, between, literal, named_columns
from skyledger.oblasts.dictionary import get_alias_table
from skyledger.operators.columns import union_all, with_missing_columns
from skyledger.register.events import TYPE_COLUMNS
from skyledger.scratch import checkpoint_with_metrics
from skyledger.session import run_in_parallel
from skyledger.sources.tables import Tables

KNOWN_OBLASTS = "known_oblasts"

MEASURES = {
    "attack_events": "bigint",
    **dict.fromkeys(TYPE_COLUMNS.values(), "bigint"),
    "incidents": "bigint",
    "uav_incidents": "bigint",
    "airstrike_incidents": "bigint",
    "alert_count": "bigint",
    "alert_minutes": "double",
}

_COLUMNS = {"day": "date", "on_map": "boolean", **MEASURES}

# A daily DataFrame and the date range of each source it contains.
_ActivitySource = tuple[DataFrame, dict[str, Period]]


@dataclass(frozen=True)
class Activity:
    """Daily metrics, computed once and reused across views.

    Attributes:
        daily: One row per `day` and `oblast`, where a null oblast is the national total. Each of
            the MEASURES is null if its source has no row. Rows with a null day list oblasts that
            are known regardless of activity, such as those `on_map`.
        spans: The date ranges of `attacks`, their `links` to oblasts, `incidents` and `alerts`.
            Sources without data are omitted.
        lists_all: Whether the rows with a null day cover every known oblast.
    """

    daily: DataFrame
    spans: dict[str, Period]
    lists_all: bool = False

    def within(self, periods: Sequence[Period] | None) -> "Activity":
        """Filter to the periods' overall date range, unless that could drop an inactive oblast."""
        if not periods or not self.lists_all:
            return self
        start = min(p.first_day for p in periods)
        end = max(p.last_day for p in periods)
        return replace(
            self,
            daily=self.daily.filter(f"day IS NULL OR {between('day', start, end)}"),
        )

    def of_oblast(self, oblast: str | None) -> "Activity":
        """Filter to one oblast, if given. `spans` still describes all territories."""
        predicate = "true" if oblast is None else f"oblast = {literal(oblast)}"
        return replace(self, daily=self.daily.filter(predicate))

    @property
    def oblast_rows(self) -> DataFrame:
        """The daily rows, excluding national totals."""
        return self.daily.filter("oblast IS NOT NULL")

    def last_day(self, source: str) -> date | None:
        """Return the latest day of a source, or None if it has no data."""
        return self.spans[source].last_day if source in self.spans else None

    def periods(self) -> list[Period]:
        """Return the standard periods, clipped to the earliest day with data."""
        earliest = min(
            (span.first_day for span in self.spans.values()), default=date.min
        )
        return build_standard_periods(self.last_day("attacks"), earliest)


def load_activity(
    tables: Tables,
    context: Sequence[str] = ("incidents", "alerts"),
    count_incidents: bool = True,
) -> Activity:
    """Load and combine the daily metrics of the register and the context sources.

    Published tables are read directly to allow predicate pushdown. Other tables are aggregated
    from the sources once. See `load_context_rollup` for `count_incidents`.
    """
    known = tables.optional(KNOWN_OBLASTS)
    loaders = [
        partial(_load_context_source, tables, source, count_incidents)
        for source in context
    ]
    loaders += [
        partial(_load_register_source, tables),
        partial(_load_oblast_names, tables, known),
    ]
    dfs, spans = zip(*run_in_parallel(tables.spark, loaders))
    agg_exprs = named_columns(
        **{name: f"sum({name})" for name in MEASURES}, on_map="count_if(on_map) > 0"
    )
    daily = (
        with_missing_columns(union_all(dfs), _COLUMNS)
        .groupBy("day", "oblast")
        .agg(*agg_exprs)
    )
    return Activity(daily, dict(ChainMap(*spans)), lists_all=known is not None)


def with_national_rows(df: DataFrame) -> DataFrame:
    """Duplicate each row with a null oblast, so grouping by oblast also gives a national total."""
    return union_all([df, df.drop("oblast")])


def create_national_row(spark: SparkSession) -> DataFrame:
    """Create a null-oblast placeholder, so a view has a national row even without data."""
    return spark.sql("SELECT string(NULL) AS oblast")


def _load_register_source(tables: Tables) -> _ActivitySource:
    """Load the national and per-oblast daily attack counts.

    National totals have their own rollup because an attack may affect several oblasts or none.
    """
    national = load_daily_rollup(tables, "national_daily")
    by_oblast = load_daily_rollup(tables, "oblast_daily")
    totals = national.selectExpr(
        "day", "attack_records AS attack_events", *TYPE_COLUMNS.values()
    )
    df = union_all([totals, by_oblast])
    is_published = tables.optional("oblast_daily") is not None
    return _with_date_ranges(
        df, is_published, attacks="true", links="oblast IS NOT NULL"
    )


def _load_context_source(
    tables: Tables, source: str, count_incidents: bool
) -> _ActivitySource:
    daily = load_context_rollup(tables, source, count_incidents)
    is_published = tables.optional(DAILY_TABLES[source]) is not None
    df, spans = _with_date_ranges(daily, is_published, **{source: "true"})
    return with_national_rows(df), spans


def _load_oblast_names(tables: Tables, known: DataFrame | None) -> _ActivitySource:
    """Load oblast names from `known`, falling back to the map boundaries, then the alias table."""
    if known is not None:
        return (
            union_all(
                [known.select("oblast", "on_map"), create_national_row(tables.spark)]
            ),
            {},
        )
    boundaries = filter_oblast_features(tables.table_or_empty("boundaries")).filter(
        "oblast != ''"
    )
    if boundaries.isEmpty():
        return get_alias_table(tables).select("oblast"), {}
    return boundaries.selectExpr("oblast", "true AS on_map"), {}


def _with_date_ranges(
    daily: DataFrame, is_published: bool, **sources: Sql
) -> _ActivitySource:
    """Return the daily rows and the date range of each source.

    Unpublished data is checkpointed to avoid recomputation.
    """
    agg_exprs = {
        f"{agg_func}_{source}": f"{agg_func}(if({predicate}, day, NULL))"
        for source, predicate in sources.items()
        for agg_func in ("min", "max")
    }
    if is_published:
        df, bounds = daily, daily.agg(*named_columns(**agg_exprs)).first()
    else:
        df, bounds = checkpoint_with_metrics(daily, **agg_exprs)
    return df, {
        source: Period(source, bounds[f"min_{source}"], bounds[f"max_{source}"])
        for source in sources
        if bounds[f"min_{source}"]
    }

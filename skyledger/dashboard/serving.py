"""Serve dashboard views for a given period using only a published snapshot."""

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.dashboard import cards, interception, overview, regions
from skyledger.dashboard.activity import load_activity
from skyledger.dashboard.periods import Period
from skyledger.dashboard.rollups import load_context_rollup
from skyledger.errors import MissingInputError
from skyledger.functions.expressions import (
    literal,
    named_columns,
    explode_structs,
    struct_of,
)
from skyledger.operators.columns import union_all
from skyledger.sources.documents import Document, to_utc
from skyledger.sources.store import Store

METADATA = "metadata"

# Metric views and the key columns that uniquely identify their rows.
VIEW_KEYS = {
    "period_kpis": ("oblast",),
    "period_comparison": ("oblast", "measure"),
    "activity_trend": ("oblast", "bucket", "source"),
    "event_type_breakdown": ("oblast", "source", "event_type"),
    "oblast_consensus": ("oblast",),
    "oblast_map_layer": ("oblast",),
    "oblast_comparison": ("oblast",),
    "interception_rates": ("category",),
    "launch_structure": ("category",),
    "interception_trend": ("grain", "bucket"),
    "alert_calendar": ("oblast", "day"),
    "card_feed_metrics": ("oblast",),
}

_ITEM_COLUMNS = ("source", "event_type", "category", "measure")


def get_snapshot_day(metadata: Document) -> date:
    """Return the UTC date of a snapshot's `generated_at`, or today if it is missing or invalid."""
    try:
        return to_utc(
            datetime.fromisoformat(str(metadata.get("generated_at")).strip())
        ).date()
    except ValueError:
        return datetime.now(timezone.utc).date()


def serve_views(
    spark: SparkSession,
    location: str,
    first_day: date,
    last_day: date,
    oblast: str | None = None,
) -> dict[str, DataFrame]:
    """Return the `VIEW_KEYS` views and both card feeds from the latest snapshot, keyed by name.

    If `oblast` is given, views by territory are filtered to it; its shares and ranks remain
    relative to all oblasts. Missing context and card tables are treated as empty. If the snapshot
    has no attacks, every view is empty.
    """
    period = Period("custom", first_day, last_day)
    snapshot = Store(spark, location).pinned()
    if METADATA not in snapshot.document_names():
        raise MissingInputError(f"The snapshot at {location} lacks its {METADATA}")
    _, _, launches = snapshot.require(
        "national_daily", "oblast_daily", "interception_by_type_daily"
    )
    activity = load_activity(snapshot)
    selected_oblasts = [] if oblast is None else [oblast]
    snapshot_day = get_snapshot_day(snapshot.document(METADATA))
    recent_cards = cards.filter_recent_cards(
        snapshot.table_or_empty("event_cards"), snapshot_day
    )
    views = {
        "period_kpis": overview.period_kpis(activity, [period]),
        "period_comparison": overview.period_comparison(activity, [period]),
        "activity_trend": overview.activity_trend(activity, [period]),
        "event_type_breakdown": overview.event_type_breakdown(activity, [period]),
        "oblast_consensus": regions.oblast_consensus(activity, [period]),
        "oblast_map_layer": regions.oblast_map_layer(activity, [period]),
        "oblast_comparison": regions.oblast_comparison(
            activity, [period], selected_oblasts
        ),
        "interception_rates": interception.interception_rates(launches, [period]),
        "launch_structure": interception.launch_structure(launches, [period]),
        "interception_trend": interception.compute_period_trend(launches, period),
        "alert_calendar": overview.build_period_calendar(
            load_context_rollup(snapshot, "alerts"), period
        ),
        "card_feed_metrics": cards.compute_feed_metrics(recent_cards),
        "recent_verified_cards": cards.build_oblast_feeds(recent_cards),
        "featured_cards": cards.featured_cards(recent_cards),
    }

    def filter_view(view: DataFrame) -> DataFrame:
        # Catalyst pushes this filter down to the file scan when no metric depends on other oblasts.
        if selected_oblasts and "oblast" in view.columns:
            view = view.filter(f"oblast = {literal(oblast)}")
        return view if "attacks" in activity.spans else view.limit(0)

    return {name: filter_view(view) for name, view in views.items()}


def unpivot_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the `VIEW_KEYS` views into one long-format table for a client to render.

    Each row holds one metric: numeric values go in `value`, and all others in `label`.
    """
    return union_all(_cells(name, views[name]) for name in VIEW_KEYS)


def _cells(name: str, view: DataFrame) -> DataFrame:
    key_columns = VIEW_KEYS[name]
    item_columns = ", ".join(
        column for column in _ITEM_COLUMNS if column in key_columns
    )
    id_columns = named_columns(
        view_name=literal(name),
        oblast="oblast" if "oblast" in key_columns else "string(NULL)",
        day=next(
            (column for column in ("day", "bucket") if column in key_columns),
            "date(NULL)",
        ),
        item=f"concat_ws('/', {item_columns})" if item_columns else "string(NULL)",
    )
    metric_structs = []
    for field in view.drop("period", *key_columns).schema:
        is_numeric = isinstance(field.dataType, NumericType)
        value, label = (field.name, "NULL") if is_numeric else ("NULL", field.name)
        metric_structs.append(
            struct_of(
                field=literal(field.name),
                value=f"double({value})",
                label=f"string({label})",
            )
        )
    return view.select(*id_columns, F.expr(explode_structs(metric_structs)))

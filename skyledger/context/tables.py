"""Build the daily context tables from input tables. A missing source is treated as empty."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.context.alerts import alert_oblast_daily, read_alerts
from skyledger.context.boundaries import build_outline_index
from skyledger.context.incidents import (
    filter_aerial_reports,
    deduplicate_incidents,
    incident_oblast_daily,
    with_tag_flags,
)
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.sources.documents import empty_table
from skyledger.sources.tables import Tables

# Context source -> name of its published table of daily aggregates per oblast.
DAILY_TABLES = {"incidents": "incident_oblast_daily", "alerts": "alert_oblast_daily"}

_ALERT_DAILY_COLUMNS = {
    "day": "date",
    "oblast": "string",
    "alert_count": "bigint",
    "alert_minutes": "double",
}

_INCIDENT_DAILY_COLUMNS = {
    "day": "date",
    "oblast": "string",
    **dict.fromkeys(("incidents", "uav_incidents", "airstrike_incidents"), "bigint"),
}


def alert_daily_of(inputs: Tables) -> DataFrame:
    """Aggregate alerts by day and oblast."""
    raw = inputs.optional("raw_alerts")
    if raw is None:
        return empty_table(inputs.spark, _ALERT_DAILY_COLUMNS)
    return alert_oblast_daily(read_alerts(raw, OblastDictionary.of(inputs)))


def incident_daily_of(inputs: Tables, count_once: bool = True) -> DataFrame:
    """Count incidents by day and oblast. Requires `boundaries` if `raw_incidents` is present.

    `count_once=False` skips deduplication, which avoids shuffling the largest table. The result
    has the same days and oblasts, but its counts include duplicate reports.
    """
    raw = inputs.optional("raw_incidents")
    if raw is None:
        return empty_table(inputs.spark, _INCIDENT_DAILY_COLUMNS)
    outline_index = build_outline_index(inputs.table("boundaries"))
    incidents = (
        deduplicate_incidents(raw)
        if count_once
        else with_tag_flags(filter_aerial_reports(raw))
    )
    return incident_oblast_daily(incidents, outline_index)


CONTEXT_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    DAILY_TABLES["incidents"]: incident_daily_of,
    DAILY_TABLES["alerts"]: alert_daily_of,
}

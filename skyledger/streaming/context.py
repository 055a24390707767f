"""Streaming jobs that aggregate alerts and incidents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.context.alerts import alert_oblast_daily, read_alerts
from skyledger.context.incidents import (
    INCIDENT_KEY,
    filter_aerial_reports,
    incident_oblast_daily,
    with_tag_flags,
)
from skyledger.functions.times import parse_time, utc_day
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.columns import with_columns
from skyledger.operators.history import mark_new, on_days_of
from skyledger.operators.spatial import OutlineIndex
from skyledger.scratch import temporary_table
from skyledger.session import run_in_parallel
from skyledger.sources.layouts import partition_by_month
from skyledger.sources.store import Release, Store
from skyledger.streaming.runner import publish_batches, read_arriving

ALERT_DAILY = "alert_oblast_daily"
INCIDENT_DAILY = "incident_oblast_daily"
SEEN_INCIDENTS = "seen_incidents"

# Columns of the incoming incident files required to compute the counts.
INCIDENT_INPUT_COLUMNS = ("datetime", "lon", "lat", "event_type", "headline")

_DAILY_KEY = ("day", "oblast")


def count_alerts(
    landing: str,
    output: Store,
    dictionary: OblastDictionary,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update alert counts and alert minutes per day and oblast."""

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        counts_df = alert_oblast_daily(read_alerts(batch_df, dictionary))
        release.accumulate(ALERT_DAILY, counts_df, _DAILY_KEY)

    stream_df = read_arriving(output.spark, landing, "raw_alerts")
    return publish_batches(stream_df, output, process_batch, interval)


def count_incidents(
    landing: str, output: Store, outlines: OutlineIndex, interval: str | None = None
) -> StreamingQuery:
    """Update incident counts per day and oblast, deduplicating across overlapping files."""

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        seen_df = on_days_of(
            output, SEEN_INCIDENTS, batch_df, utc_day(parse_time("datetime"))
        )
        incoming_df = with_columns(
            filter_aerial_reports(batch_df).select(*INCIDENT_KEY),
            day=utc_day("occurred_at"),
        )
        with temporary_table(
            mark_new(incoming_df, seen_df).filter("is_new").drop("is_new")
        ) as new_df:
            counts_df = incident_oblast_daily(
                with_tag_flags(new_df.drop("day")), outlines
            )
            writes = [
                partial(release.append, SEEN_INCIDENTS, new_df, partition_by_month()),
                partial(release.accumulate, INCIDENT_DAILY, counts_df, _DAILY_KEY),
            ]
            run_in_parallel(output.spark, writes)

    outlines.checkpoint()
    stream_df = read_arriving(output.spark, landing, "raw_incidents").select(
        *INCIDENT_INPUT_COLUMNS
    )
    return publish_batches(stream_df, output, process_batch, interval)

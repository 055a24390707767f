"""Aerial incidents from geocoded media reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql, holds, literal, named_columns
from skyledger.functions.numbers import parse_number
from skyledger.functions.text import has_tag, trim_column
from skyledger.functions.times import parse_time, utc_day, utc_hour
from skyledger.operators.columns import union_all, with_columns, with_cached_expressions
from skyledger.operators.components import cluster_by_shared_keys
from skyledger.operators.spatial import OutlineIndex
from skyledger.sources.schemas import check_columns

# Tags that classify a report as an aerial incident.
AERIAL_TAGS = ("uav", "airstrike")

# Deduplication key: reports with the same parsed values are one incident, even across files.
INCIDENT_KEY = ("occurred_at", "lon", "lat", "event_type", "headline")

FREQUENT_PLACE_SHARE = 0.005

_IS_AERIAL: Sql = " OR ".join(has_tag("event_type", tag) for tag in AERIAL_TAGS)


def filter_aerial_reports(raw_incidents: DataFrame) -> DataFrame:
    """Return aerial-tagged reports with a parseable time and coordinates, keeping duplicates."""
    aerial_reports = raw_incidents.filter(_IS_AERIAL)
    parsed = with_cached_expressions(
        aerial_reports.withColumnsRenamed({"lon": "lon_text", "lat": "lat_text"}),
        occurred_at=parse_time("datetime"),
        lon=parse_number("lon_text"),
        lat=parse_number("lat_text"),
    )
    return parsed.filter(
        "occurred_at IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"
    )


def deduplicate_incidents(raw_incidents: DataFrame) -> DataFrame:
    """Return the first report of each aerial incident, with typed columns and a flag per tag."""
    check_columns(raw_incidents.columns, "raw_incidents")
    first_report_exprs = named_columns(
        incident_no="min(incident_no)",
        place_name="min_by(place_name, incident_no)",
        file_month="min_by(file_month, incident_no)",
    )
    return with_tag_flags(
        filter_aerial_reports(raw_incidents)
        .groupBy(*INCIDENT_KEY)
        .agg(*first_report_exprs)
    )


def with_tag_flags(incidents: DataFrame) -> DataFrame:
    """Add `is_uav` and `is_airstrike`; both may be true."""
    flags = {f"is_{tag}": has_tag("event_type", tag) for tag in AERIAL_TAGS}
    return with_columns(incidents, **flags)


def match_incidents_to_oblasts(
    incidents: DataFrame, outline_index: OutlineIndex
) -> DataFrame:
    """Return one row per incident and containing feature, with `feature_id`, `oblast` and `day`."""
    return with_columns(outline_index.matches(incidents), day=utc_day("occurred_at"))


def incident_oblast_daily(
    incidents: DataFrame, outline_index: OutlineIndex
) -> DataFrame:
    """Count incidents by day and oblast, in total and per tag. An incident may have both tags."""
    tag_count_exprs = {f"{tag}_incidents": f"count_if(is_{tag})" for tag in AERIAL_TAGS}
    matches = match_incidents_to_oblasts(incidents, outline_index)
    return matches.groupBy("day", "oblast").agg(
        *named_columns(incidents="count(*)", **tag_count_exprs)
    )


def audit_ingestion(raw_incidents: DataFrame, outline_index: OutlineIndex) -> DataFrame:
    """Reconcile row counts per monthly file: matched to an oblast, or dropped at each step."""
    is_parseable = " AND ".join(
        f"{expr} IS NOT NULL"
        for expr in (parse_time("datetime"), parse_number("lon"), parse_number("lat"))
    )
    classified_rows = raw_incidents.selectExpr(
        "file_month",
        f"CASE WHEN NOT {holds(_IS_AERIAL)} THEN 'not_aerial'"
        f" WHEN {is_parseable} THEN 'readable' ELSE 'unreadable' END AS intake",
    )
    # The incidents are still partitioned by their key, so regrouping by it needs no shuffle.
    deduplicated = (
        outline_index.matches(deduplicate_incidents(raw_incidents), keep_unmatched=True)
        .groupBy(*INCIDENT_KEY, "file_month")
        .agg(*named_columns(is_located="count(oblast) > 0"))
        .select("file_month", "is_located")
    )
    count_exprs = named_columns(
        file_rows="count(intake)",
        not_aerial="count_if(intake = 'not_aerial')",
        unreadable="count_if(intake = 'unreadable')",
        repeated="count_if(intake = 'readable') - count(is_located)",
        unlocated="count_if(NOT is_located)",
        located="count_if(is_located)",
    )
    return (
        union_all([classified_rows, deduplicated])
        .groupBy("file_month")
        .agg(*count_exprs)
    )


def cluster_related_incidents(incidents: DataFrame) -> DataFrame:
    """Cluster same-day incidents that share a headline, or both an hour and coordinates."""
    hour_location_key = (
        f"concat_ws('|', string({utc_hour('occurred_at')}), string(lon), string(lat))"
    )
    keyed_incidents = with_columns(
        incidents, story=f"lower({trim_column('headline')})", place=hour_location_key
    )
    match_keys = keyed_incidents.selectExpr(
        "incident_no AS item",
        f"bigint(unix_date({utc_day('occurred_at')})) AS scope",
        "explode(if(story != '', array(place, concat('story|', story)), array(place))) AS key",
    )
    return cluster_by_shared_keys(match_keys).withColumnRenamed("item", "incident_no")


def find_frequent_places(
    raw_incidents: DataFrame, min_share: float = FREQUENT_PLACE_SHARE
) -> DataFrame:
    """Return exact counts for places named in at least `min_share` of reports with a place name.

    A dominant place name suggests reporting or geocoding bias.
    """
    place_names = raw_incidents.selectExpr(f"{trim_column('place_name')} AS place_name")
    place_names = place_names.filter("place_name != ''")
    return (
        place_names.groupBy("place_name")
        .agg(*named_columns(reports="count(*)"))
        .withColumn("total_reports", place_names.agg(F.count("*")).scalar())
        .filter(
            f"reports >= total_reports * CAST({literal(min_share)} AS DECIMAL(16, 15))"
        )
    )

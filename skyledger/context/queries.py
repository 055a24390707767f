"""Predefined incident, alert and boundary queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.context import alerts, incidents
from skyledger.context.boundaries import build_outline_index, summarize_rings
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.register.events import get_dated_links
from skyledger.sources.inputs import open_tables, read_tables


def boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rings of all valid oblast boundaries, including islands and holes."""
    return summarize_rings(*read_tables(spark, data_dir, "boundaries"))


def aerial_incident_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated aerial incidents from all monthly files as one typed table."""
    return incidents.deduplicate_incidents(
        *read_tables(spark, data_dir, "raw_incidents")
    ).select(
        "incident_no",
        "occurred_at",
        "lon",
        "lat",
        "place_name",
        "event_type",
        "headline",
        "is_uav",
        "is_airstrike",
    )


def incident_oblast_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each aerial incident to the oblast boundaries that contain it."""
    raw, boundaries = read_tables(spark, data_dir, "raw_incidents", "boundaries")
    deduplicated = incidents.deduplicate_incidents(raw)
    matches = incidents.match_incidents_to_oblasts(
        deduplicated, build_outline_index(boundaries)
    )
    return matches.select("incident_no", "feature_id", "oblast", "day")


def incident_oblast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded aerial incidents by day and oblast."""
    raw, boundaries = read_tables(spark, data_dir, "raw_incidents", "boundaries")
    deduplicated = incidents.deduplicate_incidents(raw)
    return incidents.incident_oblast_daily(
        deduplicated, build_outline_index(boundaries)
    )


def incident_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each monthly incident file by ingestion outcome."""
    raw, boundaries = read_tables(spark, data_dir, "raw_incidents", "boundaries")
    return incidents.audit_ingestion(raw, build_outline_index(boundaries))


def incident_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster media reports that may describe the same incident."""
    deduplicated = incidents.deduplicate_incidents(
        *read_tables(spark, data_dir, "raw_incidents")
    )
    return incidents.cluster_related_incidents(deduplicated)


def frequent_incident_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent place names in the raw incident feed."""
    return incidents.find_frequent_places(
        *read_tables(spark, data_dir, "raw_incidents")
    )


def alert_oblast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate air alert counts and minutes by day and oblast."""
    return alerts.alert_oblast_daily(_load_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping alert reports into continuous episodes."""
    return alerts.merge_alert_episodes(_load_alerts(spark, data_dir))


def alert_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate alert duration quantiles per oblast and nationwide."""
    return alerts.compute_duration_quantiles(_load_alerts(spark, data_dir))


def attacks_under_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks that started during an active alert, by oblast and month."""
    links = get_dated_links(*read_tables(spark, data_dir, "attacks", "attack_regions"))
    return alerts.attacks_under_alert(links, _load_alerts(spark, data_dir))


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return alerts.read_alerts(tables.table("raw_alerts"), OblastDictionary.of(tables))

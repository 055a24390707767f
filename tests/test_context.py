"""Tests for incident and alert processing."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from skyledger.context import alerts, incidents, queries
from skyledger.context.boundaries import build_outline_index, summarize_rings
from skyledger.context.sql import ALERT_MINUTES_SQL
from skyledger.errors import InvalidInputError
from tests.helpers import (
    NORTH,
    alert,
    box,
    day,
    feature,
    raw_incident,
    rows,
    run_sql,
    write_tables,
)

BOUNDARIES = [
    feature(1, NORTH, [box(0, 0, 4, 4)]),
    feature(2, "Overlap", [box(0, 0, 2, 2)]),
]


def test_open_reversed_and_overlong_alerts_are_counted_with_clipped_durations(
    table, dictionary
):
    raw_alerts = [
        alert("north", "2025-01-01 23:30", "2025-01-02 00:00:30"),
        alert(" NORTH", "2025-01-01 10:00"),
        alert(NORTH, "2025-01-01 10:00", "2025-01-01 09:00"),
        alert("north", "2025-01-01 10:00", "2025-02-01"),
        alert(" Far Isle ", "2025-01-01 10:00"),
        alert(" ", "2025-01-01 10:00"),
        alert("north", "?"),
    ]
    valid_alerts = alerts.read_alerts(table("raw_alerts", *raw_alerts), dictionary)
    assert rows(alerts.alert_oblast_daily(valid_alerts)) == [
        (day(1), "Far Isle", 1, 0.0),
        (day(1), NORTH, 4, 1470.5),
    ]
    assert rows(alerts.compute_duration_quantiles(valid_alerts)) == [
        (None, 3, 30.5, 1440.0, 1440.0),
        (NORTH, 3, 30.5, 1440.0, 1440.0),
    ]
    assert rows(alerts.compute_duration_quantiles(valid_alerts.limit(0))) == []


def test_rejects_alerts_missing_required_columns(table, dictionary):
    with pytest.raises(InvalidInputError, match="finished_at, region"):
        alerts.read_alerts(table("raw_alerts").select("started_at"), dictionary)


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    for row in run_sql(f"{ALERT_MINUTES_SQL} ORDER BY minutes", data_dir / "sf0.1"):
        durations[row["oblast"]].append(row["minutes"])
        durations[None].append(row["minutes"])

    estimates = rows(queries.alert_duration_quantiles(spark, str(data_dir / "sf0.1")))

    assert len(estimates) == len(durations)
    for oblast, count, *values in estimates:
        assert count == len(durations[oblast])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert bisect_left(durations[oblast], value) / count <= quantile + 0.005
            assert bisect_right(durations[oblast], value) / count >= quantile - 0.005


def test_ingestion_audit_accounts_for_every_incident_row(table):
    raw_df = table(
        "raw_incidents",
        raw_incident(event_type="uav|airstrike"),
        raw_incident(event_type="uav|airstrike", lon="1.00", file_month="2025-02"),
        raw_incident(event_type="UAV"),
        raw_incident(lat="north"),
        raw_incident(lon="4"),
    )
    outline_index = build_outline_index(table("boundaries", *BOUNDARIES))
    assert rows(incidents.audit_ingestion(raw_df, outline_index)) == [
        ("2025-01", 4, 1, 1, 0, 1, 1),
        ("2025-02", 1, 0, 0, 1, 0, 0),
    ]
    daily = incidents.incident_oblast_daily(
        incidents.deduplicate_incidents(raw_df), outline_index
    )
    assert rows(daily) == [(day(1), "Overlap", 1, 1, 1), (day(1), NORTH, 1, 1, 1)]


def test_clusters_same_day_incidents_transitively_by_headline_and_location(table):
    raw_df = table(
        "raw_incidents",
        raw_incident(lon="2", headline="Fire"),
        raw_incident(headline=" FIRE "),
        raw_incident(datetime="2025-01-01 10:59", headline=" "),
        raw_incident(lon="3", headline=" "),
        raw_incident(datetime="2025-01-02 10:00", headline="Fire"),
    )
    clusters = incidents.cluster_related_incidents(
        incidents.deduplicate_incidents(raw_df)
    )
    assert rows(clusters) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_frequent_place_threshold_is_inclusive(table):
    names = ["Town"] * 7 + [" Town "] * 86 + ["Village"] * 7 + [" ", None]
    raw_df = table("raw_incidents", *(raw_incident(place_name=name) for name in names))
    assert rows(incidents.find_frequent_places(raw_df, 0.07)) == [
        ("Town", 93, 100),
        ("Village", 7, 100),
    ]


def test_drops_invalid_geometries(table):
    # Synthetic malformed or unsupported geometries.
    geometries = [
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1], [1, 1], [0, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, null], [1, 1], [0, 0]]]}',
        '{"type": "Polygon", "coordinates": [[]]}',
        '{"type": "MultiPolygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}',
        '{"type": "Polygon"',
        None,
    ]
    features = [
        {**feature(n, "A"), "geometry": geojson} for n, geojson in enumerate(geometries)
    ]
    assert rows(summarize_rings(table("boundaries", *features))) == []

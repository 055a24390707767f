"""Tests for queries against hand-calculated results, covering ties, nulls and date boundaries."""

import json
import math
from datetime import date

import pytest
from pytest import approx

from skyledger.dashboard.periods import Period
from skyledger.queries import discover_queries
from tests import helpers
from tests.helpers import (
    alert,
    attack,
    box,
    day,
    feature,
    link,
    noon,
    raw_incident,
    rows,
    weapon,
)


def card(oblast, day_num, image_urls=None, source="Desk", is_verified="True"):
    fields = {"oblast": oblast, "source_name": source, "image_urls": image_urls}
    return {"date": str(day(day_num)), "is_verified": is_verified, **fields}


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write the shared test dataset and return its path.

    The latest attack is on day 40, so the 30-day window starts on day 11.
    Oblast D has no boundary geometry.
    """
    attack_specs = [(10, "uav"), (11, "uav"), (11, "missile"), (40, "UAV"), (40, None)]
    attacks = [
        attack(n, noon(day_num), attack_type)
        for n, (day_num, attack_type) in enumerate(attack_specs)
    ]
    incident_specs = [
        (9, "1", "uav"),
        (10, "1", "uav|airstrike"),
        (10, "3", "uav"),
        (10, "3", "uav"),
    ]
    return helpers.write_tables(
        tmp_path_factory.mktemp("country"),
        attacks=[*attacks, attacks[1], attack(9, None)],
        attack_regions=[
            link(n, oblast) for n, oblast in [*enumerate("AABD"), (0, "D"), (9, "Z")]
        ],
        weapons=[
            weapon(0, 10, 5),
            weapon(1, 6, 6),
            weapon(2, 2, 0),
            weapon(3, 1, 2),
            weapon(4, 1, 1),
        ],
        raw_incidents=[
            raw_incident(datetime=str(day(day_num)), lon=lon, event_type=tags)
            for day_num, lon, tags in incident_specs
        ],
        raw_alerts=[
            alert("A", f"{day(10)} 12:00", f"{day(10)} 13:00"),
            alert("A", f"{day(11)} 11:00", f"{day(11)} 12:00"),
            alert("E", f"{day(11)} 11:00"),
        ],
        boundaries=[
            feature(n, name, [box(2 * n, 0, 2 * n + 2, 2)])
            for n, name in enumerate("ABC")
        ],
        oblast_aliases=helpers.ALIASES,
        event_cards=[
            *(card("A", 365, image_urls) for image_urls in (None, "a|b", "c", " | ")),
            card("A", 336, "d|e|f|g", source=None),
            card("B", 335, "h"),
            card("B", 365, "i", is_verified=" true"),
            card("B", 366, "j"),
            card(None, 340, "k"),
            card("C", 340, "|"),
            card("D", 339, "l"),
        ],
    )


@pytest.fixture(scope="module")
def query(spark, country):
    return lambda name, input_dir=country, **options: discover_queries()[name](
        spark, input_dir, **options
    )


def test_event_types_match_exactly_and_only_attacks_have_percentages(query):
    national_df = query("event_type_breakdown").filter(
        "oblast IS NULL AND period != 'last_90'"
    )
    assert rows(national_df.drop("oblast")) == [
        ("all", "attacks", "missile", 1, approx(100 / 3)),
        ("all", "attacks", "uav", 2, approx(200 / 3)),
        ("all", "incidents", "airstrike", 1, None),
        ("all", "incidents", "uav", 3, None),
        ("last_30", "attacks", "missile", 1, 50),
        ("last_30", "attacks", "uav", 1, 50),
    ]
    expected_summary = [
        ("UAV", "UAV", 1),
        ("missile", "Missiles", 1),
        ("uav", "Drones", 2),
    ]
    assert rows(query("attack_type_summary")) == expected_summary


def test_rankings_include_oblasts_without_boundaries_and_break_ties_by_name(query):
    assert rows(query("oblast_map_layer").filter("period = 'all'").drop("period")) == [
        ("A", 1, approx((40 + 200 / 3) / 2), 2, 2, 2, 2, 2, 0, 0),
        ("B", 2, approx((20 + 100 / 3) / 2), 1, 1, 0, 1, 0, 1, 0),
        ("C", 4, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    leaderboard_df = query("oblast_leaderboard").filter("period = 'last_30'")
    assert rows(
        leaderboard_df, "position", "oblast", "evidence_sources", "active_sources"
    ) == [
        (position, oblast, oblast in "ABD", 1)
        for position, oblast in enumerate("ABDCE", 1)
    ]


def test_launch_totals_include_only_comparable_reports(query):
    assert rows(query("launch_structure").filter("period != 'last_90'")) == [
        ("all", "missile", 2, approx(100 / 9), 8),
        ("all", "uav", 16, approx(800 / 9), 8),
        ("last_30", "missile", 2, 25, 3),
        ("last_30", "uav", 6, 75, 3),
    ]
    assert rows(query("interception_trend")) == [
        ("day", day(10), 10, 5, 5),
        ("day", day(11), 8, 6, 2),
        ("month", day(1), 18, 11, 7),
        ("week", day(13), 18, 11, 7),
    ]


def test_interception_trend_and_alert_calendar_accept_custom_period(query):
    long_period = Period("long", day(11), day(110))
    short_period = Period("short", day(11), day(12))
    assert rows(query("interception_trend", period=long_period)) == [
        ("week", day(13), 8, 6, 2)
    ]
    calendar_df = query("alert_calendar", period=short_period).filter("oblast IS NULL")
    assert rows(calendar_df, "day", "alert_count", "quiet_days") == [
        (day(11), 2, 1),
        (day(12), 0, 1),
    ]
    assert rows(query("alert_calendar", period=long_period).selectExpr("min(day)")) == [
        (day(21),)
    ]


def test_card_feed_covers_exactly_30_days(query):
    featured_cards = rows(
        query("featured_cards"), "position", "card_no", "oblast", "image"
    )
    assert featured_cards == [(1, 2, "A", "a"), (2, 9, None, "k"), (3, 10, "C", None)]
    expected_metrics = [("A", 5, 1, 7, 3), ("C", 1, 1, 0, 0), ("D", 1, 1, 1, 1)]
    assert rows(query("card_feed_metrics")) == expected_metrics


def test_alert_interval_includes_start_and_excludes_end(query):
    assert rows(query("attacks_under_alert")) == [
        ("A", day(1), 2, 1, 50),
        ("B", day(1), 1, 0, 0),
        ("D", day(1), 1, 0, 0),
        ("D", day(32), 1, 0, 0),
    ]


def test_time_features_use_utc_across_week_and_month_boundaries(query, tmp_path):
    start_times = [
        helpers.utc("2025-08-31 23:59:59.999999"),
        helpers.utc("2025-09-01"),
        None,
    ]
    attacks = [attack(n, started_at) for n, started_at in enumerate(start_times)]
    features_df = query(
        "attack_time_features",
        helpers.write_tables(tmp_path, attacks=attacks + attacks[:1]),
    )
    expected = [(0, 23, 6, 8), (0, 23, 6, 8), (1, 0, 0, 9), (2, None, None, None)]
    assert rows(features_df.drop("started_at")) == expected

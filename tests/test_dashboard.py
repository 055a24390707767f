"""Tests for dashboard views against hand-computed results for three oblasts."""

import math

import pytest

from skyledger.dashboard import cards, overview, regions
from skyledger.dashboard.activity import load_activity
from skyledger.dashboard.periods import Period
from skyledger.errors import InvalidInputError
from skyledger.sources.inputs import open_tables
from tests import helpers
from tests.helpers import attack, box, day, feature, link, noon, raw_incident, rows

BOUNDARIES = [
    feature(n, name, [box(2 * n, 0, 2 * n + 2, 2)]) for n, name in enumerate("ABC")
]


@pytest.fixture(scope="module")
def activity(spark, tmp_path_factory):
    """Load activity where A has 3 attacks and 2 incidents, B has 1 and 2, and C only 5 alerts."""
    input_dir = helpers.write_tables(
        tmp_path_factory.mktemp("country"),
        attacks=[
            attack(n, noon(day_num)) for n, day_num in enumerate([10, 20, 40, 40, 40])
        ],
        attack_regions=[link(0, "A"), link(1, "A"), link(2, "A"), link(2, "B")],
        raw_incidents=[raw_incident(lon=lon) for lon in ("0.5", "1", "2.5", "3")],
        raw_alerts=[helpers.alert("C", f"{day(39)} 10:00", f"{day(39)} 10:30")] * 5,
        boundaries=BOUNDARIES,
    )
    return load_activity(open_tables(spark, input_dir))


def test_consensus_weights_sources_equally_and_ignores_alerts(activity):
    consensus_df = regions.oblast_consensus(activity).filter("period != 'last_90'")
    assert rows(
        consensus_df, "period", "oblast", "consensus_share_pct", "active_sources"
    ) == [
        ("all", "A", 62.5, 2),
        ("all", "B", 37.5, 2),
        ("all", "C", 0.0, 2),
        ("last_30", "A", pytest.approx(200 / 3), 1),
        ("last_30", "B", pytest.approx(100 / 3), 1),
        ("last_30", "C", 0.0, 1),
    ]


def test_oblast_filter_preserves_national_shares(activity):
    selected_df = regions.oblast_comparison(activity, oblasts=["B", "C"]).filter(
        "period = 'all'"
    )
    assert rows(
        selected_df, "oblast", "position", "attack_share_pct", "alert_share_pct"
    ) == [
        ("B", 2, 25.0, 0.0),
        ("C", 3, 0.0, 100.0),
    ]
    with pytest.raises(InvalidInputError):
        regions.oblast_comparison(activity, oblasts=list("ABCDEF"))


def test_kpis_are_null_for_periods_without_source_coverage(activity):
    national_df = overview.period_kpis(activity).filter("oblast IS NULL")
    assert rows(national_df, "period", "period_days", "attack_events", "incidents") == [
        ("all", 40, 5, 4),
        ("last_30", 30, 4, None),
        ("last_90", 40, 5, 4),
    ]


def test_kpis_for_custom_period_and_single_oblast(activity):
    kpis_df = overview.period_kpis(
        activity, [Period("weekend", day(38), day(39))], oblast="C"
    )
    assert rows(kpis_df) == [("weekend", "C", 2, 0, None, 5, 2.5, 1, 50.0, "high")]
    with pytest.raises(InvalidInputError):
        Period("backwards", day(2), day(1))


def test_percent_change_from_zero_is_null(activity):
    attacks_df = overview.period_comparison(activity).filter(
        "measure = 'attack_events'"
    )
    assert rows(attacks_df.filter("period = 'last_30'").drop("period", "measure")) == [
        (None, 4, 1, 300.0),
        ("A", 2, 1, 100.0),
        ("B", 1, 0, None),
        ("C", 0, 0, None),
    ]


def test_trends_have_no_gaps_and_weeks_end_on_monday(activity):
    assert [Period("", day(1), day(n)).grain for n in (45, 46, 180, 181)] == [
        *("day", "week", "week", "month")
    ]
    trend_df = overview.activity_trend(activity, [Period("winter", day(1), day(60))])
    weeks = rows(
        trend_df.filter("oblast = 'A' AND source = 'attacks'"), "bucket", "events"
    )
    assert weeks == [
        (day(13), 1),
        (day(20), 1),
        (day(27), 0),
        (day(34), 0),
        (day(41), 1),
    ]


def test_activity_index_is_weighted_sum_of_four_components(activity):
    min_recency = math.exp(-365 / 30)
    expected = [
        (1, "A", 45 * 2 / 3 + 25 * 3 / 4 + 10 / (2 + min_recency)),
        (2, "B", 45 / 3 + 25 / 4 + 10 / (2 + min_recency)),
        (3, "C", 10 * min_recency / (2 + min_recency) + 20),
    ]
    actual = rows(
        regions.compute_relative_activity_index(activity),
        "position",
        "oblast",
        "index_pct",
    )
    assert actual == [
        (position, name, pytest.approx(value)) for position, name, value in expected
    ]


def test_activity_index_renormalizes_weights_when_source_is_empty(spark, tmp_path):
    alerts = [helpers.alert(name, "2025-01-01") for name in "AAAB"]
    input_dir = helpers.write_tables(
        tmp_path,
        attacks=[],
        attack_regions=[],
        raw_alerts=alerts,
        oblast_aliases=helpers.ALIASES,
    )
    index_df = regions.compute_relative_activity_index(
        load_activity(open_tables(spark, input_dir))
    )
    assert rows(index_df, "oblast", "index_pct", "level") == [
        ("A", pytest.approx(75), "highest"),
        ("B", pytest.approx(25), "highest"),
        (helpers.COAST, 0, "lower"),
        (helpers.NORTH, 0, "lower"),
    ]


def test_activity_index_at_threshold_gets_lower_level(spark, tmp_path):
    counts = {"A": 5, "B": 10, "C": 16, "D": 169}
    alerts = [
        helpers.alert(name, "2025-01-01")
        for name in counts
        for _ in range(counts[name])
    ]
    input_dir = helpers.write_tables(
        tmp_path,
        attacks=[],
        attack_regions=[],
        raw_alerts=alerts,
        boundaries=BOUNDARIES,
    )
    index_df = regions.compute_relative_activity_index(
        load_activity(open_tables(spark, input_dir))
    )
    expected_levels = {"A": "lower", "B": "moderate", "C": "elevated", "D": "highest"}
    assert dict(rows(index_df, "oblast", "level")) == expected_levels


def test_national_calendar_is_zero_filled_without_alerts(spark):
    schema = "day date, oblast string, alert_count long, alert_minutes double"
    calendar_df = overview.alert_calendar(
        helpers.make_dataframe(spark, schema, []), day(32), days=3
    )
    assert rows(calendar_df) == [
        (None, day(30), day(27), 3, 0, 0.0, True, 0, 3),
        (None, day(31), day(27), 4, 0, 0.0, False, 0, 3),
        (None, day(32), day(27), 5, 0, 0.0, True, 0, 3),
    ]


def card(event_id, **overrides):
    """Build a valid synthetic event card with optional field overrides."""
    text_fields = dict.fromkeys(("title", "summary", "damage"), "Text")
    defaults = {
        "date": "2025-01-30",
        "oblast": "A",
        "source_url": "https://office.example/1",
    }
    return {
        "event_id": event_id,
        "is_verified": "True",
        **text_fields,
        **defaults,
        **overrides,
    }


def test_lookalike_hosts_are_flagged_as_unofficial(table):
    feed_df = table(
        "event_cards",
        card(
            "a",
            image_urls="photos/1.jpg | https://office.example?2",
            image_alts="One|Two",
        ),
        card("b", source_url="https://office.example.org/1"),
        card("c", source_url="https://office.example@other.example/"),
        card("d", image_urls="https://officeXexample/1.jpg"),
    )
    assert rows(
        cards.find_feed_violations(feed_df, ["office.example"]), "event_id", "rule"
    ) == [
        ("b", "unofficial_source"),
        ("c", "unofficial_source"),
        ("d", "caption_count"),
        ("d", "unofficial_image"),
    ]
    with pytest.raises(InvalidInputError, match="image_license"):
        cards.find_feed_violations(feed_df.drop("image_license"), ["office.example"])


def test_oblast_feed_covers_30_days_and_captions_every_image(table):
    cards_df = table(
        "event_cards",
        card("too old", date="2024-12-31"),
        card("oldest", date="2025-01-01", image_urls="1|2|3|4", image_alts="Roof"),
        card("newest"),
        card("elsewhere", oblast="B"),
        card("after the snapshot", date="2025-01-31"),
    )
    feed_df = cards.build_oblast_feeds(
        cards.filter_recent_cards(cards_df, day(30), oblast="A")
    )
    assert rows(feed_df, "position", "event_id", "images", "captions") == [
        (1, "newest", [], []),
        (
            2,
            "oldest",
            ["1", "2", "3"],
            ["Roof", cards.DEFAULT_CAPTION, cards.DEFAULT_CAPTION],
        ),
    ]

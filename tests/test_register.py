"""Tests for attack register cleaning, duplicate detection and rollups."""

import pytest

from skyledger.register import queries, rollups
from skyledger.register.casualties import casualty_monthly
from skyledger.register.cleaning import clean_attacks
from skyledger.register.duplicates import find_duplicate_clusters, possible_duplicates
from skyledger.register.sketches import attack_sketches, estimate_distinct_attacks
from skyledger.register.sql import EXACT_DISTINCT_ATTACKS_SQL
from tests.helpers import (
    COAST,
    NORTH,
    attack,
    day,
    make_dataframe,
    link,
    noon,
    rows,
    run_sql,
    utc,
    weapon,
)


def test_cleaning_normalizes_text_idempotently_without_imputing_values(
    spark, dictionary
):
    schema = "attack_id long, started_at string, oblast string, attack_type string, confidence string"
    raw_rows = [
        (1, "2025-01-01 10:00", " North ", " UAV ", " GUESS"),
        (2, "?", None, "", None),
    ]
    cleaned_df = clean_attacks(make_dataframe(spark, schema, raw_rows), dictionary)
    assert rows(cleaned_df) == [
        (1, utc("2025-01-01 10:00"), None, "North", NORTH, "uav", "guess"),
        (2, None, None, None, None, "", None),
    ]
    assert rows(clean_attacks(cleaned_df, dictionary)) == rows(cleaned_df)


def test_possible_duplicates_are_flagged_by_hour_oblast_and_type(table, dictionary):
    attacks_df = table(
        "attacks",
        attack(1, utc("2025-01-01 09:10"), "UAV", oblast="north"),
        attack(2, utc("2025-01-01 09:59"), "uav", oblast=NORTH),
        attack(3, utc("2025-01-02 09:10"), "uav", oblast=NORTH),
        attack(4, None, "uav", oblast=NORTH),
        attack(5, noon(9), "uav"),
    )
    duplicate_key = f"2025-01-01 09:00:00+00:00|{NORTH}|uav"
    flagged_df = possible_duplicates(attacks_df, dictionary)
    assert rows(flagged_df) == [
        (1, duplicate_key, 2),
        (2, duplicate_key, 2),
        (4, None, 2),
        (5, None, 2),
    ]


def test_duplicate_clusters_are_connected_through_multi_oblast_reports(table):
    uav_attacks = [attack(attack_id, noon(1)) for attack_id in (1, 2, 3)]
    attacks_df = table("attacks", *uav_attacks, attack(4, noon(1), "missile"))
    links = [
        link(1, NORTH),
        link(2, COAST),
        link(3, NORTH),
        link(3, COAST),
        link(4, NORTH),
    ]
    clusters_df = find_duplicate_clusters(attacks_df, table("attack_regions", *links))
    assert rows(clusters_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_duplicate_rows_and_join_fanout_do_not_inflate_counts(table):
    duplicated_attack = attack(1, noon(1))
    attacks_df = table(
        "attacks",
        duplicated_attack,
        duplicated_attack,
        attack(2, noon(2), "missile"),
        attack(3, None),
    )
    links = [
        link(1, NORTH),
        link(1, NORTH),
        link(1, COAST),
        link(2, NORTH),
        link(3, NORTH),
    ]
    weapons_df = table(
        "weapons", weapon(1, 10, 7), weapon(1, 3, None), weapon(3, 99, 99)
    )

    assert rows(
        rollups.national_daily(rollups.daily_totals(attacks_df, weapons_df))
    ) == [
        (day(1), 1, 13, 7, 1, 0, 0),
        (day(2), 1, 0, 0, 0, 1, 0),
    ]
    summary_df = rollups.oblast_summary(
        rollups.oblast_daily(attacks_df, table("attack_regions", *links))
    )
    assert rows(summary_df, "position", "oblast", "attack_events", "active_days") == [
        (1, NORTH, 2, 2),
        (2, COAST, 1, 1),
    ]


def test_interception_metrics_exclude_missing_or_inconsistent_counts(table):
    attacks_df = table("attacks", attack(1, noon(1)))
    reports = [
        weapon(1, 25, 10),
        weapon(1, 3, 2, "missile"),
        weapon(1, 8, None),
        weapon(1, 1, 2),
    ]
    weapons_df = table("weapons", *reports)
    assert rows(rollups.interception_by_type_daily(attacks_df, weapons_df)) == [
        (day(1), "missile", 3, 2, 1, 1),
        (day(1), "uav", 25, 10, 15, 1),
    ]
    totals_df = rollups.daily_totals(attacks_df, weapons_df)
    assert rows(rollups.interception_coverage(totals_df)) == [(4, 2, 2)]
    without_categories_df = rollups.interception_by_type_daily(
        attacks_df, weapons_df.drop("category")
    )
    assert rows(without_categories_df, "category", "launched") == [("uav", 28)]


def test_casualties_are_counted_once_per_attack_and_reported_as_range(table):
    attacks_df = table("attacks", attack(1, noon(1)), attack(2, noon(2)))
    links_df = table(
        "attack_regions", link(1, NORTH), link(1, NORTH), link(2, NORTH), link(2, COAST)
    )
    reports = [(1, 2), (1, 5), (1, -1), (2, None)]
    casualties_df = table(
        "casualties",
        *({"attack_id": attack_id, "killed": killed} for attack_id, killed in reports),
    )
    monthly_df = casualty_monthly(attacks_df, links_df, casualties_df)
    assert rows(monthly_df, "oblast", "attacks", "killed_low", "killed_high") == [
        (None, 1, None, None),
        (NORTH, 1, 2, 5),
    ]


def test_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    estimates = rows(queries.distinct_attack_estimates(spark, str(sample_dir)))
    exact_counts = {
        (row["oblast"], row["month"]): row
        for row in run_sql(EXACT_DISTINCT_ATTACKS_SQL, sample_dir)
    }
    assert len(estimates) == len(exact_counts)
    for oblast, month, link_count, distinct_estimate in estimates:
        assert link_count == exact_counts[oblast, month]["links"]
        assert distinct_estimate == pytest.approx(
            exact_counts[oblast, month]["distinct_attacks"], rel=0.05, abs=2
        )


def test_sketches_count_multi_oblast_attack_once(table):
    attacks_df = table(
        "attacks", attack(1, noon(1)), attack(1, noon(1)), attack(2, None)
    )
    links = [
        link(1, NORTH),
        link(1, NORTH),
        link(1, COAST),
        link(1, None),
        link(2, COAST),
    ]
    sketches_df = attack_sketches(attacks_df, table("attack_regions", *links))
    assert rows(estimate_distinct_attacks(sketches_df))[0] == (None, None, 2, 1)
    assert rows(estimate_distinct_attacks(sketches_df.limit(0))) == []

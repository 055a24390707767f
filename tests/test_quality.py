"""Tests for data quality validation and constraint checks."""

import pytest
from skyledger.quality.validation import (
    count_constraint_violations,
    find_validation_errors,
)
from tests.helpers import NORTH, attack, day, make_dataframe, noon, rows, write_tables


def test_validation_reports_errors_and_short_circuits_on_missing_columns(table):
    valid_attack = attack(1, noon(1), confidence="reported")
    assert rows(find_validation_errors(table("attacks", valid_attack))) == []

    attacks_df = table(
        "attacks", valid_attack, valid_attack, attack(2, None, confidence="guess")
    )
    assert rows(find_validation_errors(attacks_df)) == [
        ("duplicate_attack_id", "", 1),
        ("invalid_confidence", "guess", 1),
        ("missing_started_at", "", 1),
    ]
    missing_cols_df = attacks_df.drop("oblast", "confidence")
    assert rows(find_validation_errors(missing_cols_df)) == [
        ("missing_columns", "confidence, oblast", None)
    ]


def test_constraint_checks_cover_optional_relational_tables(spark):
    geography_rows = [
        (1, NORTH, None, None),
        (2, NORTH, None, None),
        (2, None, "a", "b"),
    ]
    tables = {
        "geography": make_dataframe(
            spark,
            "geo_id long, oblast string, raion string, settlement string",
            geography_rows,
        ),
        "attack_regions": make_dataframe(
            spark,
            "attack_id long, oblast string, geo_id long",
            [(1, NORTH, 3), (2, NORTH, None)],
        ),
    }
    assert rows(count_constraint_violations(tables).filter("violations > 0")) == [
        ("attack_regions", "unknown_place", 2, 1),
        ("geography", "null_required", 3, 1),
        ("geography", "repeated_key", 3, 1),
        ("geography", "repeated_name", 3, 1),
    ]

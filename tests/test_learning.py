"""Tests for feature engineering and train/holdout splits on small synthetic histories."""

import random
from dataclasses import replace

import pandas as pd
import pytest

from skyledger.errors import InvalidInputError
from skyledger.learning import features
from tests.helpers import NORTH, attack, day, make_dataframe, link, noon, rows, utc

READY_STATUS = {"model_ready_for_serving": True, "model_readiness_reasons": []}


def certificate(oblast, day_num):
    audit_fields = {"observed_complete": True, "source_reference": "audit"}
    return {"oblast": oblast, "day": str(day(day_num)), **audit_fields}


def outcomes_of(table, events, verified_days=()):
    return features.build_daily_outcomes(
        table(
            "attacks",
            *(attack(n, noon(day_num)) for n, (_, day_num) in enumerate(events)),
        ),
        table(
            "attack_regions", *(link(n, oblast) for n, (oblast, _) in enumerate(events))
        ),
        table(
            "observation_days",
            *(certificate(*oblast_day) for oblast_day in verified_days),
        ),
    )


@pytest.fixture(scope="module")
def audited(table):
    """Build outcomes for four oblasts with very different event rates over 240 verified days."""
    rng = random.Random(2)
    rates = {"A": 0.05, "B": 0.2, "C's": 0.5, "D": 0.9}
    oblast_days = [(oblast, day_num) for oblast in rates for day_num in range(1, 241)]
    events = [
        key for key in oblast_days if rng.random() < rates[key[0]] and key > ("A", 60)
    ]
    return outcomes_of(table, events + events[:20], oblast_days).checkpoint()


def test_recent_counts_include_only_prior_events(table):
    times = ["00:00", "02:00", "02:00", "06:00", "10:00"]
    attacks_df = table(
        "attacks",
        *(attack(n, utc(f"2025-01-01 {time}")) for n, time in enumerate(times)),
    )
    counts_df = features.with_recent_counts(
        attacks_df.select("attack_id", "oblast", "started_at")
    )
    assert rows(counts_df, "attack_id", "attacks_last_6h", "attacks_last_24h") == [
        *((0, 0, 0), (1, 1, 1), (2, 1, 1), (3, 3, 3), (4, 1, 4))
    ]


def test_unverified_day_without_events_has_null_target_and_features_are_lagged(table):
    outcomes = outcomes_of(
        table, [(NORTH, 1), (NORTH, 3), (NORTH, 5)], [(NORTH, 2), ("Other", 2)]
    )
    assert rows(
        features.build_feature_table(outcomes, warm_up_days=0).rows.drop("oblast")
    ) == [
        (day(1), 1, 1, 0, 0, 0, 2, 1, None),
        (day(2), 0, 0, 1, 1, 1, 3, 1, 1),
        (day(3), 1, 1, 0, 1, 1, 4, 1, 2),
        (day(4), 0, None, 1, 2, 2, 5, 1, 1),
    ]
    assert rows(features.find_unverified_gaps(outcomes)) == [(NORTH, day(4), day(4), 1)]


def test_train_holdout_split_is_chronological(spark):
    records = [(oblast, day(2 * n), 0) for oblast in "AB" for n in range(1, 21)]
    schema = "oblast string, day date, target_next_24h int"
    day_table = features.DayTable.of(make_dataframe(spark, schema, records))
    training, holdout = day_table.split(0.3)
    assert (training.days[-1], holdout.days[0], holdout.rows.count()) == (
        day(28),
        day(30),
        12,
    )
    assert rows(features.assign_splits(day_table[:9])) == []
    for fraction in (0, 0.5):
        with pytest.raises(InvalidInputError):
            day_table.split(fraction)

"""Tests for the relational model and published count history, using synthetic records."""

import pytest

from skyledger.cli import main
from skyledger.errors import QualityGateError
from skyledger.plans import relational, restatements
from skyledger.sources.inputs import open_tables
from tests import helpers
from tests.helpers import (
    COAST,
    NORTH,
    alert,
    attack,
    day,
    link,
    noon,
    raw_attack,
    rows,
    utc,
)


def run_timestamp(day_num):
    return utc(f"{day(day_num)} 03:00")


def test_late_arriving_records_restate_counts_from_next_run(spark, store, tmp_path):
    created_times = ["2025-01-06 03:00", "2025-01-06 03:00:00.000001", "2025-01-21"]
    attacks = [
        attack(n, noon(5), created_at=utc(ts)) for n, ts in enumerate(created_times)
    ]
    attacks += [attacks[0], attack(7, utc("2025-01-06 01:00"), created_at=noon(7))]
    links = [link(0, NORTH), link(0, NORTH), link(2, NORTH), link(1, None)]
    input_dir = helpers.write_tables(
        tmp_path / "register", attacks=attacks, attack_regions=links
    )
    for _ in range(2):
        assert main(["backfill", "--input", input_dir, "--output", store.location]) == 0

    assert rows(store.table(restatements.COUNT_VERSIONS_TABLE)) == [
        (day(5), None, run_timestamp(6), run_timestamp(13), 1, 1, False),
        (day(5), None, run_timestamp(13), run_timestamp(27), 1, 2, True),
        (day(5), None, run_timestamp(27), None, 1, 3, True),
        (day(5), NORTH, run_timestamp(6), run_timestamp(27), 1, 1, False),
        (day(5), NORTH, run_timestamp(27), None, 1, 2, True),
        (day(6), None, run_timestamp(13), None, 1, 1, False),
    ]
    as_of_counts = rows(restatements.read_counts_as_of(store, run_timestamp(13)))
    assert as_of_counts == [(day(5), None, 2), (day(5), NORTH, 1), (day(6), None, 1)]
    export_command = (
        f"as-of 2025-01-13T02:59 --input {store.location} --output {tmp_path}/then"
    )
    assert main([*export_command.split(), "--format", "json"]) == 0
    assert rows(spark.read.json(f"{tmp_path}/then"), "attack_events") == [(1,), (1,)]


def test_relational_model_deduplicates_dimensions_and_rejects_constraint_violations(
    spark, store, tmp_path, monkeypatch
):
    url = "https://news.example/1"
    input_dir = helpers.write_tables(
        tmp_path / "raw",
        raw_attacks=[
            raw_attack(affected_region="north", fetched_on=day(13)),
            raw_attack(affected_region="north"),
            raw_attack(
                affected_region="north, coast", source=f" {url} ", fetched_on=day(13)
            ),
            raw_attack(time_start="2025-01-03", source=" "),
            raw_attack(time_start="?", source="https://unused.example"),
        ],
        raw_alerts=[
            *[alert("north", "2025-01-02")] * 2,
            alert(" ", "2025-01-03"),
            alert("A", "?"),
        ],
        oblast_aliases=helpers.ALIASES,
    )
    assert main(["load", "--input", input_dir, "--output", store.location]) == 0
    monkeypatch.setattr(relational, "_GEO_ID", "1")
    with pytest.raises(QualityGateError, match="1 repeated_key in geography"):
        relational.load_relational_model(open_tables(spark, input_dir), store, noon(20))

    attack_start = utc("2025-01-01 20:00")
    assert rows(relational.count_rows_by_label(store)) == [
        ("alerts", None, 1, utc("2025-01-03")),
        ("alerts", NORTH, 2, utc("2025-01-02")),
        ("attack_regions", COAST, 1, None),
        ("attack_regions", NORTH, 2, None),
        ("attack_sources", url, 2, utc("2025-01-06")),
        ("attacks", None, 2, attack_start),
        ("attacks", NORTH, 1, attack_start),
        ("geography", COAST, 1, None),
        ("geography", NORTH, 1, None),
        ("sources", url, 1, None),
        ("weapons", None, 1, None),
        ("weapons", url, 2, None),
    ]
    assert rows(store.table("sources"), "source_name", "publication_date") == [
        ("news.example", None)
    ]
    assert rows(store.table("alert_quarantine")) == [("A", "?", None)]
    assert rows(store.table("quarantine"), "time_start") == [("?",)]

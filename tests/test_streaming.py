"""Tests for streaming queries with late-arriving files, restarts and replayed batches."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.context.boundaries import build_outline_index
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.sources.store import Release
from skyledger.streaming import context, register
from tests import helpers
from tests.helpers import COAST, NORTH, alert, attack, day, link, noon, rows


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, landing):
    """Return a function that writes one Parquet file per table to the landing directory."""
    file_counter = count()

    def write_files(mtime=None, **tables):
        for name, table_rows in tables.items():
            path = Path(landing, name, f"{next(file_counter)}.parquet")
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(helpers.make_arrow_table(name, table_rows), path)
            if mtime:
                os.utime(path, (mtime, mtime))

    return write_files


@pytest.fixture(params=[109, 5000])
def any_dictionary(request, table):
    """Return an oblast dictionary small enough to inline or large enough to require a join."""
    town_ids = range(request.param - len(helpers.ALIASES))
    extra_aliases = ({"alias": f"town {n}", "oblast": COAST} for n in town_ids)
    return OblastDictionary(table("oblast_aliases", *helpers.ALIASES, *extra_aliases))


def delete_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash just after publishing a batch."""
    commits_dir = Path(store.location, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_alert_totals_are_idempotent_on_replay_and_include_late_files(
    landing, deliver, store, any_dictionary
):
    dictionary = any_dictionary
    original_conf = store.spark.conf.getAll
    alert_record = alert("north", "2025-01-01 10:00", "2025-01-01 10:30")
    deliver(raw_alerts=[alert_record, alert("north", "2025-12-01")])
    context.count_alerts(landing, store, dictionary).awaitTermination()
    delete_last_commit(store)

    deliver(raw_alerts=[alert_record], mtime=noon(1).timestamp())
    context.count_alerts(landing, store, dictionary).awaitTermination()

    totals = rows(store.table(context.ALERT_DAILY))
    assert totals == [(day(1), NORTH, 2, 60), (day(335), NORTH, 1, 0)]
    assert len(store.releases()) == 2
    assert store.spark.conf.getAll == original_conf


def test_failed_batch_is_retried_without_data_loss_or_duplicates(
    landing, deliver, store, table, monkeypatch
):
    north_feature = helpers.feature(1, NORTH, [helpers.box(0, 0, 4, 4)])
    outline_index = build_outline_index(table("boundaries", north_feature))
    deliver(raw_incidents=[helpers.raw_incident()])
    context.count_incidents(landing, store, outline_index).awaitTermination()

    def raise_connection_error(*_):
        raise ConnectionError

    deliver(
        raw_incidents=[
            helpers.raw_incident(lon="1.0"),
            helpers.raw_incident(headline=""),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "accumulate", raise_connection_error)
        context.count_incidents(landing, store, outline_index).awaitTermination()
    assert rows(store.table(context.INCIDENT_DAILY), "incidents") == [(1,)]

    context.count_incidents(landing, store, outline_index).awaitTermination()
    assert rows(store.table(context.INCIDENT_DAILY)) == [(day(1), NORTH, 2, 2, 0)]


def test_attack_region_links_are_counted_once_regardless_of_arrival_order(
    landing, deliver, store
):
    batches = [
        ([attack(1, noon(1))], [link(2, NORTH), link(9, NORTH)]),
        ([attack(2, noon(1), "missile")], [link(1, NORTH)]),
        ([attack(1, noon(1))], [link(2, NORTH), link(1, COAST)]),
    ]
    for attacks, links in batches:
        deliver(attacks=attacks, attack_regions=links)
        register.count_attacks(landing, store).awaitTermination()

    assert rows(store.table(register.OBLAST_DAILY)) == [
        (day(1), COAST, 1, 1, 0, 0),
        (day(1), NORTH, 2, 1, 1, 0),
    ]


def test_duplicates_are_grouped_across_restarts(
    landing, deliver, store, any_dictionary
):
    groups_per_run = []
    for attack_id, oblast in [(5, "north"), (3, NORTH)]:
        deliver(attacks=[attack(attack_id, noon(1), oblast=oblast), attack(9, noon(1))])
        register.review_duplicates(landing, store, any_dictionary).awaitTermination()
        groups_per_run.append(rows(register.read_duplicates(store)))
    assert groups_per_run == [[], [(noon(1), NORTH, "uav", 2, 3, 5)]]

"""Tests for input readers, the raw archive, published releases and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from skyledger.context.boundaries import summarize_rings
from skyledger.context.incidents import deduplicate_incidents
from skyledger.errors import InvalidInputError, MissingInputError, SkyledgerError
from skyledger.files import FileSystem
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.scratch import (
    discard,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
    temporary_table,
)
from skyledger.sources import store as stores
from skyledger.sources.archive import (
    archive_downloads,
    list_archived_days,
    detect_schema_changes,
    read_archive,
)
from skyledger.sources.csv_files import read_csv_table
from skyledger.sources.geojson import read_feature_collection
from skyledger.sources.inputs import InputFolder, open_tables, read_tables
from tests.helpers import box, day, make_dataframe, raw_attack, rows, utc, write_tables

# Synthetic values that are often altered by a CSV round trip.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a\t",
    'a,"b"',
    '""',
    "\\",
    'x\\"',
    "a\nb",
    "a\r\nb\r",
    "null",
    "Ї😀",
]


def read_files_recursively(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_archive_round_trip_preserves_values(table, store):
    records = [
        raw_attack(fetched_on=day(1 + n % 2), time_start=text, source=text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    raw_df = table("raw_attacks", *records)
    archive_downloads(raw_df, store)
    assert rows(read_archive(store)) == rows(raw_df)
    partition_dirs = {path.parent.name for path in Path(store.location).rglob("*.csv")}
    assert partition_dirs == {"snapshot=2025-01-01", "snapshot=2025-01-02"}


def test_archive_recovers_partial_snapshots_and_preserves_committed_ones(table, store):
    first_record = raw_attack(fetched_on=day(1))
    second_record = raw_attack(fetched_on=day(8))
    archive_downloads(table("raw_attacks", first_record), store)
    committed_files = read_files_recursively(store.location)
    partial_snapshot_dir = Path(
        store.location, "000002-downloads", "snapshots", "snapshot=2025-01-08"
    )
    partial_snapshot_dir.mkdir(parents=True)
    (partial_snapshot_dir / "part-0.csv").write_text("record_no\n2,2025-01")

    for _ in range(2):
        archive_downloads(
            table("raw_attacks", {**first_record, "model": "changed"}, second_record),
            store,
        )

    assert list_archived_days(store) == [day(1), day(8)]
    assert rows(read_archive(store)) == rows(
        table("raw_attacks", first_record, second_record)
    )
    assert committed_files.items() <= read_files_recursively(store.location).items()
    assert len(store.releases()) == 2
    late_records = [json.loads(record) for _, record in rows(store.table("late_rows"))]
    assert [(record["record_no"], record["model"]) for record in late_records] == [
        ("1", "changed")
    ]


def test_late_rows_for_committed_snapshot_are_stored_separately_once(table, store):
    records = [raw_attack(source=text) for text in EDGE_CASE_TEXTS]
    late_counts = [
        archive_downloads(table("raw_attacks", *records[:n]), store)
        for n in (10, 12, 12)
    ]
    assert late_counts == [0, 2, 0]
    assert (read_archive(store).count(), store.table("late_rows").count()) == (10, 2)


def test_archive_preserves_undeclared_columns_and_reports_schema_changes(
    spark, store, tmp_path
):
    folder = tmp_path / "raw_attacks.csv"
    folder.mkdir()
    (folder / "1.csv").write_text(
        'fetched_on,model\n2025-01-01,""\n2025-01-01,\n2025-01-01,ї\n'
    )
    archive_downloads(*InputFolder(spark, tmp_path).extracts("raw_attacks"), store)
    (folder / "2.csv").write_text(
        'fetched_on,"a, `b`.c",snapshot\n2025-01-08,"x\ny",z\n'
    )
    for extract_df in InputFolder(spark, tmp_path).extracts("raw_attacks"):
        assert archive_downloads(extract_df, store) == 0

    assert rows(detect_schema_changes(store)) == [
        (day(1), "model", "added", True, 3, 1, 2, 1),
        (day(8), "a, `b`.c", "added", False, 1, 0, 1, 3),
        (day(8), "model", "dropped", True, 1, None, None, None),
        (day(8), "snapshot", "added", False, 1, 0, 1, 1),
    ]


def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    monkeypatch.delattr(FileSystem, "open_lines")
    header = "datetime,lon,lat,place_name,event_type,headline\n"
    for name, headline in {"plain": "a, b", "broken": "a\nb"}.items():
        lines = "".join(f'2025-01-01,{n},0,x,uav,"{headline}"\n' for n in range(1000))
        (tmp_path / f"{name}.csv").write_text(header + lines)
        loaded_df = read_csv_table(
            session, str(tmp_path / f"{name}.csv"), "raw_incidents"
        )
        actual_rows = rows(
            loaded_df.selectExpr(
                "incident_no", "lon", "headline", "spark_partition_id()"
            )
        )

        assert [row[:3] for row in actual_rows] == [
            (n + 1, str(n), headline) for n in range(1000)
        ]
        assert (len({row[3] for row in actual_rows}) > 1) == (name == "plain")


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [old] 100%.csv").write_bytes(
        b"\xef\xbb\xbf source , affected region ,destroyed,launched,model,time_start,extra\r\n"
        b's1,north,01,2.0," two\nlines ",2025-01-01,x\r\n'
    )
    (tmp_path / "b.csv").write_text(
        "time_start,model,launched,destroyed,source,affected region,affected_region\n"
        '2025-01-02,"",,0,s2,ignored,coast\n'
        "2025-01-03,m\\,1,0,s3,ignored,\n"
    )
    (tmp_path / "c.csv").write_text("")
    (tmp_path / "notes.txt").write_text("not a table")

    loaded_df = read_csv_table(spark, str(tmp_path), "raw_attacks").drop(
        "fetched_on", "time_end"
    )

    assert [row[1:] for row in rows(loaded_df)] == [
        ("2025-01-01", " two\nlines ", "2.0", "01", "north", None, "s1"),
        ("2025-01-02", None, None, "0", "coast", None, "s2"),
        ("2025-01-03", "m\\", "1", "0", None, None, "s3"),
    ]
    assert len({record_no for record_no, *_ in rows(loaded_df)} - {None}) == 3


def test_csv_reader_raises_on_missing_required_columns_or_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text("time_start,model\n2025-01-01,x\n")
    with pytest.raises(
        InvalidInputError, match="a.csv lacks .*: destroyed, launched, source"
    ):
        read_csv_table(spark, str(tmp_path), "raw_attacks")
    with pytest.raises(MissingInputError):
        read_csv_table(spark, str(tmp_path / "absent"), "raw_attacks")


def test_monthly_incident_files_are_deduplicated_in_file_order(spark, tmp_path):
    folder = tmp_path / "raw_incidents.csv"
    folder.mkdir()
    empty_df = deduplicate_incidents(*read_tables(spark, tmp_path, "raw_incidents"))

    header = "datetime,lon,lat,place_name,event_type,headline,extra\n"
    (folder / "2025-02.csv").write_text(
        header + "2025-01-31T10:00Z,1.0,2,later,uav,Fire,x\n"
    )
    (folder / "2025-01.csv").write_text(
        header + "2025-01-31 10:00,1,2,first,uav,Fire,x\n"
    )
    incidents_df = deduplicate_incidents(*read_tables(spark, tmp_path, "raw_incidents"))

    assert rows(incidents_df, "place_name", "file_month") == [("first", "2025-01")]
    assert (rows(empty_df), empty_df.dtypes) == ([], incidents_df.dtypes)


def test_register_tables_can_be_read_from_csv(spark, tmp_path):
    (tmp_path / "attacks.csv").write_text(
        "attack_id,started_at\n7,2025-01-01 20:00+00:00\n8,?\n"
    )
    (attacks_df,) = read_tables(spark, tmp_path, "attacks")
    assert rows(attacks_df, "attack_id", "started_at") == [
        (7, utc("2025-01-01 20:00")),
        (8, None),
    ]


def test_missing_input_error_lists_all_missing_tables(spark, tmp_path):
    tables = open_tables(spark, write_tables(tmp_path, attacks=[]))
    with pytest.raises(MissingInputError, match="attack_regions, weapons"):
        tables.require("attacks", "attack_regions", "weapons")
    assert tables.optional("weapons") is None
    assert rows(tables.table_or_empty("raw_alerts")) == []


def test_parquet_reader_does_not_add_missing_columns(spark, tmp_path):
    make_dataframe(spark, "region string", [("north",)]).write.parquet(
        str(tmp_path / "raw_alerts.parquet")
    )
    assert read_tables(spark, tmp_path, "raw_alerts")[0].columns == ["region"]


def geojson(folder, document):
    path = folder / "boundaries.geojson"
    path.write_text(
        document if isinstance(document, str) else json.dumps(document, indent=1)
    )
    return str(path)


def feature_collection(*feature_properties):
    geometry = {"type": "Polygon", "coordinates": [box(0, 0, 2, 1.5)]}
    features = [
        {"type": "Feature", "properties": props, "geometry": geometry}
        for props in feature_properties
    ]
    return {"type": "FeatureCollection", "features": features}


def test_geojson_is_filtered_by_admin_level_only_when_present(spark, tmp_path):
    collection_with_levels = feature_collection(
        {"name": "A", "admin_level": 4}, {"name": "B", "admin_level": "2"}
    )
    summary_df = summarize_rings(
        read_feature_collection(spark, geojson(tmp_path, collection_with_levels))
    )
    assert rows(summary_df) == [(1, "A", 1, 1, False, 4, 0.0, 0.0, 2.0, 1.5)]

    geojson(tmp_path, feature_collection({"name": "A"}, {"name": "B"}, {}))
    summary_df = summarize_rings(*read_tables(spark, tmp_path, "boundaries"))
    assert rows(summary_df, "oblast") == [("A",), ("B",)]


@pytest.mark.parametrize(
    "document",
    [
        "not json",
        feature_collection(),
        {"type": "Feature"},
        {
            **feature_collection({"name": "A"}),
            "crs": {"properties": {"name": "EPSG:3857"}},
        },
    ],
)
def test_invalid_geojson_is_rejected(spark, tmp_path, document):
    with pytest.raises(InvalidInputError):
        read_feature_collection(spark, geojson(tmp_path, document))


def test_builtin_aliases_are_used_when_alias_table_is_missing(spark, tmp_path):
    expected = {
        "Одеська": "Одеська область",
        "м. Київ": "Київ",
        "Dnipro": "Дніпропетровська область",
        " KREMENCHUK": "Полтавська область",
    }
    dictionary = OblastDictionary.of(open_tables(spark, tmp_path))
    aliases_df = make_dataframe(spark, "name string", zip(expected))
    assert (
        dict(rows(dictionary.with_canonical_name(aliases_df, "name", "oblast")))
        == expected
    )


def test_failed_release_leaves_published_data_unchanged(spark, store):
    with store.publish("first") as release:
        assert release.write("numbers", spark.range(2)) == 2
        release.write_document("note", {"day": day(1)})

    with pytest.raises(ConnectionError), store.publish("second") as release:
        release.write("numbers", spark.range(9))
        raise ConnectionError

    assert rows(store.table("numbers")) == [(0,), (1,)]
    assert store.document("note") == {"day": "2025-01-01"}
    assert (store.has_release("first"), store.has_release("second")) == (True, False)

    with store.publish("second") as release:
        release.append("numbers", spark.range(2, 3))
    assert rows(open_tables(spark, store.location).table("numbers")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert store.document("note") == {}


def test_release_labels_support_special_characters(spark, store):
    with store.publish("week 1/2: [a]*") as release:
        release.write("numbers", spark.range(1))
    assert store.has_release("week 1/2: [a]*") and not store.has_release("week 1/2: a")
    assert rows(store.table("numbers")) == [(0,)]


def test_upserts_merge_by_key_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "PARTS_PER_MERGE", 2)
    for n in range(1, 6):
        updates = [(None, n, n, n), (str(n % 2), 1, n, n)]
        batch_df = make_dataframe(
            spark, "key string, total long, oldest int, newest int", updates
        )
        with store.publish(str(n)) as release:
            release.upsert(
                "totals", batch_df, ["key"], {"total": "sum", "oldest": "first"}
            )
        assert len(store.contents()["totals"].parts[""]) <= 2
    assert rows(store.table("totals")) == [
        (None, 15, 1, 5),
        ("0", 2, 2, 4),
        ("1", 3, 1, 5),
    ]


def test_publish_does_not_scan_all_previous_releases(store, monkeypatch):
    for n in range(100):
        Path(store.location, "_releases").mkdir(parents=True, exist_ok=True)
        Path(store.location, "_releases", f"{n + 1:06d}").write_text(f"{n + 1:06d}-old")
        Path(store.location, f"{n + 1:06d}-old").mkdir()
        Path(store.location, f"{n + 1:06d}-old", "_RELEASE.json").write_text("{}")
    checked_paths = []
    original_exists = store.files.exists
    monkeypatch.setattr(
        store.files,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    monkeypatch.delattr(FileSystem, "glob")
    with store.publish("new"):
        pass
    assert len(checked_paths) < 40 and store.newest() == "000101-new"


def test_label_lookup_does_not_list_store_root(store, monkeypatch):
    for label in ("weekly", "other", "weekly", "other"):
        with store.publish(label):
            pass
    with pytest.raises(InterruptedError), store.publish("weekly"):
        raise InterruptedError
    listed_paths, original_glob = [], store.files.glob
    monkeypatch.setattr(
        store.files,
        "glob",
        lambda path, pattern: listed_paths.append(path) or original_glob(path, pattern),
    )
    assert (store.newest("weekly"), store.newest("never")) == ("000003-weekly", None)
    assert listed_paths and store.location not in listed_paths


def test_opened_tables_are_pinned_to_their_release(spark, store):
    snapshots = []
    for row_count in (1, 2):
        with store.publish("numbers") as release:
            release.write("numbers", spark.range(row_count))
        snapshots.append(open_tables(spark, store.location))
    assert [tables.table("numbers").count() for tables in snapshots] == [1, 2]


def test_scratch_tables_are_deleted_on_discard_or_scope_exit(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with scratch_scope(spark):
        first_df = materialize(spark.range(1))
        second_df = materialize(spark.range(1))
        discard(first_df)
        assert (
            get_table_dir(first_df).exists(),
            get_table_dir(second_df).exists(),
        ) == (False, True)
    assert not get_table_dir(second_df).exists()
    assert get_table_dir(materialize(spark.range(1))).exists()


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    initial_paths = set(checkpoint_dir.iterdir())
    with pytest.raises(ConnectionError), temporary_table(spark.range(2)) as numbers_df:
        assert rows(numbers_df) == [(0,), (1,)]
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        raise ConnectionError
    assert set(checkpoint_dir.iterdir()) == initial_paths


def make_fake_cluster_session(conf):
    """Return a minimal cluster SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///s"})
        )
        == "hdfs:///s"
    )
    with pytest.raises(SkyledgerError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))

"""Versioned storage of job outputs as numbered, immutable releases that are never deleted.

    <location>/000001-<label>/attacks.parquet/part=202501/
                              report.json
                              _RELEASE.json
               _releases/000001
               _labels/release-<label>/000001

A job writes its tables and documents to a new folder, then commits by writing `_RELEASE.json`.
Readers use the latest folder with this commit marker, so a failed job has no visible effect and
a run's outputs appear atomically. `_releases` maps numbers to folders and `_labels` maps labels
to numbers, so lookups never list all releases. Only one job may publish to a location at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from skyledger.errors import MissingInputError
from skyledger.functions.expressions import named_columns
from skyledger.operators.columns import with_columns
from skyledger.scratch import new_scratch_path
from skyledger.session import run_in_parallel
from skyledger.sources.documents import Document, to_utc, to_json
from skyledger.sources.layouts import PartitionLayout
from skyledger.sources.tables import Tables

RowCounts = dict[str, int]

MARKER = "_RELEASE"

# Tiered compaction merges this many parts of a partition into one part of the next tier, so read
# and write amplification grow only logarithmically with the number of batches.
PARTS_PER_MERGE = 8

# Partition name used for unpartitioned tables.
_WHOLE = ""

# Aggregations an upsert can use to merge a key's values across parts.
_COMBINERS = {
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
    "first": "min_by({}, _release)",
    "last": "max_by({}, _release)",
}


@dataclass(frozen=True)
class StoredTable:
    """Table metadata stored in the commit marker.

    For each partition, `parts` lists the releases that hold its rows and `batches` counts its
    writes. Rows sharing a `key` are merged using `combine`; if that is None, only the rows from
    the latest part containing the key are kept.
    """

    schema: dict
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    combine: dict[str, str] | None = None


class Store(Tables):
    """The releases under one location, read as of the latest committed release or a pinned one."""

    def __init__(self, spark: SparkSession, location: str, pinned: str | None = None):
        super().__init__(spark, location)
        self._pinned = pinned

    def pinned(self, label: str | None = None) -> "Store":
        """Return a view pinned to the current release, or to the latest one with `label`."""
        release = self.newest(label)
        if release is None:
            raise MissingInputError(
                f"Nothing is published at {self.location} {label or ''}".strip()
            )
        return Store(self.spark, self.location, release)

    def releases(self) -> list[str]:
        """List the folder names of all committed releases, oldest first."""
        return list(self._finished_backwards())[::-1]

    def newest(self, label: str | None = None) -> str | None:
        """Return the folder of the current release, or of the latest committed one with `label`."""
        if label is None:
            return self._pinned or next(self._finished_backwards(), None)
        numbers = sorted(map(int, self.files.glob(self._label_index(label), "[0-9]*")))
        names = (_format_release_name(number, label) for number in reversed(numbers))
        return next(filter(self._is_finished, names), None)

    def has_release(self, label: str | None = None) -> bool:
        """Return whether a committed release exists, optionally filtered by label."""
        return self.newest(label) is not None

    def ends_with(self, label: str) -> bool:
        """Return whether the current release has this label."""
        return (self.newest() or "").partition("-")[2] == _escape_label(label)

    def optional(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Read a table, optionally pruned to `partitions`. Return None if it does not exist."""
        metadata = self.contents().get(name)
        if metadata is not None and partitions is not None:
            selected_partitions = {_WHOLE, *partitions}
            metadata = replace(
                metadata,
                parts={
                    p: releases
                    for p, releases in metadata.parts.items()
                    if p in selected_partitions
                },
            )
        return None if metadata is None else self.read(name, metadata)

    def document(self, name: str, label: str | None = None) -> Document:
        """Read a JSON document from the current release, or from the latest one with `label`.

        Return an empty dict if the document does not exist.
        """
        release = self.newest(label)
        path = f"{self.location}/{release}/{name}.json"
        return (
            json.loads(self.files.read_text(path))
            if release and self.files.exists(path)
            else {}
        )

    def document_names(self) -> list[str]:
        """List the JSON documents in the current release."""
        file_names = self.files.glob(f"{self.location}/{self.newest()}", "*.json")
        return [
            name.removesuffix(".json")
            for name in file_names
            if not name.startswith(("_", "."))
        ]

    def contents(self) -> dict[str, StoredTable]:
        """Return the metadata of each table in the current release."""
        return {
            name: StoredTable(**metadata)
            for name, metadata in self.document(MARKER).items()
        }

    def read(self, name: str, metadata: StoredTable) -> DataFrame:
        """Read the table described by `metadata`, merging parts by key where needed."""
        df = self.read_parts(name, metadata)
        needs_merge = metadata.key and any(
            len(releases) > 1 for releases in metadata.parts.values()
        )
        return _merge_parts(df, metadata) if needs_merge else df.drop("_release")

    def read_parts(self, name: str, metadata: StoredTable) -> DataFrame:
        """Read a table's parts in one scan. Keyed tables include a `_release` column."""
        schema = StructType.fromJson(metadata.schema)
        schema = schema.add("_release", "integer") if metadata.key else schema
        folders = [
            f"{self.location}/{release}/{name}.parquet"
            + (partition and f"/part={partition}")
            for partition, releases in metadata.parts.items()
            for release in releases
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    @contextmanager
    def publish(self, label: str) -> Iterator["Release"]:
        """Open a new release and commit it only if the block exits without an exception."""
        for number in count(self._last_number() + 1):
            name = _format_release_name(number, label)
            self.files.write_text(self._claim(number), name)
            if not self.files.exists(f"{self.location}/{name}"):
                break
        self.files.make_folder(f"{self._label_index(label)}/{number:06d}")
        release = Release(self, name)
        yield release
        marker = {name: asdict(metadata) for name, metadata in release.contents.items()}
        release.write_document(MARKER, marker)

    def _claim(self, number: int) -> str:
        return f"{self.location}/_releases/{number:06d}"

    def _label_index(self, label: str) -> str:
        return f"{self.location}/_labels/release-{_escape_label(label)}"

    def _last_number(self) -> int:
        """Find the last release number by exponential search, since numbers have no gaps."""

        def is_unclaimed(number: int) -> bool:
            return not self.files.exists(self._claim(number))

        upper_bound = next(2**power for power in count() if is_unclaimed(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def _finished_backwards(self) -> Iterator[str]:
        claim_paths = map(self._claim, range(self._last_number(), 0, -1))
        return filter(self._is_finished, map(self.files.read_text, claim_paths))

    def _is_finished(self, release: str) -> bool:
        return self.files.exists(f"{self.location}/{release}/{MARKER}.json")


class Release(Tables):
    """An uncommitted release. Tables already written to it can be read back.

    Each method that writes a table returns its input row count. A table's partition layout must
    not change between batches.
    """

    def __init__(self, store: Store, name: str):
        super().__init__(store.spark, f"{store.location}/{name}")
        self.name, self.number = name, _number(name)
        self.contents: dict[str, StoredTable] = {}
        self._store = store
        self._previous = store.contents()

    def optional(self, name: str) -> DataFrame | None:
        return (
            self._store.read(name, self.contents[name])
            if name in self.contents
            else None
        )

    def write(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> int:
        """Overwrite a table."""
        return self._save(name, rows, StoredTable(rows.schema.jsonValue()), layout)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, PartitionLayout] | None = None,
    ) -> RowCounts:
        """Overwrite several tables in parallel."""
        layouts = layouts or {}
        writes = [
            partial(self.write, name, tables[name], layouts.get(name))
            for name in tables
        ]
        return dict(zip(tables, run_in_parallel(self.spark, writes)))

    def append(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> int:
        """Append rows to a table without modifying its existing files."""
        return self._save(name, rows, self._continued(name, rows), layout)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        combine: Mapping[str, str] | None = None,
        layout: PartitionLayout | None = None,
    ) -> int:
        """Upsert rows, which must be unique by key. The key must determine the partition.

        `combine` sets how a column's existing and new values merge: `sum`, `min`, `max` or `first`.
        Other columns take the new value. Only the input rows are written and parts are merged on
        read, so the cost of an upsert scales with the batch size rather than the table size.
        """
        metadata = replace(
            self._continued(name, rows), key=list(key), combine=dict(combine or {})
        )
        return self._save(name, rows, metadata, layout)

    def accumulate(self, name: str, counts_df: DataFrame, key: Sequence[str]) -> int:
        """Add counts to the stored totals for each key."""
        return self.upsert(
            name, counts_df, key, {c: "sum" for c in counts_df.columns if c not in key}
        )

    def replace_groups(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        layout: PartitionLayout | None = None,
    ) -> int:
        """Replace all stored rows for each key in `rows`. Each key's group must be small."""
        return self._save(
            name, rows, replace(self._continued(name, rows), key=list(key)), layout
        )

    def write_document(self, name: str, document: Document) -> None:
        """Write a report or other small record as `<name>.json`."""
        self.files.write_text(f"{self.location}/{name}.json", to_json(document))

    def _continued(self, name: str, rows: DataFrame) -> StoredTable:
        return replace(
            self._previous.get(name, StoredTable({})), schema=rows.schema.jsonValue()
        )

    def _save(
        self,
        name: str,
        rows: DataFrame,
        metadata: StoredTable,
        layout: PartitionLayout | None,
    ) -> int:
        row_count, written_partitions = self._write_part(
            name, rows, metadata, layout, self.name
        )
        parts = metadata.parts | {
            p: [*metadata.parts.get(p, []), self.name] for p in written_partitions
        }
        batches = metadata.batches | {
            p: metadata.batches.get(p, 0) + 1 for p in written_partitions
        }

        parts_to_compact = {
            p: parts[p][-n:]
            for p in written_partitions
            if (n := _count_parts_to_compact(batches[p])) > 1
        }
        if parts_to_compact:
            compacted_folder = f"{self.name}/merged"
            rows = self._store.read(name, replace(metadata, parts=parts_to_compact))
            self._write_part(
                name,
                rows if layout else rows.hint("rebalance"),
                metadata,
                layout,
                compacted_folder,
            )
            parts |= {
                p: [*parts[p][: -len(releases)], compacted_folder]
                for p, releases in parts_to_compact.items()
            }
        self.contents[name] = replace(metadata, parts=parts, batches=batches)
        return row_count

    def _write_part(
        self,
        name: str,
        rows: DataFrame,
        metadata: StoredTable,
        layout: PartitionLayout | None,
        folder: str,
    ) -> tuple[int, list[str]]:
        """Write one part and return its row count and the partitions written."""
        rows = with_columns(rows, _release=str(self.number)) if metadata.key else rows
        metrics = {"rows": "count(*)"}
        if layout:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = with_columns(rows, part=layout.partition).hint("rebalance", "part")
            rows = rows.sortWithinPartitions("part", layout.order)
            metrics["partitions"] = "collect_set(part)"
        observation = Observation()
        writer = rows.observe(observation, *named_columns(**metrics)).write
        writer = writer.partitionBy("part") if layout else writer
        writer.parquet(f"{self._store.location}/{folder}/{name}.parquet")
        stats = observation.get
        return stats["rows"], (
            sorted(stats.get("partitions", [_WHOLE])) if stats["rows"] else []
        )


def format_run_label(run_at: datetime) -> str:
    """Format a run's timestamp as the label for all releases it publishes."""
    return to_utc(run_at).strftime("%Y%m%dT%H%M%S.%fZ").replace(".000000", "")


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store for temporary outputs in the session's shared scratch folder."""
    return Store(spark, new_scratch_path(spark, purpose))


def _count_parts_to_compact(batches: int) -> int:
    """Return how many of the latest parts to compact after `batches` writes.

    Compaction cascades whenever merging one tier fills the next.
    """
    num_parts = 1
    while batches % PARTS_PER_MERGE == 0:
        num_parts = num_parts + PARTS_PER_MERGE - 1
        batches = batches // PARTS_PER_MERGE
    return num_parts


def _merge_parts(parts: DataFrame, metadata: StoredTable) -> DataFrame:
    columns = parts.columns[:-1]
    if metadata.combine is None:
        latest_release = f"max(_release) OVER (PARTITION BY {', '.join(metadata.key)})"
        return (
            with_columns(parts, _newest=latest_release)
            .filter("_release = _newest")
            .select(*columns)
        )
    agg_exprs = {
        name: _COMBINERS[metadata.combine.get(name, "last")].format(name)
        for name in columns
        if name not in metadata.key
    }
    return (
        parts.groupBy(*metadata.key).agg(*named_columns(**agg_exprs)).select(*columns)
    )


def _format_release_name(number: int, label: str) -> str:
    return f"{number:06d}-{_escape_label(label)}"


def _number(release: str) -> int:
    return int(release.partition("-")[0])


def _escape_label(label: str) -> str:
    """Escape a label for use in a folder name. Distinct labels never collide."""
    return quote(label, safe="").replace("%", "+")

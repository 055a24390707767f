"""Immutable raw archive of the attack source, with one CSV snapshot per download.

A snapshot has exactly the columns of its extract, declared or not. Its header is the only record
of that schema.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.errors import InvalidInputError
from skyledger.functions.expressions import literal, named_columns, is_in, quoted
from skyledger.operators.columns import union_all
from skyledger.operators.skew import repartition_for_write
from skyledger.sources.csv_files import (
    csv_writer,
    preserve_empty_string_options,
    profile_files,
    read_fields,
)
from skyledger.sources.documents import empty_table
from skyledger.sources.schemas import SOURCE_COLUMNS, TABLES, require_columns
from skyledger.sources.store import Store

logger = logging.getLogger(__name__)

# Downloads of up to this many records are written as one file; larger ones are split across tasks.
ROWS_PER_TASK = 100_000

# Name of the document that maps each download day to the release folder holding its snapshot.
CATALOG = "snapshots"

# Table of rows that arrived after their day's snapshot was committed, stored as JSON objects.
LATE_ROWS = "late_rows"
_LATE_COLUMNS = {"fetched_on": "date", "record": "string"}

_METADATA_COLUMNS = {"record_no": "bigint", "fetched_on": "date"}
_CELL_COLUMNS = {"fetched_on": "date", "column_name": "string", "value": "string"}


def list_archived_days(archive: Store) -> list[date]:
    """Return the download days that have a committed snapshot."""
    return sorted(map(date.fromisoformat, archive.document(CATALOG)))


def archive_downloads(extracts_df: DataFrame, archive: Store) -> int:
    """Write a snapshot for each new `fetched_on` date and return the number of late rows.

    Committed snapshots are immutable, so the job is idempotent and safe to restart. New or
    changed rows that are missing from a committed snapshot are appended to `late_rows`.
    """
    require_columns(extracts_df.columns, _METADATA_COLUMNS, "The extract")
    days, undated_count = extracts_df.selectExpr(
        "sort_array(collect_set(fetched_on))", "count_if(fetched_on IS NULL)"
    ).first()
    if undated_count:
        raise InvalidInputError(
            f"{undated_count} records to archive have no fetched_on"
        )
    catalog = archive.document(CATALOG)
    new_days = [day for day in days if day.isoformat() not in catalog]
    late_df = _find_late_rows(extracts_df, archive, set(days) - set(new_days))
    if archive.has_release() and not new_days and late_df.isEmpty():
        return 0

    with archive.publish("downloads") as release:
        snapshot_df = repartition_for_write(
            extracts_df.filter(is_in("fetched_on", new_days)),
            "fetched_on",
            ROWS_PER_TASK,
        )
        partition_column = _make_unique_name("snapshot", snapshot_df.columns)
        writer = csv_writer(
            snapshot_df.withColumn(partition_column, F.col("fetched_on"))
        ).partitionBy(partition_column)
        writer.save(f"{release.location}/snapshots")
        catalog |= {
            day.isoformat(): f"{release.name}/snapshots/{partition_column}={day}"
            for day in new_days
        }
        release.write_document(CATALOG, catalog)
        late_count = release.append(LATE_ROWS, late_df)
    if late_count:
        logger.warning(
            "%d rows came after their snapshot and are in %s", late_count, LATE_ROWS
        )
    return late_count


def read_extracts(
    archive: Store, days: Collection[date] | None = None
) -> list[DataFrame]:
    """Read all snapshots, or only those for `days`, into one DataFrame per distinct header.

    Source columns are read as strings.
    """
    folders = [
        f"{archive.location}/{folder}"
        for day, folder in archive.document(CATALOG).items()
        if days is None or date.fromisoformat(day) in days
    ]
    lossless_options = {"lineSep": "\n", **preserve_empty_string_options()}
    return [
        read_fields(archive.spark, file_group, **lossless_options).selectExpr(
            *(
                f"CAST(field_{position} AS {_METADATA_COLUMNS.get(name, 'string')}) AS {quoted(name)}"
                for position, name in enumerate(file_group.header)
            )
        )
        for file_group in profile_files(archive.spark, folders)
    ]


def read_archive(archive: Store) -> DataFrame:
    """Read all archived records exactly as delivered, with the declared columns first."""
    return union_all(
        [empty_table(archive.spark, TABLES["raw_attacks"]), *read_extracts(archive)]
    )


def detect_schema_changes(archive: Store) -> DataFrame:
    """Report the source columns each extract `added`, `dropped` or `kept`, with column stats."""
    cells_df = union_all(
        [
            empty_table(archive.spark, _CELL_COLUMNS),
            *map(_cells, read_extracts(archive)),
        ]
    )
    metrics = {
        "null_values": "sum(if(value IS NULL, count, 0))",
        "distinct_values": "count(value)",
        "code_points": "coalesce(sum(length(value) * count), 0)",
    }
    # Aggregation leaves one row per download, so the unpartitioned window stays small.
    extract_stats_df = (
        cells_df.groupBy(*_CELL_COLUMNS)
        .count()
        .groupBy("fetched_on", "column_name")
        .agg(*named_columns(records="sum(count)", **metrics))
        .groupBy("fetched_on", "records")
        .agg(
            *named_columns(
                held=f"map_from_entries(collect_list((column_name, ({', '.join(metrics)}))))"
            )
        )
        .selectExpr(
            "*", "lag(map_keys(held), 1, array()) OVER (ORDER BY fetched_on) AS earlier"
        )
    )
    exploded_df = extract_stats_df.selectExpr(
        "*", "explode(array_union(map_keys(held), earlier)) AS column_name"
    )
    return exploded_df.selectExpr(
        "fetched_on",
        "column_name",
        """CASE WHEN NOT map_contains_key(held, column_name) THEN 'dropped'
                WHEN array_contains(earlier, column_name) THEN 'kept' ELSE 'added' END AS change""",
        f"{is_in('column_name', SOURCE_COLUMNS)} AS declared",
        "records",
        *(f"held[column_name].{name} AS {name}" for name in metrics),
    )


def _cells(extract: DataFrame) -> DataFrame:
    map_expr = _as_map(
        [name for name in extract.columns if name not in _METADATA_COLUMNS]
    )
    return extract.selectExpr(
        "fetched_on", f"explode({map_expr}) AS (column_name, value)"
    )


def _find_late_rows(
    extracts_df: DataFrame, archive: Store, archived_days: Collection[date]
) -> DataFrame:
    """Return rows for archived days that are in neither their snapshots nor `late_rows`."""
    if not archived_days:
        return empty_table(archive.spark, _LATE_COLUMNS)

    def to_json_records(df: DataFrame) -> DataFrame:
        return df.selectExpr("fetched_on", f"to_json({_as_map(df.columns)}) AS record")

    existing_df = union_all(
        [
            *map(to_json_records, read_extracts(archive, archived_days)),
            archive.table(LATE_ROWS),
        ]
    )
    return to_json_records(
        extracts_df.filter(is_in("fetched_on", archived_days))
    ).exceptAll(existing_df)


def _as_map(columns: Collection[str]) -> str:
    entries = ", ".join(
        f"{literal(name)}, string({quoted(name)})" for name in sorted(columns)
    )
    return f"CAST(map({entries}) AS map<string, string>)"


def _make_unique_name(name: str, existing_names: Collection[str]) -> str:
    return (
        _make_unique_name(f"{name}_", existing_names)
        if name in map(str.lower, existing_names)
        else name
    )

"""Helpers to build small tables and compare results. All test places and records are synthetic."""

import json
import math
from datetime import date, datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.schemas import ORDER_COLUMNS, TABLES, to_ddl

ALIASES = [
    {"alias": "north", "oblast": "Північна область"},
    {"alias": "північна", "oblast": "Північна область"},
    {"alias": "coast", "oblast": "Морська область"},
    {"alias": "port o'vel", "oblast": "Морська область"},
]
NORTH = "Північна область"
COAST = "Морська область"


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(day_of_year):
    """Return the date for a 1-based day of the year 2025."""
    return date(2025, 1, 1) + timedelta(day_of_year - 1)


def noon(day_of_year):
    return utc(f"{day(day_of_year)} 12:00")


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(feature_id, name, *polygons, admin_level="4"):
    geometry = json.dumps({"type": "MultiPolygon", "coordinates": polygons})
    return dict(
        feature_id=feature_id, name=name, admin_level=admin_level, geometry=geometry
    )


def raw_attack(**values):
    defaults = {"time_start": "2025-01-01 20:00", "model": "Drone-1", "launched": "10"}
    return {
        "fetched_on": day(6),
        "source": "https://news.example/1",
        **defaults,
        **values,
    }


def raw_incident(**values):
    defaults = {
        "datetime": "2025-01-01 10:00",
        "lon": "1",
        "lat": "1",
        "event_type": "uav",
    }
    return {"file_month": "2025-01", **defaults, **values}


def alert(region, started_at, finished_at=None):
    return {"region": region, "started_at": started_at, "finished_at": finished_at}


def attack(attack_id, started_at, attack_type="uav", **values):
    return {
        "attack_id": attack_id,
        "started_at": started_at,
        "attack_type": attack_type,
        **values,
    }


def link(attack_id, oblast):
    return {"attack_id": attack_id, "oblast": oblast}


def weapon(attack_id, quantity, intercepted, category=None):
    counts = {"quantity": quantity, "intercepted_quantity": intercepted}
    return {"attack_id": attack_id, "category": category, **counts}


def make_arrow_table(name, rows):
    """Build an Arrow table with its declared schema; the order column defaults to 1, 2, ..."""
    numbered_rows = [
        {ORDER_COLUMNS.get(name): row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )


def make_table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def write_tables(folder, **tables):
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps normalized to UTC."""
    return [
        {k: _normalize_value(v) for k, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def run_sql(statement, folder):
    """Run a DuckDB statement against the Parquet tables in `folder` and return rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, map(_normalize_value, row)))
            for row in result.fetchall()
        ]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(records, key=lambda row: _sort_key(row.values()))
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert list(actual_row) == list(expected_row)
        assert all(map(_is_close, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def _sort_key(values):
    def to_sortable(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else round(value, 6)
        return value

    return [(value is not None, to_sortable(value)) for value in values]


def _is_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs

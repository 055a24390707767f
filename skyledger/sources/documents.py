"""Convert individual report records between DataFrames and JSON documents."""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import literal
from skyledger.sources.schemas import Columns, to_ddl

Document = dict[str, Any]

_JSON_OPTIONS = """map(
    'ignoreNullFields', 'false',
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSXXX'
)"""


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def to_json(value: Any) -> str:
    """Serialize a value as indented JSON, with dates and timestamps in ISO 8601."""
    return json.dumps(value, ensure_ascii=False, indent=2, default=_to_iso_string)


def first_row_as_document(report_df: DataFrame) -> Document:
    """Return a report's first row as a JSON document, or an empty dict if it has no rows."""
    row = report_df.selectExpr(f"to_json(struct(*), {_JSON_OPTIONS})").first()
    return json.loads(row[0]) if row else {}


def from_documents(
    spark: SparkSession, documents: Sequence[Mapping[str, Any]], columns: Columns
) -> DataFrame:
    """Create one typed row per document. Missing keys become null; undeclared keys are ignored."""
    schema = literal(f"array<struct<{to_ddl(columns)}>>")
    return spark.sql(
        f"SELECT inline(from_json({literal(to_json(documents))}, {schema}))"
    )


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return from_documents(spark, [], columns).limit(0)


def _to_iso_string(value: Any) -> str:
    if isinstance(value, datetime):
        return to_utc(value).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    raise TypeError(f"Cannot write a {type(value).__name__} as JSON")

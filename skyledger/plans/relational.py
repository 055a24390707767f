"""Load raw records and alerts into the seven tables of the relational model.

Locations and sources use surrogate keys hashed from their names, so foreign keys need no lookup
join and are stable across loads. The key uniqueness checks would catch a hash collision.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.errors import QualityGateError
from skyledger.functions.expressions import Sql, literal, named_columns
from skyledger.functions.text import trim_column
from skyledger.functions.times import parse_time, utc_day, utc_midnight
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.columns import union_all, with_columns, with_cached_expressions
from skyledger.plans.processed import ROW_COUNTS
from skyledger.quality.validation import count_constraint_violations
from skyledger.records import normalize
from skyledger.records.identity import distinct_records, id_from_hash
from skyledger.scratch import temporary_table
from skyledger.sources.documents import to_utc
from skyledger.sources.layouts import partition_by_month
from skyledger.sources.store import RowCounts, Store, format_run_label
from skyledger.sources.tables import Tables

_AREA = "oblast string, raion string, settlement string"
_PLACE = f"{_AREA}, latitude double, longitude double"

# Table schemas. Columns that the inputs do not provide are left null.
MODEL = {
    "sources": (
        "source_id bigint, source_name string, source_url string, source_type string, "
        "publication_date date, reliability_level string, created_at timestamp"
    ),
    "geography": f"geo_id bigint, {_PLACE}",
    "attacks": (
        f"attack_id bigint, started_at timestamp, ended_at timestamp, geo_id bigint, {_PLACE}, "
        "attack_type string, confidence string, description string, created_at timestamp"
    ),
    "attack_regions": "attack_id bigint, geo_id bigint, oblast string",
    "attack_sources": (
        "attack_id bigint, source_id bigint, source_event_id string, source_url string, "
        "source_text_hash string, first_seen_at timestamp"
    ),
    "weapons": (
        "weapon_id bigint, attack_id bigint, category string, type string, quantity bigint, "
        "intercepted_quantity bigint, source_id bigint"
    ),
    "alerts": (
        f"alert_id bigint, started_at timestamp, ended_at timestamp, {_AREA}, "
        "threat_type string, source_id bigint"
    ),
}

SOURCE_TYPE = "public_report"

_LAYOUTS = dict.fromkeys(
    ("attacks", "alerts"), partition_by_month(utc_day("started_at"), "started_at")
)

_GEO_ID = id_from_hash("sha2(oblast, 256)")
_SOURCE_ID = id_from_hash("sha2(source_url, 256)")


def load_relational_model(inputs: Tables, output: Store, run_at: datetime) -> RowCounts:
    """Overwrite the seven model tables and both quarantine tables, and return their row counts.

    Primary key, not-null and foreign key constraints are validated on the written files. A
    violation raises `QualityGateError` and nothing is published. A missing alerts table is treated
    as empty.
    """
    dictionary = OblastDictionary.of(inputs)
    resolved_df = normalize.with_regions(
        distinct_records(inputs.table("raw_attacks")), dictionary
    )
    with_url_df = with_columns(
        resolved_df, source_url=f"nullif({trim_column('source')}, '')"
    )
    alerts_df = with_cached_expressions(
        inputs.table_or_empty("raw_alerts"), start=parse_time("started_at")
    )
    with (
        temporary_table(with_columns(with_url_df, source_id=_SOURCE_ID)) as records,
        output.publish(format_run_label(run_at)) as release,
    ):
        staged_tables = _build_record_tables(records) | {
            "geography": with_columns(
                dictionary.aliases.select("oblast").distinct(), geo_id=_GEO_ID
            ),
            "alerts": _build_alerts_table(
                alerts_df.filter("start IS NOT NULL"), dictionary
            ),
        }
        tables = {
            name: _conform_to_schema(staged_tables[name], name, run_at)
            for name in MODEL
        }
        tables["quarantine"] = normalize.quarantine(records)
        tables["alert_quarantine"] = alerts_df.filter("start IS NULL").drop("start")
        row_counts = release.write_all(tables, _LAYOUTS)
        _raise_on_violations(release)
        release.write_document(ROW_COUNTS, row_counts)
    return row_counts


def count_rows_by_label(model: Tables) -> DataFrame:
    """Return each table's row count and earliest timestamp per oblast or source, resolving IDs."""
    geography_df = model.table("geography").selectExpr("geo_id", "oblast AS label")
    sources_df = model.table("sources").selectExpr("source_id", "source_url AS label")

    def summarize_table(
        name: str,
        group_col: str,
        labels_df: DataFrame | None = None,
        time_expr: Sql = "NULL",
    ) -> DataFrame:
        agg_exprs = named_columns(
            row_count="count(*)", first_at=f"min(timestamp({time_expr}))"
        )
        summary_df = model.table(name).groupBy(group_col).agg(*agg_exprs)
        if labels_df is None:
            summary_df = summary_df.withColumnRenamed(group_col, "label")
        else:
            summary_df = summary_df.join(labels_df.hint("merge"), group_col, "left")
        return summary_df.selectExpr(
            f"{literal(name)} AS table_name", "label", "row_count", "first_at"
        )

    return union_all(
        [
            summarize_table("sources", "source_url"),
            summarize_table("geography", "oblast"),
            summarize_table("attacks", "geo_id", geography_df, "started_at"),
            summarize_table("attack_regions", "geo_id", geography_df),
            summarize_table("attack_sources", "source_id", sources_df, "first_seen_at"),
            summarize_table("weapons", "source_id", sources_df),
            summarize_table("alerts", "oblast", time_expr="started_at"),
        ]
    )


def _build_record_tables(records: DataFrame) -> dict[str, DataFrame]:
    with_source_df = normalize.accepted(records).filter("source_id IS NOT NULL")
    sources_df = with_source_df.select("source_id", "source_url").distinct()
    return {
        "sources": with_columns(
            sources_df,
            source_name="coalesce(try_parse_url(source_url, 'HOST'), source_url)",
            source_type=literal(SOURCE_TYPE),
        ),
        "attacks": with_columns(normalize.attacks(records), geo_id=_GEO_ID),
        "attack_regions": with_columns(
            normalize.attack_regions(records), geo_id=_GEO_ID
        ),
        "attack_sources": with_columns(
            with_source_df,
            source_event_id="attack_id",
            source_text_hash="source_record_hash",
            first_seen_at=utc_midnight("first_seen_on"),
        ),
        "weapons": with_columns(
            normalize.weapons(records, "source_id"), weapon_id="attack_id"
        ),
    }


def _build_alerts_table(
    alerts_df: DataFrame, dictionary: OblastDictionary
) -> DataFrame:
    return dictionary.with_canonical_name(
        alerts_df, "region", "canonical_region"
    ).selectExpr(
        "monotonically_increasing_id() + 1 AS alert_id",
        "start AS started_at",
        f"{parse_time('finished_at')} AS ended_at",
        "nullif(canonical_region, '') AS oblast",
    )


def _conform_to_schema(rows: DataFrame, table: str, run_at: datetime) -> DataFrame:
    exprs = {"created_at": literal(to_utc(run_at).isoformat())} | {
        c: c for c in rows.columns
    }
    fields = (column.split() for column in MODEL[table].split(","))
    return rows.selectExpr(
        *(
            f"CAST({exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in fields
        )
    )


def _raise_on_violations(written_tables: Tables) -> None:
    checks_df = count_constraint_violations(
        dict(zip(MODEL, written_tables.require(*MODEL)))
    )
    if failed_checks := sorted(checks_df.filter("violations > 0").collect()):
        details = ", ".join(
            f"{row.violations} {row.rule} in {row.table_name}" for row in failed_checks
        )
        raise QualityGateError(f"The relational model is violated: {details}")

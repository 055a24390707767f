"""Query wrappers that run a batch job on a directory of tables and return its published output.

Outputs are written to new directories under the session's checkpoint directory. To keep them, call
the jobs directly or use the CLI.
"""

from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.dashboard.periods import Period
from skyledger.dashboard.serving import unpivot_views, serve_views
from skyledger.errors import QualityGateError
from skyledger.learning.features import (
    TARGET,
    DayTable,
    build_feature_table,
    load_daily_outcomes,
)
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.plans import (
    health,
    relational,
    restatements,
)
from skyledger.scratch import new_scratch_path
from skyledger.session import run_in_parallel
from skyledger.sources.documents import Document, empty_table, from_documents
from skyledger.sources.inputs import open_tables, read_tables
from skyledger.sources.store import create_scratch_store
from skyledger.sources.tables import Tables

# Default run timestamp: the first Monday refresh after the end of 2025.
RUN_AT = datetime(2026, 1, 5, 3, tzinfo=timezone.utc)

# Default period for the dashboard views.
SERVED_PERIOD = Period("custom", date(2025, 8, 14), date(2025, 11, 26))

REPORT_BATCHES = 3

# Fraction of the most recent days held out from the incumbent model in `champion_challenger_cycle`.
INCUMBENT_HOLDOUT_FRACTION = 0.4

_CYCLE_COLUMNS = {
    "status": "string",
    "data_start": "date",
    "data_end": "date",
    "verified_rows": "bigint",
    "unknown_rows": "bigint",
    "candidate_brier": "double",
    "beats_baseline": "boolean",
    "model_ready": "boolean",
    "promoted": "boolean",
    "reason": "string",
}

_SNAPSHOT_COLUMNS = {
    "generated_at": "timestamp",
    "latest_source_event_at": "timestamp",
    "attack_rows": "bigint",
    "region_links": "bigint",
    "weapon_rows": "bigint",
    "national_daily_rows": "bigint",
    "oblast_daily_rows": "bigint",
    "interception_daily_rows": "bigint",
    "technical_readiness_score": "int",
    "priorities": "array<int>",
}

_HOLDOUT_COLUMNS = {
    "oblast": "string",
    "day": "date",
    TARGET: "int",
    "probability": "double",
}

_SCORE_COLUMNS = {
    "oblast": "string",
    "day": "date",
    "attacks_prev_1d": "bigint",
    "attacks_prev_7d": "bigint",
    "attacks_prev_30d": "bigint",
    "days_since_last_attack": "int",
    "probability": "double",
    "data_ready": "boolean",
}


def relational_model_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load and validate the seven relational model tables, and return row counts by label."""
    output = create_scratch_store(spark, "relational")
    relational.load_relational_model(open_tables(spark, data_dir), output, run_at)
    return relational.count_rows_by_label(output.pinned())


def snapshot_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily attack counts as of each past weekly run."""
    output = create_scratch_store(spark, "history")
    restatements.backfill_count_history(open_tables(spark, data_dir), output)
    return output.table(restatements.COUNT_VERSIONS_TABLE)


def champion_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run reports in batches and return each deployment's candidate and champion."""
    output = create_scratch_store(spark, "champions")
    for batch_label, batch_df in _read_report_batches(spark, data_dir).items():
        health.merge_champions(batch_df, output, batch_label)
    return health.read_champions(output)


def _read_report_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return health.split_batches_by_run_id(
        *read_tables(spark, data_dir, "run_reports"), REPORT_BATCHES
    )

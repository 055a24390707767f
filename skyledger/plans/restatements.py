"""Store the version history of the published daily counts and run point-in-time queries on it."""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.register.restatements import get_counts_as_of, build_versioned_counts
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables

COUNT_VERSIONS_TABLE = "daily_count_versions"


def backfill_count_history(
    inputs: Tables, output: Store, label: str = "backfill"
) -> int:
    """Overwrite the versioned daily counts and return the number of rows written."""
    versions_df = build_versioned_counts(*inputs.require("attacks", "attack_regions"))
    with output.publish(label) as release:
        return release.write(COUNT_VERSIONS_TABLE, versions_df)


def read_counts_as_of(history: Tables, as_of: datetime) -> DataFrame:
    """Return the daily counts published by the latest weekly run at or before `as_of`."""
    return get_counts_as_of(history.table(COUNT_VERSIONS_TABLE), as_of)

"""Merge batches of run reports from multiple deployments into stored tables."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.health.ledgers import CHAMPION_RULES, champion_updates, merged_history
from skyledger.health.runs import decided_runs, read_runs
from skyledger.operators.history import with_keys_of
from skyledger.plans.snapshot import HISTORY
from skyledger.session import run_in_parallel
from skyledger.sources.layouts import partition_by_bucket
from skyledger.sources.store import Store

CHAMPION_REGISTRY_TABLE = "champion_registry"
APPLIED_RUNS_TABLE = "applied_runs"


def merge_health_history(
    reports_df: DataFrame, output: Store, batch_label: str
) -> None:
    """Merge a batch into the health history, creating the table if it does not exist.

    Only the deployments in the batch are read and written. The merge is idempotent, and
    `batch_label` is only used to label the release.
    """
    existing_df = with_keys_of(output, HISTORY, reports_df, "deployment")
    history_df = merged_history(existing_df, read_runs(reports_df))
    with output.publish(batch_label) as release:
        release.replace_groups(
            HISTORY, history_df, ["deployment"], partition_by_bucket("deployment")
        )


def merge_champions(reports_df: DataFrame, output: Store, batch_label: str) -> None:
    """Upsert each deployment's candidate and champion from a batch of run reports.

    Applied run IDs are stored alongside the registry, so batches can be split arbitrarily, arrive
    out of order or overlap without losing or double-counting promotions.
    """
    applied_runs_df = with_keys_of(output, APPLIED_RUNS_TABLE, reports_df, "run_id")
    if applied_runs_df is not None:
        reports_df = reports_df.join(
            applied_runs_df.hint("merge"), "run_id", "left_anti"
        )
    new_runs_df = decided_runs(reports_df)
    with output.publish(batch_label) as release:
        writes = [
            partial(
                release.upsert,
                CHAMPION_REGISTRY_TABLE,
                champion_updates(new_runs_df),
                ["deployment"],
                CHAMPION_RULES,
            ),
            partial(
                release.append,
                APPLIED_RUNS_TABLE,
                new_runs_df.select("run_id"),
                partition_by_bucket("run_id"),
            ),
        ]
        run_in_parallel(output.spark, writes)


def read_champions(store: Store) -> DataFrame:
    """Return each deployment's latest candidate and, if any run was promoted, its champion."""
    registry_df = store.table(CHAMPION_REGISTRY_TABLE)
    return registry_df.select(
        "deployment", "candidate_run_id", "promotions", "champion.*"
    )


def split_batches_by_run_id(
    reports_df: DataFrame, num_batches: int
) -> dict[str, DataFrame]:
    """Split run reports into named batches of roughly equal size, in ascending run ID order."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = [
        int(quantile)
        for quantile in reports_df.approxQuantile("run_id", probabilities, 0.01)
    ]
    lower_filters = ["true", *(f"run_id > {boundary}" for boundary in boundaries)]
    upper_filters = [*(f"run_id <= {boundary}" for boundary in boundaries), "true"]
    return {
        f"runs-{i}": reports_df.filter(f"{lower} AND {upper}")
        for i, (lower, upper) in enumerate(zip(lower_filters, upper_filters), start=1)
    }

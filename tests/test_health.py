"""Tests for champion promotion and stored health history, using synthetic run reports."""

import json
import math
from skyledger.plans import health
from skyledger.sources.store import Store
from tests.helpers import noon, rows

GOOD_QUALITY = {
    "region_coverage_rate": 0.5,
    "recent_region_coverage_90d": "0.4",
    "model_ready_for_serving": True,
}


def model(brier_score, average_precision=None):
    return {"brier_score": brier_score, "average_precision": average_precision}


def run(run_id, quality=GOOD_QUALITY, **overrides):
    return {
        "run_id": run_id,
        "deployment": "main",
        "generated_at": noon(10),
        "latest_source_event_at": "2025-01-09",
        "quality_json": json.dumps(quality),
        "holdout_start": "2024-11-01",
        "champion_data_end": "2024-10-31",
        "candidate": model(0.19, 0.4),
        "baseline": model(0.25, 0.2),
        **overrides,
    }


def test_rejected_candidate_or_replay_does_not_change_champion(table, store):
    promoted_df = table("run_reports", run(1), run(2, deployment="desk", quality={}))
    rejected_df = table("run_reports", run(3, candidate=model(0.9)))
    for label, batch_df in [
        ("a", promoted_df),
        ("b", rejected_df),
        ("again", promoted_df.union(rejected_df)),
    ]:
        health.merge_champions(batch_df, store, label)
    assert rows(health.read_champions(store)) == [
        ("desk", 2, 0, None, None, None, None),
        ("main", 3, 1, 1, noon(10), "no_champion", 0.19),
    ]


def test_batches_split_by_deployment_produce_same_champions_and_history(
    spark, table, tmp_path
):
    reports = [
        run(n, deployment="desk" if n % 2 else "main", generated_at=noon(n))
        for n in range(5)
    ]
    champion_store = Store(spark, tmp_path / "champions")
    history_store = Store(spark, tmp_path / "history")
    for batch in (reports[::2], reports[3:4], reports[1::2]):
        health.merge_champions(
            table("run_reports", *batch), champion_store, "same label"
        )
        health.merge_health_history(
            table("run_reports", *batch), history_store, "same label"
        )

    champions_df = health.read_champions(champion_store)
    assert rows(champions_df, "deployment", "promotions", "champion_run_id") == [
        ("desk", 2, 3),
        ("main", 3, 4),
    ]
    assert rows(history_store.table(health.HISTORY), "run_id") == [
        (n,) for n in range(5)
    ]
    last_write_df = spark.read.parquet(
        f"{history_store.location}/{history_store.newest()}/{health.HISTORY}.parquet"
    )
    assert rows(last_write_df, "deployment") == [("desk",)] * 2

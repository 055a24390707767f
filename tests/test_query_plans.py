"""Tests for physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest

from skyledger.queries import discover_queries


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query_name):
        discover_queries()[query_name](spark, str(data_dir / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def test_rollups_prune_columns_and_do_not_broadcast(plan):
    plan_text = plan("national_daily")
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == [
        "attack_id:bigint,quantity:bigint,intercepted_quantity:bigint",
        "attack_id:bigint,started_at:timestamp,attack_type:string",
    ]
    assert "IsNotNull(started_at)" in plan_text
    assert "Broadcast" not in plan_text


@pytest.mark.parametrize("name", ["recent_verified_cards"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_prior_counts_use_two_scans_and_no_joins(plan):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan("attack_recent_counts"), re.MULTILINE
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (2, 3)
    assert not [operator for operator in operators if "Join" in operator]

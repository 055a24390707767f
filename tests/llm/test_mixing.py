"""Tests for source mixing, checked against a reference that sorts each source by hash."""

from collections import defaultdict
from random import Random

import pytest

from skyledger.llm import mixing
from skyledger.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.helpers import collect_dicts, make_dataframe, rows
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_dataframe(spark, "source string", zip(["b", None, "é", "B", "a", "b"]))
    assert dict(rows(assign_cyclic_weights(docs))) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_budget_from_small_sources(spark):
    sizes = {"a": 890, "b": 100, "c": 10, "d": 0}
    docs = [
        (None, name, "two\twords")
        for name, size in sizes.items()
        for _ in range(size // 2)
    ]
    docs += [(1, "d", None), (1, "d", None), (2, "d", " \n"), (3, None, "")]
    docs_df = corpus.with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, docs).selectExpr("*", "-1 size")
    )
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df))

    assert rows(
        mix.select("source", "size", "source_size", "target", "copies").distinct()
    ) == [
        (None, 0, 0, 0, 0),
        ("a", 2, 890, 670, 1),
        ("b", 2, 100, 300, 3),
        ("c", 2, 10, 30, 3),
        ("d", 0, 0, 0, 0),
    ]
    actual = collect_dicts(mix)
    assert len(actual) == len(docs)
    corpus.assert_conflicting_columns_preserved(actual)
    assert rows(explode_copies(mix).groupBy("epoch").count()) == [
        (1, 500),
        (2, 55),
        (3, 55),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_sampling_matches_hash_sort_and_is_monotonic_in_budget(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = Random(0)
    sources = rng.choices(["hot", "warm", None, "unwanted"], [20, 9, 5, 1], k=20_000)
    docs = [(n, source, rng.randrange(50)) for n, source in enumerate(sources)]
    docs_df = make_dataframe(spark, "doc_id long, source string, tokens int", docs)
    weights = make_dataframe(
        spark,
        "source string, weight int",
        [("hot", 1), ("warm", 2), (None, 1), ("x", 9)],
    )
    mix = mix_sources(docs_df, weights, budgets=[0.2, 1.0], size="tokens")

    groups = defaultdict(list)
    copies = defaultdict(dict)
    for row in collect_dicts(
        mix.selectExpr("*", "shiftrightunsigned(xxhash64(0L, doc_id), 4) AS hash")
    ):
        groups[row["source"], row["budget"]].append(row)
        copies[row["doc_id"]][row["budget"]] = row["copies"]
    assert len(copies) == len(docs) and all(
        by_budget[0.2] <= by_budget[1.0] for by_budget in copies.values()
    )

    total_tokens = sum(size for *_, size in docs)
    for (source, budget), group_rows in groups.items():
        target = (
            budget
            * total_tokens
            * {"hot": 1, "warm": 2, None: 1, "unwanted": 0}[source]
            / 4
        )
        assert group_rows[0]["target"] == pytest.approx(target)
        epochs, remaining_tokens = divmod(
            target, sum(row["size"] for row in group_rows)
        )
        for row in sorted(group_rows, key=lambda row: row["hash"]):
            assert row["taken"] == row["size"] * (
                epochs + (2 * remaining_tokens >= row["size"])
            )
            remaining_tokens -= row["size"]


def test_empty_input_returns_empty_mix(spark):
    docs = make_dataframe(spark, DOCUMENTS_SCHEMA, [])
    assert rows(mix_sources(docs, assign_cyclic_weights(docs))) == []

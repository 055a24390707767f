"""Tests comparing every execution path of the generic operators with brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.context.boundaries import extract_outline_rings
from skyledger.errors import InvalidInputError
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.components import cluster_by_shared_keys, connected_components
from skyledger.operators.intervals import count_covered, merge_intervals
from skyledger.operators.joins import has_at_most, require_unique
from skyledger.operators.ranking import with_global_rank
from skyledger.operators.series import (
    find_consecutive_runs,
    fill_calendar,
    with_prior_counts,
)
from skyledger.operators.skew import (
    repartition_for_write,
    salted_join,
    with_group_aggregates,
)
from skyledger.operators.spatial import OutlineIndex
from tests.helpers import (
    ALIASES,
    COAST,
    NORTH,
    box,
    day,
    feature,
    make_dataframe,
    rows,
    utc,
)

fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def hour(offset):
    return utc("2025-01-01") + timedelta(hours=offset)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small test data stays in multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, many_partitions, hot_key
):
    skewed_df = spark.range(0, 3000, 1, 24).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = (
        skewed_df.filter("id < 2000").groupBy("key").agg(F.min("id").alias("first"))
    )

    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", hot_key_rows=50)

    actual = rows(joined_df.select("id", "first", F.spark_partition_id()))
    expected = [(n, 0 if n % 2 == 0 else n if n < 2000 else None) for n in range(3000)]
    assert [(row_id, first_id) for row_id, first_id, _ in actual] == expected
    assert max(Counter(partition for *_, partition in actual).values()) < 800


@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_group_aggregates_are_exact_and_avoid_partition_skew(
    spark, many_partitions, monkeypatch, max_hot_keys
):
    monkeypatch.setattr("skyledger.operators.skew.MAX_HOT_KEYS", max_hot_keys)
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 30 = 1 THEN -1 ELSE id % 500 END"
    )
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr("id", f"{key_expr} AS key")
    ids_by_key = defaultdict(list)
    for row_id, key in rows(skewed_df):
        ids_by_key[key].append(row_id)

    result_df = with_group_aggregates(
        skewed_df, ["key"], 50, size="count(*)", first="min(id)"
    )

    actual = rows(result_df.select("id", "size", "first", F.spark_partition_id()))
    expected = [(n, len(ids), ids[0]) for ids in ids_by_key.values() for n in ids]
    assert [row[:3] for row in actual] == sorted(expected)
    assert max(Counter(partition for *_, partition in actual).values()) < 800


def test_repartition_for_write_splits_only_hot_keys(spark, many_partitions):
    skewed_df = spark.range(0, 900, 1, 3).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 20) AS key"
    )
    actual = rows(
        repartition_for_write(skewed_df, "key", 40).select(
            "id", "key", F.spark_partition_id()
        )
    )
    assert [row[:2] for row in actual] == rows(skewed_df)
    partitions_per_key = Counter(key for key, _ in {row[1:] for row in actual})
    assert [key for key, count in partitions_per_key.items() if count > 1] == [-1]


def test_results_are_deterministic_after_shuffle_output_loss(spark, many_partitions):
    skewed_df = spark.range(0, 600, 1, 6).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key"
    )
    result_dfs = [
        salted_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], hot_key_rows=20
        ),
        with_group_aggregates(skewed_df, ["key"], 20, first="min(id)"),
        with_global_rank(skewed_df, ["key", "id"], "rank"),
    ]
    expected = [sorted(df.collect()) for df in result_dfs]

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert [sorted(df.collect()) for df in result_dfs] == expected


def test_row_count_and_uniqueness_checks(spark):
    assert has_at_most(spark.range(5), 5) and not has_at_most(spark.range(6), 5)
    require_unique(spark.range(5), ["id"], "numbers")
    with pytest.raises(InvalidInputError, match="numbers has 2 rows for id=4"):
        require_unique(spark.range(5).union(spark.range(4, 9)), ["id"], "numbers")


def test_global_rank_is_consecutive_across_partitions(spark, many_partitions):
    scores_df = spark.range(0, 500, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 0) AS score"
    )
    ranked_df = with_global_rank(scores_df, [F.desc("score"), "id"], "rank")
    sorted_rows = sorted(rows(scores_df), key=lambda row: (-row[1], row[0]))
    assert rows(ranked_df, "rank", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, 1)
    ]


def test_fill_calendar_and_find_consecutive_runs(spark):
    series_df = make_dataframe(
        spark, "name string, day date, n int", [("a", day(2), 5), ("a", day(4), 7)]
    )
    filled_df = fill_calendar(series_df, ["name"], "day", {"n": 0})
    assert rows(filled_df, "day", "n") == [(day(2), 5), (day(3), 0), (day(4), 7)]

    padded_df = fill_calendar(series_df, ["name"], "day", {"n": None}, (day(1), day(6)))
    assert rows(
        find_consecutive_runs(padded_df.filter("n IS NULL"), "name", "day")
    ) == [
        ("a", day(1), day(1), 1),
        ("a", day(3), day(3), 1),
        ("a", day(5), day(6), 2),
    ]


@fast_settings
@given(
    st.lists(st.tuples(st.sampled_from(["a", None]), st.integers(-60, 60)), min_size=60)
)
def test_prior_counts_match_brute_force(spark, events):
    records = [(n, key, hour(offset)) for n, (key, offset) in enumerate(events)]
    events_df = make_dataframe(spark, "n int, place string, at timestamp", records)

    counts_df = with_prior_counts(
        events_df, "place", "at", {"short": 6, "long": 50}, slice_rows=12
    )

    def count_prior(key, end, hours):
        return sum(
            event_key == key and end - hours <= offset < end
            for event_key, offset in events
        )

    expected = [
        (n, count_prior(*event, 6), count_prior(*event, 50))
        for n, event in enumerate(events)
    ]
    assert rows(counts_df, "n", "short", "long") == expected


@pytest.mark.parametrize("slice_rows", [1000, 8, 2])
def test_prior_counts_handle_sparse_days_hot_days_and_hot_timestamps(spark, slice_rows):
    offsets = [*range(30), 6, 6, 6]
    events_df = make_dataframe(
        spark,
        "n int, place string, at timestamp",
        [(n, None, hour(n)) for n in offsets],
    )
    counts_df = with_prior_counts(events_df, "place", "at", {"short": 6}, slice_rows)
    expected = [
        (n, sum(n - 6 <= offset < n for offset in offsets)) for n in sorted(offsets)
    ]
    assert rows(counts_df, "n", "short") == expected


spans = st.lists(
    st.tuples(st.integers(0, 400), st.sampled_from([1, 2, 5, 24, 60])), min_size=15
)


def make_intervals_df(spark, intervals):
    records = [("a", hour(start), hour(start + length)) for start, length in intervals]
    return make_dataframe(
        spark, "place string, started_at timestamp, ended_at timestamp", records
    )


@fast_settings
@given(spans)
def test_merge_intervals_matches_sweep_line(spark, intervals):
    merged = []
    for start, length in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (
                merged[-1][0],
                max(merged[-1][1], start + length),
                merged[-1][2] + 1,
            )
        else:
            merged.append((start, start + length, 1))
    expected = [("a", hour(start), hour(end), count) for start, end, count in merged]
    assert (
        rows(merge_intervals(make_intervals_df(spark, intervals), "place")) == expected
    )


def test_merge_intervals_has_microsecond_precision_around_epoch(spark):
    def to_timestamp(micros):
        return utc("1970-01-01") + timedelta(microseconds=micros)

    bounds = [
        (-9, -5),
        (-4, 0),
        (0, 0),
        (-1, 3),
        (4, 4),
        (5, 2**31),
        (2**31 + 1, 2**32),
    ]
    records = [("a", to_timestamp(start), to_timestamp(end)) for start, end in bounds]
    intervals_df = make_dataframe(
        spark, "place string, started_at timestamp, ended_at timestamp", records
    )
    expected = [
        (-9, -5, 1),
        (-4, 3, 3),
        (4, 4, 1),
        (5, 2**31, 1),
        (2**31 + 1, 2**32, 1),
    ]
    merged = rows(merge_intervals(intervals_df, "place"))
    assert merged == [
        ("a", to_timestamp(start), to_timestamp(end), count)
        for start, end, count in expected
    ]


def test_adjacent_intervals_are_merged_across_midnight(spark):
    merged_df = merge_intervals(
        make_intervals_df(spark, [(22, 2), (24, 24), (48, 1), (50, 1)]), "place"
    )
    assert rows(merged_df) == [
        ("a", hour(22), hour(49), 3),
        ("a", hour(50), hour(51), 1),
    ]


@fast_settings
@given(spans)
def test_count_covered_matches_brute_force(spark, intervals):
    events_df = make_dataframe(
        spark, "place string, at timestamp", [("a", hour(h)) for h in range(480)]
    )
    covered_by_day = Counter(
        hour(h).date() for h in range(480) if any(s <= h < s + n for s, n in intervals)
    )
    counts_df = count_covered(
        events_df, make_intervals_df(spark, intervals), "place", "at"
    )
    assert rows(counts_df) == [
        ("a", day(n), 24, covered_by_day[day(n)]) for n in range(1, 21)
    ]


def find_clusters_bfs(item_keys):
    items_by_key = defaultdict(set)
    keys_by_item = defaultdict(set)
    for item, *key in item_keys:
        items_by_key[tuple(key)].add(item)
        keys_by_item[item].add(tuple(key))
    for item in sorted(keys_by_item):
        cluster, frontier = set(), {item}
        while frontier:
            cluster |= frontier
            frontier = {
                n
                for i in frontier
                for key in keys_by_item[i]
                for n in items_by_key[key]
            } - cluster
        yield item, min(cluster), len(cluster)


@pytest.mark.parametrize("max_task_rows", [10_000, 200, 20])
def test_task_local_and_join_based_clustering_match_bfs(spark, max_task_rows):
    rng = random.Random(4)
    items = rng.sample(range(-(2**62), 2**62, 2**40), 300)
    chain_rows = [
        (item, 0, f"link {n + offset}")
        for n, item in enumerate(items[:12])
        for offset in (0, 1)
    ]
    hot_key_rows = [(item, 0, "everyone") for item in items[12:100]]
    random_rows = [
        (item, n % 4, str(rng.randint(0, 120)))
        for n, item in enumerate(items[100:])
        for _ in range(3)
    ]
    item_keys = chain_rows + hot_key_rows + random_rows

    keys_df = make_dataframe(spark, "item bigint, scope bigint, key string", item_keys)
    assert rows(cluster_by_shared_keys(keys_df, max_task_rows)) == list(
        find_clusters_bfs(item_keys)
    )


@pytest.mark.parametrize("max_task_edges", [0, 100])
def test_connected_components_converges_on_long_chain(spark, max_task_edges):
    nodes = random.Random(5).sample(range(64), 64)
    edges_df = make_dataframe(
        spark, "larger long, smaller long", [(max(e), min(e)) for e in pairwise(nodes)]
    )
    assert rows(connected_components(edges_df, max_task_edges)) == [
        (node, 0) for node in range(1, 64)
    ]


def winding_number(ring, x, y):
    """Return the exact winding number around (x, y), or None if the point lies on the ring."""
    winding = 0
    for (x1, y1), (x2, y2) in pairwise(tuple(map(Fraction, vertex)) for vertex in ring):
        cross_product = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if (
            cross_product == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return None
        winding += (y1 <= y < y2 and cross_product > 0) - (
            y2 <= y < y1 and cross_product < 0
        )
    return winding


@pytest.mark.parametrize("options", [{}, {"band_degrees": 0.5}, {"broadcast_limit": 0}])
def test_spatial_join_matches_points_strictly_inside_polygons(spark, options):
    concave_ring = [
        [0, 0],
        [6, 0],
        [6, 5],
        [5, 1],
        [4, 5],
        [3, 1.5],
        [2, 5],
        [1, 1],
        [0, 5],
        [0, 0],
    ]
    geometries = {
        1: [[box(0, 0, 4, 4), box(1, 1, 3, 3)[::-1]], [box(1.5, 1.5, 2.5, 2.5)]],
        2: [[concave_ring]],
        3: [[box(3, 3, 5, 5)], [box(4, 4, 6, 6), box(4.25, 4.25, 5.5, 5.5)]],
    }
    grid = [Fraction(n, 4) for n in range(-1, 26)]
    expected = [
        (float(x), float(y), feature_id)
        for x, y, (feature_id, polygons) in product(grid, grid, geometries.items())
        if any(
            winding_number(exterior, x, y)
            and all(winding_number(h, x, y) == 0 for h in holes)
            for exterior, *holes in polygons
        )
    ]
    coords = [*product(map(float, grid), repeat=2), (1e300, -1e300), (2.0, 95.0)]
    points_df = make_dataframe(spark, "lon double, lat double", coords)
    features = [
        tuple(feature(n, "name", *polygons).values())
        for n, polygons in geometries.items()
    ]
    schema = "feature_id long, name string, admin_level string, geometry string"

    index = OutlineIndex(
        extract_outline_rings(make_dataframe(spark, schema, features)), **options
    )

    assert rows(index.matches(points_df), "lon", "lat", "feature_id") == expected
    unmatched_df = index.matches(points_df, keep_unmatched=True).filter(
        "feature_id IS NULL"
    )
    assert rows(unmatched_df, "lon", "lat") == sorted(
        set(coords) - {row[:2] for row in expected}
    )


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_inline_and_join_lookups_resolve_same_oblast_names(spark, table, inline_limit):
    dictionary = OblastDictionary(table("oblast_aliases", *ALIASES), inline_limit)

    raw_names_df = make_dataframe(
        spark, "n int, name string", enumerate([" ПІВНІЧНА", " Far Isle", "", None])
    )
    canonical_df = dictionary.with_canonical_name(raw_names_df, "name", "oblast")
    assert rows(canonical_df, "n", "oblast") == [
        (0, NORTH),
        (1, "Far Isle"),
        (2, ""),
        (3, None),
    ]

    token_lists = [["Coast", "south", NORTH, "Port O'Vel", "South", "south"], []]
    resolved_df = dictionary.with_resolved_tokens(
        make_dataframe(spark, "n int, tokens array<string>", enumerate(token_lists)),
        "tokens",
    )
    assert rows(resolved_df, "n", "oblasts", "unmapped") == [
        (0, [COAST, NORTH], ["south", "South"]),
        (1, [], []),
    ]


def test_alias_takes_precedence_over_matching_canonical_name(spark, table):
    aliases = [
        {"alias": "town", "oblast": "County"},
        {"alias": "old town", "oblast": "Town"},
    ]
    dictionary = OblastDictionary(table("oblast_aliases", *aliases))
    canonical_df = dictionary.with_canonical_name(
        make_dataframe(spark, "name string", [("Town",)]), "name", "to"
    )
    assert rows(canonical_df) == [("Town", "County")]


def test_duplicate_alias_is_rejected(table):
    with pytest.raises(InvalidInputError, match="alias='north'"):
        OblastDictionary(
            table("oblast_aliases", *ALIASES, {"alias": "north", "oblast": COAST})
        )

"""Check SimHash and embedding deduplication, and connected components, against brute force."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest

from skyledger.llm import embedding_dedup, gray_index
from skyledger.llm.embedding_dedup import (
    compute_cell_assignments,
    find_near_duplicate_vectors,
    merge_nearby_pivots,
)
from skyledger.llm.graph import find_connected_components
from skyledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.helpers import collect_dicts, make_dataframe, rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    label_connected_components,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def generate_similar_fingerprints(count):
    """Flip 3 to 6 bits of earlier fingerprints, so many pairs are near the 4-bit threshold."""
    rng = Random(0)
    fingerprints = [0, -1, 0x1234_5678_9ABC_DEF0]
    while len(fingerprints) < count:
        fingerprints.append(
            flip_bits(
                rng.choice(fingerprints), rng.sample(range(64), rng.randint(3, 6))
            )
        )
    return sorted(set(fingerprints))


def test_connected_components_handle_long_chains_and_large_stars(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = Random(0).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] * 2
    edges += [(node, 101) for node in range(102, 12_000)] + [(101, 100), (50, 50)]
    expected = [(node, -20) for node in range(-19, 20)] + [
        (n, 100) for n in range(101, 12_000)
    ]
    assert (
        rows(
            find_connected_components(
                make_dataframe(session, "node long, root long", edges)
            )
        )
        == expected
    )


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    shingles = ["a b c É", "b c É e f", "c É e f g", "a b"]
    hashes = make_dataframe(spark, "shingle string", zip(shingles)).selectExpr(
        "xxhash64(shingle)"
    )
    a, b, c, short_text_hash = (row[0] for row in hashes.collect())
    assert fingerprint("A  b\tC\vÉ e f\r\ng".encode()) == a & b | a & c | b & c
    assert fingerprint("a b c É e f".encode()) == a & b
    assert (fingerprint(b" A b "), fingerprint(b" \n")) == (short_text_hash, 0)


def test_close_pairs_within_each_cell_match_brute_force(monkeypatch):
    monkeypatch.setattr(gray_index, "NODE_PAIRS_AT_ONCE", 50)
    fingerprints = generate_similar_fingerprints(301)
    cells = np.arange(len(fingerprints)) // 170
    batches = gray_index.find_close_pairs(cells, np.array(fingerprints), 4)
    assert sorted(pair for a, b in batches for pair in zip(a, b)) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if cells[a] == cells[b]
        and hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]


@pytest.mark.parametrize("count, cell_rows", [(400, 6), (10**9, 8192), (10**12, 8192)])
def test_tiling_and_finer_cells_preserve_connected_components(spark, count, cell_rows):
    fingerprints = generate_similar_fingerprints(400)
    fingerprints_df = make_dataframe(spark, "fingerprint long", zip(fingerprints))
    edges = set(
        rows(gray_index.find_near_duplicate_links(fingerprints_df, count, 4, cell_rows))
    )
    actual = label_connected_components(
        len(fingerprints), lambda a, b: (fingerprints[b], fingerprints[a]) in edges
    )
    assert actual == label_connected_components(
        len(fingerprints),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )


def test_groups_and_drops_near_duplicate_documents(spark):
    texts = [f"{prose(n % 5, 300)} {prose(-n, n // 3)}" for n in range(60)]
    texts += [*EDGE_CASE_TEXTS, prose(99, 70_000), f"{prose(99, 70_000)} more"]
    fingerprints = [fingerprint((text or "").encode()) for text in texts]
    groups = label_connected_components(
        len(texts), lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    docs = corpus.with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0]), (None, texts[1])])
    )

    expected = [
        (None, fingerprints[1], 1),
        (0, fingerprints[0], 0),
        *zip(range(len(texts)), fingerprints, groups),
    ]
    assert rows(near_duplicate_groups(docs)) == expected
    assert len(set(groups)) < len(set(fingerprints))
    deduplicated = collect_dicts(drop_near_duplicates(docs))
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(set(groups))
    corpus.assert_conflicting_columns_preserved(deduplicated)


def assert_groups_match_brute_force(spark, vectors, labels, **sizes):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    groups = label_connected_components(len(vectors), lambda a, b: adjacency[a, b])

    vectors_df = make_dataframe(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    assert rows(find_near_duplicate_vectors(vectors_df, **sizes)) == [
        (n, adjacency[n].sum() - 1, group, n == group) for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 10, "block_rows": 9}])
def test_vector_groups_match_brute_force(spark, sizes):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 4))[rng.integers(300, size=400)]
    assert_groups_match_brute_force(
        spark, vectors, rng.integers(2, size=len(vectors)), **sizes
    )


def test_dense_cluster_with_border_points_and_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    noise = np.repeat([0.02, 0.15, 5], [300, 150, 150])[:, None] * rng.normal(
        size=(600, 6)
    )
    vectors = (np.eye(6)[0] + noise)[rng.integers(600, size=800)]
    assert_groups_match_brute_force(
        spark, vectors, np.zeros(800, int), cell_rows=20, block_rows=40
    )


def test_counts_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_comparison(tile, min_cosine):
        raise RuntimeError("A tile was compared")

    monkeypatch.setattr(embedding_dedup, "_joined", fail_on_comparison)
    vectors = 1 + 0.1 * np.random.default_rng(2).normal(size=(400, 32))
    assert_groups_match_brute_force(
        spark, vectors, np.zeros(400, int), cell_rows=20, block_rows=40
    )


def random_unit_vectors(seed, count, dimensions):
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("reach", [0.05, 0.37, 1.5])
def test_close_pairs_share_the_primary_cell_of_either_vector(reach):
    vectors = random_unit_vectors(0, 500, 3)
    assignments = compute_cell_assignments(vectors, vectors[:40], reach)
    for a, b in zip(*np.nonzero(2 - 2 * vectors @ vectors.T <= reach**2)):
        assert (
            assignments[a][0] in assignments[b] or assignments[b][0] in assignments[a]
        )


def test_uniform_vectors_are_assigned_to_a_small_fraction_of_cells():
    assignments = compute_cell_assignments(
        random_unit_vectors(0, 500, 64), random_unit_vectors(1, 1000, 64), 0.37
    )
    assert np.mean([len(cells) for cells in assignments]) < 160


def test_merges_nearby_pivots_into_normalised_centroid():
    angles = np.array([0, 0.1, 1, 0.3, 0.5, 1])
    pivots = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    sums = np.array([pivots[group].sum(axis=0) for group in ([0, 1, 3], [2, 5], [4])])
    assert merge_nearby_pivots(pivots, 0.37) == pytest.approx(
        sums / np.hypot(*sums.T)[:, None]
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(vector, 1) for vector in invalid_vectors] + [([1.0, 0.0], None)] * 2
    singletons += [
        ([1.0, 0.0, 0.0], 1),
        ([1.0, 0.0], 2),
        ([0.9299, -math.sqrt(1 - 0.9299**2)], 1),
    ]
    near_duplicates = [(20, [1e200, 0.0]), (20, [1e200, 0.0]), (21, [1e-200, 0.0])]
    near_duplicates.append((None, [0.9301, math.sqrt(1 - 0.9301**2)]))
    input_rows = [(n, *row) for n, row in enumerate(singletons)] + [
        (*row, 1) for row in near_duplicates
    ]

    actual = find_near_duplicate_vectors(
        corpus.with_conflicting_columns(
            make_dataframe(spark, VECTORS_SCHEMA, input_rows)
        )
    )
    assert rows(actual) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(len(singletons))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
    ]


def test_empty_tables_have_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
    assert (
        rows(find_near_duplicate_vectors(make_dataframe(spark, VECTORS_SCHEMA, [])))
        == []
    )

"""Tests for benchmark contamination detection, using synthetic benchmark items."""

import math
from random import Random

import pytest

from skyledger.llm import decontamination
from skyledger.llm.decontamination import flag_contamination
from skyledger.llm.window_simhash import WINDOW_BLOCKS, compute_window_fingerprints
from tests.helpers import collect_dicts, make_dataframe, rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words


def benchmark(spark, texts):
    return make_dataframe(spark, "item_id long, text string", enumerate(texts))


def get_contamination_matches(flagged_rows):
    return {
        row["doc_id"]: {
            match["item_id"]: match["similarity"] for match in row["matches"]
        }
        for row in flagged_rows
        if row["contaminated"]
    }


def test_window_fingerprint_is_bitwise_majority_of_features(spark):
    docs_df = documents(spark, [prose(0, 100)])

    def collect_fingerprints(features_per_block, sizes):
        windows_df = compute_window_fingerprints(
            docs_df, ["doc_id"], "split(text, ' ')", 2, features_per_block, sizes
        )
        return rows(windows_df, "blocks", "position", "fingerprint")

    def compute_simhash(features):
        votes = [sum(feature >> bit & 1 for feature in features) for bit in range(64)]
        return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(features))

    feature_hashes = [fingerprint for _, _, fingerprint in collect_fingerprints(1, [1])]
    assert all(
        25 < sum(feature >> bit & 1 for feature in feature_hashes) < 75
        for bit in range(64)
    )
    assert [
        (size, offset, bits % 2**64)
        for size, offset, bits in collect_fingerprints(6, WINDOW_BLOCKS)
    ] == [
        (size, offset, compute_simhash(feature_hashes[offset : offset + 6 * size]))
        for size in WINDOW_BLOCKS
        for offset in range(0, 100 - 6 * size, 6)
    ]


@pytest.mark.parametrize("flip_in_index", [True, False])
@pytest.mark.parametrize("radius", [0, 7, 10])
def test_block_index_finds_all_fingerprints_within_hamming_radius(
    spark, radius, flip_in_index
):
    rng = Random(0)
    base_fingerprint = 0x0123_4567_89AB_CDEF
    bit_flips = [rng.sample(range(64), radius + n % 2) for n in range(4000)]
    fingerprints = [
        ((base_fingerprint ^ sum(1 << bit for bit in flips)) + 2**63) % 2**64 - 2**63
        for flips in bit_flips
    ]
    schema = "position int, blocks int, fingerprint long"
    doc_windows_df = make_dataframe(
        spark,
        schema,
        [(n, 2, bits) for n, bits in enumerate(fingerprints)]
        + [(-1, 3, base_fingerprint)],
    )
    item_windows_df = make_dataframe(spark, schema, [(0, 2, base_fingerprint)])
    matches_df = decontamination.find_similar_windows(
        doc_windows_df, item_windows_df, radius, flip_in_index
    )
    assert sorted(set(rows(matches_df, "position"))) == [
        (n,) for n in range(0, 4000, 2)
    ]


def test_detects_exact_copies_at_any_length_and_offset(spark):
    lengths = [2, 4, 5, 11, 12, 13, 17, 18, 24, 35, 36, 47, 66, 300]
    items = [
        " ".join(f"w{n}x{k}" for k in range(length)) for n, length in enumerate(lengths)
    ]
    texts = [
        f"{prose(n, n)} {item} {prose(n, n % 2)}" for item in items for n in range(7)
    ]
    benchmark_df = benchmark(spark, items)
    flagged_df = flag_contamination(
        documents(spark, texts), benchmark_df, max_index_entries=1000
    )
    assert get_contamination_matches(collect_dicts(flagged_df)) == {
        n: {n // 7: 1.0} for n in range(len(texts))
    }


def test_scores_near_duplicates_by_weighted_shingle_overlap(spark):
    item, template = words(1, 54), prose(2, 30)
    items = [
        " ".join(item),
        f"{template} {prose(3, 6)}",
        f"{template} {prose(4, 3)}",
        None,
        "?!",
    ]
    texts = [
        f"{prose(5, 30_000)} {', '.join(item).upper()}!",
        " ".join([*item[:30], "changed", *item[31:]]),
        " ".join([*item[:20], "inserted", *item[20:]]),
        " ".join(item[:44]),
        " ".join(item[:43]),
        f"{' '.join(item[:30])} {prose(6, 200)} {' '.join(item[24:])}",
        f"{items[0]} and {template}",
        prose(7, 500),
        *EDGE_CASE_TEXTS,
        *[(None, items[0])] * 2,
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, texts))
    flagged_rows = collect_dicts(
        flag_contamination(docs_df, benchmark(spark, [*items, items[0]]))
    )

    template_weight = 26 * math.log(1 + 3 / 2)
    unique_shingle_weight = math.log(1 + 3 / 1)
    assert get_contamination_matches(flagged_rows) == {
        0: {0: 1.0},
        1: {0: 0.9},
        2: {0: 0.92},
        3: {0: 0.8},
        6: {
            0: 1.0,
            2: pytest.approx(
                template_weight / (template_weight + 3 * unique_shingle_weight)
            ),
        },
        None: {0: 1.0},
    }
    assert len(flagged_rows) == len(texts)
    corpus.assert_conflicting_columns_preserved(flagged_rows)


def test_prunes_shared_template_candidates_that_cannot_match(spark, monkeypatch):
    template = prose(0, 40)
    items = [f"{template} {prose(n, 20)}" for n in range(1, 41)]
    items += [f"{template} end", prose(50, 30)]
    texts = [f"{prose(100 + n, n)} {template} {prose(200 + n, 30)}" for n in range(30)]
    texts += [f"{prose(300, 9)} {items[7]}", f"so {items[41]} then", *EDGE_CASE_TEXTS]
    candidate_pairs = []
    original_candidates_among = decontamination._candidates_among

    def record_candidate_pairs(pairs_df, *args):
        candidate_pairs.extend(rows(pairs_df))
        return original_candidates_among(pairs_df, *args)

    monkeypatch.setattr(decontamination, "_candidates_among", record_candidate_pairs)
    flagged_df = flag_contamination(documents(spark, texts), benchmark(spark, items))
    item_ids_by_doc = {
        doc_id: set(matches)
        for doc_id, matches in get_contamination_matches(
            collect_dicts(flagged_df)
        ).items()
    }
    assert item_ids_by_doc == {**dict.fromkeys(range(30), {40}), 30: {7, 40}, 31: {41}}
    assert len(candidate_pairs) == 32


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    docs_df = documents(spark, [prose(0, 20)])
    benchmark_df = benchmark(spark, [prose(0, 20)])
    assert rows(flag_contamination(docs_df, benchmark_df.limit(0)), "contaminated") == [
        (False,)
    ]
    assert rows(flag_contamination(docs_df.limit(0), benchmark_df)) == []

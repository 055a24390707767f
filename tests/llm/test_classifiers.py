"""Tests for the quality and language classifiers: numerics, held-out accuracy and edge cases."""

import numpy as np
import pytest

from skyledger.llm import nbsvm
from skyledger.llm.gru import PADDING, BidirectionalGru
from skyledger.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from skyledger.llm.ngrams import NgramHasher
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.samples import collect_sample
from tests.helpers import collect_dicts, make_dataframe, rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words

# Synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"open": ["ta", "ko", "mi", "su"], "shut": ["at", "ok", "im", "us"]}


def make_corrupted_text(seed):
    """Generate synthetic text with one of three types of corruption."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 5,
    ]
    return " ".join(map(corruptions[seed % 3], words(seed, 40)))


def test_log_count_ratios_use_smoothed_frequencies():
    examples = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = nbsvm.log_count_ratios(examples, np.array([True, True, False]), 4)
    assert np.exp(ratios) == pytest.approx(
        [(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), 5 / 12, 1]
    )


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "TOLERANCE", 1e-5)
    monkeypatch.setattr(nbsvm, "MAX_PASSES", 5000)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((30, 8)) < 0.6
    labels = rng.random(30) < 0.5
    model = nbsvm.fit([np.flatnonzero(row) for row in feature_mask], labels, 8)
    scaled = feature_mask * model.ratios
    inputs = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(30)]
    )

    def compute_loss(weights):
        margins = (2 * labels - 1) * (inputs @ weights)
        return weights @ weights / 2 + np.maximum(1 - margins, 0).sum()

    fitted = np.append(model.weights, model.bias)
    assert (
        min(map(compute_loss, rng.normal(fitted, 0.02, (500, 9))))
        > compute_loss(fitted) - 1e-4
    )


def test_hasher_extracts_features_from_end_of_long_text():
    hasher, prefix = NgramHasher(), b"word " * 200_000
    assert set(hasher.features(b"THE END!!")) <= set(
        hasher.features(prefix + b"THE END!!")
    )


def test_quality_model_learns_from_labelled_texts(spark, tmp_path):
    texts = [make_corrupted_text(n) if n % 4 == 0 else prose(n, 40) for n in range(400)]
    docs_df = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            prose(0, 80_000),
            (1, texts[1]),
            (None, make_corrupted_text(1)),
        ],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, 0),
        (None, 0),
        (301, None),
    ]
    model = train_quality_model(
        docs_df, make_dataframe(spark, "doc_id long, quality int", labels)
    )
    model = corpus.round_trip_model(spark, model, tmp_path)

    scored_rows = collect_dicts(
        score_quality(
            corpus.with_conflicting_columns(docs_df.selectExpr("*", "7 score")), model
        )
    )
    by_id = {row["doc_id"]: row for row in scored_rows}
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    assert [by_id[n]["predicted"] for n in range(300, 400)] == [
        n % 4 > 0 for n in range(300, 400)
    ]
    assert (by_id[407]["predicted"], by_id[None]["predicted"]) == (1, 0)
    assert by_id[400]["score"] == by_id[401]["score"]
    corpus.assert_conflicting_columns_preserved(scored_rows)


@pytest.mark.parametrize(
    "known, predicted", [([], 1), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_quality_prediction_is_constant_without_both_classes(spark, known, predicted):
    docs_df = documents(spark, ["one text", None, "another"])
    model = train_quality_model(
        docs_df, make_dataframe(spark, "doc_id long, quality int", known)
    )
    assert rows(score_quality(docs_df, model), "predicted") == [(predicted,)] * 3
    assert rows(score_quality(docs_df.limit(0), model)) == []


def test_collect_sample_respects_row_and_size_limits(spark):
    examples_df = make_dataframe(
        spark, "draw long, size int", [(3, 2), (-1, 99), (1, 4), (2, 4), (4, 1)]
    )
    assert collect_sample(examples_df, "size", 9, 10)["draw"].to_pylist() == [1, 2, 3]
    assert collect_sample(examples_df, "size", 2, 10)["draw"].to_pylist() == [1, 2]


def test_backpropagation_through_time_matches_finite_differences():
    network = BidirectionalGru(3, 4, np.random.default_rng(0), np.float64)
    batch = np.array([[1, 2], [2, 0], [0, PADDING], [1, PADDING]])
    classes = np.array([2, 0])

    def compute_loss():
        return -np.log(
            network.probabilities(batch)[:, classes, [0, 1]][batch != PADDING]
        ).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(batch, classes), strict=True
    ):
        delta = np.random.default_rng(1).normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = BidirectionalGru(2, 4, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))
    padded = network.probabilities(np.array([[1], [2], [3], [PADDING], [PADDING]]))
    assert (
        padded[:3, :, 0] == pytest.approx(unpadded[:, :, 0], abs=1e-6)
        and not padded[3:].any()
    )
    assert len(set(unpadded[1, 0])) == 3


def test_identifies_languages_of_held_out_texts(spark, tmp_path):
    languages = list(SYLLABLES)
    labelled = [
        (prose(n, 30, SYLLABLES[languages[n % 2]]), languages[n % 2])
        for n in range(140)
    ]
    invalid_rows = [("no language", None), (None, "none"), ("123", "digits")]
    training_df = make_dataframe(
        spark, "text string, lang string", labelled[:100] * 2 + invalid_rows
    )
    model = train_language_model(
        training_df, TrainingConfig(steps=60, batch_sequences=32)
    )
    model = corpus.round_trip_model(spark, model, tmp_path)
    assert model.languages == ("open", "shut")

    mixed_text = (
        f"{prose(0, 20_000, SYLLABLES['open'])} {prose(0, 30_000, SYLLABLES['shut'])}"
    )
    docs_df = documents(
        spark, [*(text for text, _ in labelled[100:]), mixed_text, None, "", "12 😀!"]
    )
    predictions = collect_dicts(
        identify_languages(corpus.with_conflicting_columns(docs_df), model).orderBy(
            "doc_id"
        )
    )
    assert [row["lang_pred"] for row in predictions] == languages * 20 + ["shut"] + [
        "und"
    ] * 3
    assert [row["score"] for row in predictions[40:]] == [
        pytest.approx(0.6, abs=0.05),
        0,
        0,
        0,
    ]
    corpus.assert_conflicting_columns_preserved(predictions)

    byte_labels = model.byte_probabilities(mixed_text.encode()).argmax(axis=1)
    assert (
        len(byte_labels) == len(mixed_text)
        and byte_labels[:999].mean() < 0.1 < 0.9 < byte_labels[-999:].mean()
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_dataframe(spark, "text string, lang string", [])
    model = train_language_model(empty_df)
    assert rows(identify_languages(documents(spark, ["word"]), model)) == [
        (0, "word", "und", 0)
    ]
    assert rows(identify_languages(empty_df, model)) == []

"""Tests for the corpus queries and pipeline on the sample tables."""

import html
import re
from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from skyledger.llm import queries, sql
from skyledger.llm.quality import score_quality
from skyledger.scratch import materialize
from skyledger.sources.inputs import read_tables
from tests.helpers import assert_same_rows, collect_dicts, make_dataframe, rows, run_sql
from tests.llm import corpus


@pytest.fixture(scope="module")
def location(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts_by_id(spark, location):
    return dict(rows(*read_tables(spark, location, "documents"), "doc_id", "text"))


@pytest.mark.parametrize("name", ["archived_pages", "embedding_duplicate_groups"])
def test_query_matches_reference_sql(spark, location, name):
    actual = collect_dicts(getattr(queries, name)(spark, location))
    assert_same_rows(actual, run_sql(getattr(sql, f"{name.upper()}_SQL"), location))


def test_main_text_matches_article_blocks(spark, location):
    expected = []
    for page_id, page in rows(
        *read_tables(spark, location, "pages"), "page_id", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert rows(queries.page_main_texts(spark, location).drop("url")) == expected


def test_repeated_byte_removal_matches_brute_force(spark, location, texts_by_id):
    texts, expected = [text.encode() for text in texts_by_id.values()], []
    for doc_id, text, mask in zip(
        texts_by_id, texts, corpus.compute_byte_repeat_masks(texts, 400)
    ):
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        n_spans = len(re.findall(b"\1+", mask))
        expected.append(
            (doc_id, len(text), sum(mask), n_spans, sha256(kept_bytes).hexdigest())
        )
    assert any(n_removed for _, _, n_removed, _, _ in expected)
    word_masks = corpus.compute_word_repeat_masks(texts, 50)
    expected = [(*row, sum(mask)) for row, mask in zip(expected, word_masks)]
    assert rows(queries.repeated_byte_removal(spark, location)) == expected


def test_repeated_passage_under_400_bytes_is_reported_but_not_removed(spark, tmp_path):
    passage = corpus.prose(0, 51)
    texts = [f"one {passage} two", passage, corpus.prose(1, 51)]
    corpus.documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(queries.repeated_byte_removal(spark, tmp_path)) == [
        (
            n,
            len(text),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            len(passage) * (passage in text),
        )
        for n, text in enumerate(texts)
    ]


def test_simhash_groups_match_brute_force(spark, location, texts_by_id):
    ids, fingerprints = list(texts_by_id), []
    for text in texts_by_id.values():
        words = text.encode().lower().split()
        starts = range(max(len(words) - 3, 1) if words else 0)
        hashes = [
            f"{xxh64_intdigest(b' '.join(words[i : i + 4]), 42):064b}" for i in starts
        ]
        majority_bits = (
            "01"[2 * votes.count("1") > len(votes)] for votes in zip(*hashes)
        )
        fingerprints.append(int("0" + "".join(majority_bits), 2))
    groups = corpus.label_connected_components(
        len(ids), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(groups)) < len(ids)
    assert rows(queries.simhash_duplicate_groups(spark, location)) == [
        (doc_id, f"{bits:016x}", ids[group])
        for doc_id, bits, group in zip(ids, fingerprints, groups)
    ]


def test_flags_documents_quoting_benchmark_items_as_contaminated(
    spark, location, texts_by_id
):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise(item)
        for (item,) in rows(*read_tables(spark, location, "benchmark"), "text")
    ]
    texts = {doc_id: normalise(text) for doc_id, text in texts_by_id.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_contamination(spark, location)
    assert (
        any(expected.values())
        and dict(rows(actual, "doc_id", "contaminated")) == expected
    )


def test_sampled_source_size_is_within_half_a_document_of_target(
    spark, location, texts_by_id
):
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts_by_id.items()}
    mix = collect_dicts(queries.source_mixture(spark, location))
    assert sorted((row["doc_id"], row["size"]) for row in mix) == list(sizes.items())

    targets = {row["source"]: row["target"] for row in mix}
    sampled_size = Counter()
    max_doc_size = Counter()
    for row in mix:
        assert row["taken"] <= 3 * row["size"]
        sampled_size[row["source"]] += row["taken"]
        max_doc_size[row["source"]] = max(max_doc_size[row["source"]], row["size"])
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(
        abs(sampled_size[name] - target) <= max_doc_size[name] / 2
        for name, target in targets.items()
    )


def test_quality_classifier_is_accurate_on_held_out_documents(spark, location):
    (labels,) = read_tables(spark, location, "labels")
    predictions = (
        queries.document_quality(spark, location)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = rows(
        predictions.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.1 and recall > 0.98


def test_language_classifier_is_accurate_on_held_out_documents(spark, location):
    (docs,) = read_tables(spark, location, "documents")
    predictions = (
        queries.document_languages(spark, location)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_each_stage_removes_its_injected_defects(spark, location):
    docs, labels, benchmark = read_tables(
        spark, location, "documents", "labels", "benchmark"
    )
    high_quality_docs = docs.join(labels, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND n_chars > 3000"
    )
    vocabulary = sorted(
        set(re.findall(r"\b[a-z]+ ", rows(high_quality_docs, "text")[0][0]))
    )

    def make_text(seed):
        sentences = (
            corpus.prose(100 * seed + n, 5, vocabulary).split() for n in range(20)
        )
        return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)

    # Synthetic documents; document 2 is deliberately low quality.
    texts = {
        1: make_text(1),
        2: make_text(2).upper().replace(" ", "!! "),
        3: make_text(1).replace(". ", ".\n"),
        4: f"{make_text(4)} ({make_text(9)}",
        5: f"{make_text(5)}\n{make_text(9)}",
        6: f"{make_text(6)} {rows(benchmark)[0][1]}",
        7: make_text(9),
    }
    input_rows = [
        (n, text, None, None, len(text)) for n, text in [*texts.items(), (1, texts[1])]
    ]
    df = make_dataframe(spark, docs.schema.toDDL(), input_rows).selectExpr(
        "*", "0 score", "0 matches"
    )
    df = corpus.with_conflicting_columns(df)
    input_dtypes, ids_by_stage = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, location))
        ids_by_stage.append([doc_id for (doc_id,) in rows(df, "doc_id")])

    assert ids_by_stage == [
        [1, 1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 6],
        [1, 4, 5],
        [1, 4, 5],
    ]
    expected_texts = {1: make_text(1), 4: f"{make_text(4)} (", 5: f"{make_text(5)}\n"}
    actual = rows(df, "doc_id", "text", "n_chars", "score", "epoch")
    assert actual == [(n, text, len(text), 0, 1) for n, text in expected_texts.items()]
    corpus.assert_conflicting_columns_preserved(collect_dicts(df))


def test_pipeline_removes_repeated_passage_of_many_short_words(spark, tmp_path):
    passage = corpus.prose(0, 51)
    unique_texts = [corpus.prose(seed, 30) for seed in range(1, 4)]
    assert len(passage) < 400
    docs = corpus.documents(
        spark,
        [
            f"{unique_texts[0]} {passage}",
            f"{passage}\n{unique_texts[1]}",
            unique_texts[2],
        ],
    )
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, docs, tmp_path)
    assert rows(deduplicated) == [
        (0, f"{unique_texts[0]} "),
        (1, f"\n{unique_texts[1]}"),
        (2, unique_texts[2]),
    ]


def test_passage_deduplication_does_not_hide_benchmark_contamination(spark, tmp_path):
    # A synthetic benchmark item and a synthetic notice, each quoted twice.
    item = corpus.prose(10, 55)
    notice = corpus.prose(11, 55)
    unique_texts = [corpus.prose(seed, 30) for seed in range(4)]
    texts = [
        f"{text} {quote}"
        for text, quote in zip(unique_texts, [item, item, notice, notice])
    ]
    docs = corpus.documents(spark, list(zip([0, 1, 2, None], texts)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = make_dataframe(spark, "item_id long, text string", [(1, item)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    deduplicated = materialize(
        corpus_pipeline.cut_repeated_passages(spark, docs, tmp_path)
    )
    assert rows(deduplicated, "text") == sorted((f"{text} ",) for text in unique_texts)
    decontaminated = corpus_pipeline.drop_benchmark_leaks(spark, deduplicated, tmp_path)
    assert rows(decontaminated) == [
        (None, f"{unique_texts[3]} "),
        (2, f"{unique_texts[2]} "),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_all_null_rows_and_empty_input(spark, location, name, stage):
    (docs,) = read_tables(spark, location, "documents")
    null_docs = make_dataframe(spark, docs.schema.toDDL(), [(None,) * 5] * 2)
    expected_count = {"simhash_near_dedup": 1, "source_mixing": 0}.get(name, 2)
    if name == "quality_classifier":
        empty_text_scores = score_quality(
            null_docs.fillna(""), queries.quality_model(spark, location)
        )
        expected_count = empty_text_scores.filter("predicted = 1").count()
    assert rows(stage(spark, null_docs, location)) == [(None,) * 5] * expected_count
    assert rows(stage(spark, null_docs.limit(0), location)) == []


def test_pipeline_output_excludes_low_quality_documents_and_benchmark_items(
    spark, location
):
    labels, benchmark = read_tables(spark, location, "labels", "benchmark")
    mix = corpus_pipeline.run(spark, location)
    ids, epochs, texts = zip(*rows(mix, "doc_id", "epoch", "text"))

    assert len(set(zip(ids, epochs))) == len(ids) > 500 and max(epochs) <= 3
    assert not set(ids) & {doc_id for doc_id, *_ in rows(labels.filter("quality = 0"))}
    assert not any(item in text for _, item in rows(benchmark) for text in texts)

"""Tests for substring and sentence span deduplication, checked against brute force."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bwt
from skyledger.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from skyledger.llm.suffix_dedup import remove_repeats
from tests.helpers import collect_dicts, rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_byte_repeat_masks,
    documents,
    prose,
)

letter_docs_strategy = st.text("ab\0é", max_size=30).map(str.encode)
word_docs_strategy = st.lists(
    st.sampled_from([b"a ", b"b ", b"a", b"\0 ", b"\xc2\xa0", b"\x1c", b"\t\n\v\f\r"]),
    max_size=30,
).map(b"".join)


def assert_equals_brute_force(docs, length, **options):
    input_rows = rows(docs, "doc_id", "text")
    texts = [(text or "").encode() for _, text in input_rows]
    expected, masks = Counter(), compute_byte_repeat_masks(texts, length)
    if "min_words" in options:
        word_masks = corpus.compute_word_repeat_masks(texts, options["min_words"])
        masks = [bytes(map(max, *mask_pair)) for mask_pair in zip(masks, word_masks)]
    for (doc_id, original), text, mask in zip(input_rows, texts, masks):
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        kept_chunks = [text[slice(*run.span())] for run in re.finditer(b"\0+", mask)]
        decoded_text = original and "".join(
            chunk.decode(errors="ignore") for chunk in kept_chunks
        )
        expected[
            doc_id, decoded_text, len(text), sum(mask), b"".join(kept_chunks), spans
        ] += 1

    actual = collect_dicts(remove_repeats(docs, length, **options))
    columns = ("doc_id", "text", "n_bytes", "n_removed", "kept_bytes")
    assert expected == Counter(
        (
            *map(row.get, columns),
            tuple(tuple(span.values()) for span in row["removed_spans"]),
        )
        for row in actual
    )
    return actual


@settings(deadline=None)
@given(letter_docs_strategy, st.integers(1, 12))
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    symbols = np.array([byte + 1 for byte in text] + [0], np.uint64)
    actual = bwt.compute_lcp_array(
        symbols, bwt.build_suffix_array(symbols, limit), 1, limit
    )
    suffixes = sorted(text[i:] for i in range(len(symbols)))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert actual.tolist() == [0, *expected, 0]


@settings(deadline=None, max_examples=300)
@given(st.lists(letter_docs_strategy, min_size=1, max_size=5), st.integers(1, 25))
def test_repeated_byte_ranges_match_brute_force(texts, length):
    masks = [bytearray(len(text)) for text in texts]
    for text_index, start, stop in zip(*bwt.repeated_ranges(texts, length)):
        masks[text_index][start:stop] = b"\1" * (stop - start)
    assert masks == compute_byte_repeat_masks(texts, length)


@settings(deadline=None, max_examples=300)
@given(st.lists(word_docs_strategy, min_size=1, max_size=5), st.integers(2, 6))
def test_repeated_word_ranges_match_brute_force(texts, min_words):
    masks = [bytearray(len(text)) for text in texts]
    for text_index, start, stop in zip(*bwt.repeated_word_ranges(texts, min_words)):
        masks[text_index][start:stop] = b"\1" * (stop - start)
    assert masks == corpus.compute_word_repeat_masks(texts, min_words)


def test_word_index_supports_vocabulary_larger_than_uint16():
    numbers = b" ".join(b"%d" % number for number in range(70_000))
    actual = bwt.repeated_word_ranges([numbers, b"65536 1 2 3"], 3)
    assert np.transpose(actual).tolist() == [[0, 2, 7], [1, 6, 11]]


def test_removes_long_repeats_at_any_position(spark):
    passage = prose(1, 200)
    at_threshold = prose(2, 100)[:400]
    below_threshold = prose(3, 100)[:399]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(4, 3270)} {passage} {prose(5, 30_000)}",
        f"é{passage}é",
        f"ĩ{passage}è",
        *(f"{sep}{at_threshold}{sep}{below_threshold}{sep}" for sep in "<>"),
        f"{prose(6, 100)}#{prose(6, 100)}",
        "a" * 401,
        "b" * 400,
        "cd " * 20_000,
        prose(7, 100)[:300],
        prose(7, 100)[300:],
        prose(7, 100),
        *[(50, prose(8, 100))] * 2,
        (50, f"{passage[:500]}?"),
        (None, f"!{passage[300:]}"),
    ]
    actual = assert_equals_brute_force(
        corpus.with_conflicting_columns(documents(spark, texts)), 400
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_splitting_skewed_byte_anchors_preserves_matches(spark):
    passage = prose(0, 12)
    texts = [
        f"{prose(n % 50, 6)}{passage[: 12 + n % 40]}{prose(-n, 6)}"
        for n in range(1, 120)
    ]
    duplicates = [prose(1000, 20)] * 40 + ["ab" * 200] + [(7, prose(1001, 200))] * 2
    assert_equals_brute_force(documents(spark, texts + duplicates), 32, shard_bytes=300)


def test_removes_fifty_word_repeats_regardless_of_byte_length(spark):
    at_threshold = prose(1, 50)
    below_threshold = prose(2, 49)
    long_passage = prose(3, 200)
    assert len(at_threshold) < 400
    texts = [
        f"one {at_threshold} two {below_threshold} three",
        f"é {at_threshold.replace(' ', chr(10) * 2)}\tè {below_threshold}",
        *EDGE_CASE_TEXTS,
        f"{prose(4, 16_360)} {at_threshold} {prose(5, 100)}",
        *(f"{sep}{long_passage}{sep}" for sep in "<>"),
        f"{prose(6, 50)} # {prose(6, 50)}",
        "a " * 51,
        "b " * 50,
        *(
            " ".join(corpus.words(7, 60)[part])
            for part in (slice(30), slice(30, 60), slice(60))
        ),
        *[(50, prose(8, 55))] * 2,
        (None, " ".join(long_passage.split()[70:125])),
    ]
    actual = assert_equals_brute_force(documents(spark, texts), 400, min_words=50)
    texts_by_id = {row["doc_id"]: row["text"] for row in actual}
    assert (texts_by_id[0], texts_by_id[1]) == (
        f"one  two {below_threshold} three",
        f"é \tè {below_threshold}",
    )


def test_splitting_skewed_word_anchors_preserves_matches(spark):
    passage = corpus.words(0, 30)
    texts = [
        (" ", "\n ")[n % 2].join(
            [prose(n % 50, 6), *passage[: 8 + n % 23], prose(200 + n, 6)]
        )
        for n in range(1, 120)
    ]
    duplicates = [prose(1000, 20)] * 40 + ["ha " * count for count in range(10, 60)]
    assert_equals_brute_force(
        documents(spark, texts + duplicates), 400, shard_bytes=300, min_words=16
    )


def test_rejects_min_words_of_one(spark):
    with pytest.raises(ValueError, match="min_words 2 to"):
        remove_repeats(documents(spark, ["a a"]), min_words=1)


@pytest.mark.parametrize("remove", [remove_repeats, remove_repeated_sentences])
def test_empty_input_returns_no_rows(spark, remove):
    assert rows(remove(documents(spark, [])), "doc_id", "text", "n_removed") == []


def test_span_extends_to_min_words_and_ends_early_at_word_threshold():
    text = ' One two. Three!\n"Four?" Five. v1.2 is six seven eight nine. Ten。End'.encode()
    spans = SpanRule(sentences=2, min_words=3, enough_words=6).spans(text)
    assert [(text[start:stop], words) for start, stop, words in spans] == [
        (b"One two. Three!\n", b"one two. three!"),
        (b'One two. Three!\n"Four?" ', b'one two. three! "four?"'),
        (b'Three!\n"Four?" Five. ', b'three! "four?" five.'),
        (b'"Four?" Five. v1.2 is six seven eight nine. ', text[17:60].lower()),
        (b"Five. v1.2 is six seven eight nine. ", text[25:60].lower()),
        (b"v1.2 is six seven eight nine. ", text[31:60]),
        ("v1.2 is six seven eight nine. Ten。".encode(), text[31:67].lower()),
        (
            "v1.2 is six seven eight nine. Ten。End".encode(),
            text[31:67].lower() + b" end",
        ),
    ]


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 45), max_size=6)] * 3)
def test_spans_cover_long_passages_regardless_of_context(
    prefix_lengths, passage_lengths, suffix_lengths
):
    prefix, passage, suffix = (
        b"".join(b"word " * (n_words - 1) + b"end. " for n_words in sentence_lengths)
        for sentence_lengths in (prefix_lengths, passage_lengths, suffix_lengths)
    )
    passage_range = range(len(prefix), len(prefix + passage))
    covered_bytes = set()
    for start, stop, _ in SpanRule().spans(prefix + passage + suffix):
        if start in passage_range and stop - 1 in passage_range:
            covered_bytes.update(range(start, stop))
    is_long_enough = sum(passage_lengths) >= (20 if len(passage_lengths) >= 3 else 40)
    assert covered_bytes == set(passage_range if is_long_enough else ())


def test_removes_sentences_covered_by_previously_seen_span(spark):
    def make_text(seeds):
        return "".join(f"{prose(seed, 8)}. " for seed in seeds)

    rng = np.random.default_rng(0)
    seeds_by_doc = [rng.integers(7, size=rng.integers(12)).tolist() for _ in range(60)]
    seeds_by_doc += [seeds_by_doc[5], list(range(100, 6000)) + [100, 101, 102]]
    seen, expected = set(), []
    for sentence_seeds in seeds_by_doc:
        removed = set()
        for i, span in enumerate(
            zip(sentence_seeds, sentence_seeds[1:], sentence_seeds[2:])
        ):
            removed |= {i, i + 1, i + 2} if span in seen else set()
            seen.add(span)
        expected.append(
            make_text(seed for i, seed in enumerate(sentence_seeds) if i not in removed)
        )

    docs = documents(spark, [*map(make_text, seeds_by_doc), *EDGE_CASE_TEXTS])
    actual = collect_dicts(
        remove_repeated_sentences(corpus.with_conflicting_columns(docs))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == dict(
        enumerate(expected + EDGE_CASE_TEXTS)
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_removes_short_final_sentence_of_repeated_passage(spark):
    passage = f"{prose(0, 45)}. {prose(1, 8)}. "
    unique_texts = [f"{prose(seed, 12)}. " for seed in range(2, 6)]
    texts = [
        unique_texts[0] + passage + unique_texts[1],
        unique_texts[2] + passage + unique_texts[3],
    ]
    actual = rows(remove_repeated_sentences(documents(spark, texts)), "doc_id", "text")
    assert actual == [(0, texts[0]), (1, unique_texts[2] + unique_texts[3])]


def test_sentence_deduplication_keeps_tied_ids_and_orders_null_ids_last(spark):
    passage = prose(0, 60)
    uppercase_variant = passage.upper().replace(" ", "  ")
    docs = documents(
        spark, [(None, passage), (3, passage), (3, passage), (4, uppercase_variant)]
    )
    actual = rows(remove_repeated_sentences(docs), "doc_id", "text")
    assert actual == [(None, ""), (3, passage), (3, passage), (4, "")]

"""Synthetic documents and reference implementations shared by the corpus tests."""

import re
from collections import Counter
from random import Random

from skyledger.llm.stored_models import load_model, save_model
from tests.helpers import make_dataframe

# Edge-case inputs that commonly break text operators.
EDGE_CASE_TEXTS = [None, "", " \n\t", "x", "\0\0", "Ї😀 é", "1 2 3"]

# Column names that collide with the operators' internal columns or need escaping in SQL.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "row_hash",
    "bytes",
    "cuts",
    "position",
    "words",
    "draw",
    "a.b `c`",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(seed, count, syllables=_SYLLABLES):
    rng = Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, count, syllables=_SYLLABLES):
    return " ".join(words(seed, count, syllables))


def documents(spark, texts):
    """Create a three-partition DataFrame from texts (numbered from 0) or (id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_dataframe(spark, "doc_id long, text string", pairs).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def round_trip_model(spark, model, folder):
    save_model(spark, model, folder / "model.npz")
    return load_model(spark, folder / "model.npz")


def compute_byte_repeat_masks(texts, length):
    """Return a byte mask per text, set to 1 within repeated substrings of `length` bytes."""
    offsets_by_text = [range(len(text) - length + 1) for text in texts]
    counts = Counter(
        text[i : i + length]
        for text, offsets in zip(texts, offsets_by_text)
        for i in offsets
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, offsets, mask in zip(texts, offsets_by_text, masks):
        for i in offsets:
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
    return masks


def compute_word_repeat_masks(texts, ngram_size):
    """Return a byte mask per text, set to 1 across the full span of each repeated word n-gram."""
    spans_by_ngram = {}
    for text_index, text in enumerate(texts):
        tokens = list(re.finditer(rb"\S+", text))
        for i in range(len(tokens) - ngram_size + 1):
            ngram = tokens[i : i + ngram_size]
            span = (text_index, ngram[0].start(), ngram[-1].end())
            spans_by_ngram.setdefault(
                b" ".join(token[0] for token in ngram), []
            ).append(span)
    masks = [bytearray(len(text)) for text in texts]
    for spans in spans_by_ngram.values():
        for text_index, start, stop in spans if len(spans) > 1 else ():
            masks[text_index][start:stop] = b"\1" * (stop - start)
    return masks


def label_connected_components(num_nodes, has_edge):
    """Label nodes 0 to `num_nodes - 1` with the smallest node ID in their connected component."""
    labels = list(range(num_nodes))
    for b in range(num_nodes):
        for a in range(b):
            if labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels

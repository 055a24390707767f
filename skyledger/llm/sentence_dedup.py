"""Sentence span deduplication within and across documents, keeping the first occurrence."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from skyledger.llm.batches import values
from skyledger.llm.cutting import remove_ranges
from skyledger.llm.rows import ROW_KEY, pack_with_row_key, cleanup_shuffle_files, utf8
from skyledger.operators.skew import with_group_aggregates
from skyledger.scratch import materialize

# A sentence ends at a line break, a CJK terminator, or an ASCII terminator followed by optional
# closing quotes or brackets and then whitespace. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    """(?:[.!?](?:["')\\]]|”|’|»)*\\s|\\n|。|！|？)\\s*""".encode()
)

_SPAN_SCHEMA = "row_id bigint, row_hash bigint, start int, stop int, high bigint, low int, again boolean"
_DIGEST = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
TEXT_BATCH_SIZE = 500


@dataclass(frozen=True)
class SpanRule:
    """Length limits for the span that starts at each sentence.

    A span normally contains `sentences` sentences. It is extended until it has `min_words` words,
    because runs of very short sentences repeat by chance, and ends early at `enough_words`.

    If no such span ends at a sentence, the shortest valid span ending there is added. This ensures
    that any duplicate run of sentences long enough for one span is fully covered.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and 1 <= min_words <= enough_words"
            )

    def spans(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield each span's start and stop offsets and its ASCII-lowercased, space-joined words."""
        boundaries = [len(text) - len(text.lstrip())]
        boundaries += [
            match.end() for match in _SENTENCE_END.finditer(text, boundaries[0])
        ]
        if boundaries[-1] < len(text):
            boundaries.append(len(text))
        lowercased = text.lower()
        sentences = [
            b" ".join(lowercased[start:stop].split())
            for start, stop in pairwise(boundaries)
        ]
        word_offsets = [
            0,
            *accumulate(sentence.count(b" ") + 1 for sentence in sentences),
        ]
        span_ends = []
        for first, word_offset in enumerate(word_offsets):
            default_end = max(
                first + self.sentences,
                bisect_left(word_offsets, word_offset + self.min_words),
            )
            span_ends.append(
                min(
                    default_end,
                    bisect_left(word_offsets, word_offset + self.enough_words),
                )
            )
        for first, (current_end, next_end) in enumerate(pairwise(span_ends)):
            for end in range(
                current_end, min(max(next_end, current_end + 1), len(boundaries))
            ):
                yield boundaries[first], boundaries[end], b" ".join(
                    sentences[first:end]
                )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence covered by a span that duplicates an earlier span.

    Spans are taken from the original input and ordered by `doc_id`, then by position. They are
    compared by a 96-bit hash of their words, with ASCII case and whitespace normalised. See
    `remove_ranges` for the output columns. Null, empty and short texts are unchanged. Rows with
    the same id, such as duplicate rows, are not deduplicated against each other.
    """
    texts = pack_with_row_key(docs).selectExpr(*ROW_KEY, f"{utf8('row.text')} AS bytes")
    spans = materialize(
        texts.mapInArrow(partial(_iter_span_batches, rule=rule), _SPAN_SCHEMA)
    )
    # Duplicates within a text are already flagged, so each span is shuffled at most once per text.
    spans_with_first_id = with_group_aggregates(
        spans.filter("NOT again"), ["high", "low"], first_id="min(row_id)"
    )
    range_columns = [*ROW_KEY, "start", "stop"]
    cross_doc_duplicates = materialize(
        spans_with_first_id.filter("row_id > first_id").select(*range_columns)
    )
    cleanup_shuffle_files(docs.sparkSession)
    return remove_ranges(
        docs,
        cross_doc_duplicates.unionByName(spans.filter("again").select(*range_columns)),
    )


def _iter_span_batches(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, TEXT_BATCH_SIZE):
            texts = batch.slice(offset, TEXT_BATCH_SIZE)
            spans = []
            for row_index, text in enumerate(values(texts["bytes"])):
                first_start_by_digest: dict[bytes, int] = {}
                for start, stop, words in rule.spans(text):
                    digest = xxh3_128_digest(words)
                    is_duplicate = (
                        first_start_by_digest.setdefault(digest, start) < start
                    )
                    spans.append((row_index, start, stop, digest, is_duplicate))
            if spans:
                yield _build_span_batch(texts, *zip(*spans, strict=True))


def _build_span_batch(
    texts: pa.RecordBatch, row_indices, starts, stops, digests, duplicate_flags
) -> pa.RecordBatch:
    keys = texts.select(ROW_KEY).take(pa.array(row_indices))
    hashes = np.frombuffer(b"".join(digests), _DIGEST)
    return pa.record_batch(
        {
            **{key: keys[key] for key in ROW_KEY},
            "start": pa.array(starts, pa.int32()),
            "stop": pa.array(stops, pa.int32()),
            "high": hashes["high"],
            "low": hashes["low"],
            "again": pa.array(duplicate_flags),
        }
    )

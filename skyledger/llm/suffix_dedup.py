"""Exact substring deduplication: remove long byte or word sequences that repeat in a corpus.

A full corpus is too large to index on one machine, so the index is sharded without losing matches.
The *anchor* (minimizer) of a minimum-length substring is the smallest hash among its shorter
substrings, so equal substrings have equal anchors. A *segment* is a run of consecutive substrings
with the same anchor. Segments are partitioned into shards by anchor, and each shard's
Burrows-Wheeler transform identifies the true duplicates. Text whose anchor occurs only once is
never indexed.

Word sequences use the same algorithm, with each word treated as one symbol.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import find_run_starts, values, rebatch_by_key
from skyledger.llm.bwt import (
    MAX_SYMBOLS,
    repeated_ranges,
    repeated_word_ranges,
    find_word_bounds,
)
from skyledger.llm.cutting import remove_ranges
from skyledger.llm.hashing import RollingHash
from skyledger.llm.rows import (
    ROW_KEY,
    pack_with_row_key,
    let,
    cleanup_shuffle_files,
    utf8,
)
from skyledger.operators.columns import union_all, with_columns
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize, materialize_with_metrics

MIN_LENGTH = 400
PASSAGE_WORDS = 50
MAX_MIN_LENGTH = 1 << 16

# An anchor whose segments exceed this size is a hot key, flagged as `crowded`. An index uses about
# 100 bytes of memory per input byte.
SHARD_BYTES = MAX_SYMBOLS // 2

# Small shards are combined into an index of about this size, which fits in the CPU cache.
INDEX_BYTES = 1 << 18
SEGMENT_BATCH_SIZE = 4096

# Number of substrings hashed at a time, which is also the maximum per segment.
SUBSTRING_BATCH_SIZE = 1 << 14

_SEGMENT_KEY = [*ROW_KEY, "start"]
_SEGMENT_COLUMNS = [*_SEGMENT_KEY, "size", "anchor", "digest"]
_SEGMENT_SCHEMA = (
    "row_id bigint, row_hash bigint, start int, size int, anchor bigint, digest bigint, "
    "periodic boolean"
)
_RANGE_SCHEMA = "row_id bigint, row_hash bigint, start int, stop int"


class _ByteSequence:
    """Text represented as a sequence of bytes."""

    shortest = 1
    search = staticmethod(repeated_ranges)

    def __init__(self, text: bytes):
        self.symbols = np.frombuffer(text, np.uint8)

    def in_bytes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, stops


class _WordSequence:
    """Text represented as a sequence of word hashes."""

    shortest = 2
    search = staticmethod(repeated_word_ranges)

    def __init__(self, text: bytes):
        self.symbols = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        self._starts, self._stops = find_word_bounds(text)

    def in_bytes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[starts], self._stops[stops - 1]


_SequenceType = type[_ByteSequence | _WordSequence]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in different documents, but
    never cross a document boundary. All occurrences are removed, including the first. See
    `remove_ranges` for the output columns. Null, empty and short texts are unchanged. Matching
    ignores ids, and duplicate rows are treated like any other duplicate.

    A long passage of short words may not reach `min_length` bytes. If `min_words` is set, every
    duplicate sequence of that many words is also removed, from its first word to its last. Words
    are split on ASCII whitespace, which need not match. Both rules apply to the original input.

    Identical segments are detected by two 64-bit hashes and indexed once, so duplicates add no
    indexing cost. `shard_bytes` limits memory use without affecting the result.
    """
    if min_words is None:
        return remove_ranges(
            docs, _find_duplicate_ranges(docs, _ByteSequence, min_length, shard_bytes)
        )
    passages = _find_duplicate_ranges(docs, _WordSequence, min_words, shard_bytes)
    ranges = passages.unionByName(
        _find_duplicate_ranges(docs, _ByteSequence, min_length, shard_bytes)
    )
    return remove_ranges(docs, _remove_overlaps(ranges))


def count_duplicate_passage_bytes(
    docs: DataFrame, min_words: int = PASSAGE_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Count the bytes in duplicate `min_words`-word passages per row key, as `n_passage_bytes`.

    These are the passages that `remove_repeats` removes when `min_words` is set. Documents with
    no duplicate passages are omitted.
    """
    passages = _remove_overlaps(
        _find_duplicate_ranges(docs, _WordSequence, min_words, shard_bytes)
    )
    return passages.groupBy(*ROW_KEY).agg(
        *named_columns(n_passage_bytes="sum(stop - start)")
    )


def _find_duplicate_ranges(
    docs: DataFrame, unit: _SequenceType, length: int, shard_bytes: int
) -> DataFrame:
    """Return the byte ranges of duplicate substrings of `length` symbols. Ranges may overlap."""
    if (
        not unit.shortest <= length <= MAX_MIN_LENGTH
        or not 1 <= shard_bytes <= SHARD_BYTES
    ):
        raise ValueError(
            f"min_length must be 1 to {MAX_MIN_LENGTH}, min_words 2 to {MAX_MIN_LENGTH}, "
            f"shard_bytes 1 to {SHARD_BYTES}"
        )
    texts = pack_with_row_key(docs).selectExpr(*ROW_KEY, f"{utf8('row.text')} AS bytes")
    anchor_lengths = sorted({max(length // 4, 1), max(length * 7 // 8, 1), length})
    return _find_repeats_by_anchor(texts, unit, length, anchor_lengths, shard_bytes)


def _remove_overlaps(ranges: DataFrame) -> DataFrame:
    """Trim each range to the part not covered by earlier ranges, dropping empty results."""
    preceding_window = (
        f"PARTITION BY {', '.join(ROW_KEY)} ORDER BY start, stop "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    trimmed_start = f"greatest(start, max(stop) OVER ({preceding_window})) AS start"
    return ranges.selectExpr(*ROW_KEY, trimmed_start, "stop").filter("start < stop")


def _find_repeats_by_anchor(
    texts: DataFrame,
    unit: _SequenceType,
    length: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Find the duplicate ranges in `texts`, sharding with the first of `anchor_lengths`.

    The distinct segments of hot anchors are treated as separate texts and recursively
    repartitioned by longer anchors. At the last level an anchor covers the entire substring, so
    only identical segments share one.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    segment_texts = partial(
        _iter_segment_batches, unit=unit, length=length, anchor_length=anchor_length
    )
    segments = materialize(texts.mapInArrow(segment_texts, _SEGMENT_SCHEMA))
    candidates, metrics = materialize_with_metrics(
        _find_candidate_segments(segments, shard_bytes),
        crowded="count_if(crowded AND indexed)",
    )
    cleanup_shuffle_files(texts.sparkSession)
    segments_to_index = materialize(
        _with_segment_bytes(candidates.filter("indexed"), texts)
    )
    cleanup_shuffle_files(texts.sparkSession)

    ranges = [
        candidates.filter("copied").selectExpr(*_SEGMENT_KEY, "start + size AS stop")
    ]
    if metrics["crowded"] and remaining_lengths:
        hot_segments = segments_to_index.filter("crowded")
        segments_to_index = segments_to_index.filter("NOT crowded")
        hot_texts = hot_segments.selectExpr(
            "anchor AS row_id", "digest AS row_hash", "bytes"
        )
        inner_ranges = _find_repeats_by_anchor(
            hot_texts, unit, length, remaining_lengths, shard_bytes
        )
        inner_ranges = inner_ranges.toDF(
            "anchor", "digest", "inner_start", "inner_stop"
        )
        hot_matches = hot_segments.filter("NOT copied").join(
            inner_ranges.hint("merge"), ["anchor", "digest"]
        )
        ranges.append(
            hot_matches.selectExpr(
                *ROW_KEY, "start + inner_start AS start", "start + inner_stop AS stop"
            )
        )
    shards = segments_to_index.select(
        *_SEGMENT_KEY, "size", "anchor", "copied", "bytes"
    )
    shards = shards.repartition("anchor").sortWithinPartitions("anchor")
    search = partial(_search_segment_batches, unit=unit, length=length)
    ranges.append(materialize(shards.mapInArrow(search, _RANGE_SCHEMA)))
    cleanup_shuffle_files(texts.sparkSession)
    return union_all(ranges)


def _find_candidate_segments(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the segments that may contain a duplicate substring, with three flags.

    `copied`: an identical segment exists.
    `indexed`: it represents its duplicates in the index, as its anchor occurs in other contexts.
    `crowded`: its anchor is a hot key whose segments exceed `shard_bytes`.
    """
    anchor_sizes = segments.groupBy("anchor").agg(*named_columns(load="sum(size + 1)"))
    hot_anchors, metrics = materialize_with_metrics(
        anchor_sizes.filter(f"load > {shard_bytes}").select("anchor"),
        anchors="count(*)",
    )
    if not metrics["anchors"]:
        return _flag_segments_by_window(segments)
    hot_anchors = broadcast_if_small(hot_anchors)
    unskewed_segments = _flag_segments_by_window(
        segments.join(hot_anchors, "anchor", "left_anti")
    )
    return unskewed_segments.unionByName(
        _flag_segments_by_count(segments.join(hot_anchors, "anchor", "left_semi"))
    )


def _flag_segments_by_window(segments: DataFrame) -> DataFrame:
    anchor_window = "PARTITION BY anchor ORDER BY digest"
    over_partition = f"OVER ({anchor_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    flagged = with_columns(
        segments,
        follows_copy=f"digest <=> lag(digest) OVER ({anchor_window})",
        precedes_copy=f"digest <=> lead(digest) OVER ({anchor_window})",
        varied=f"min(digest) {over_partition} < max(digest) {over_partition}",
    )
    return flagged.selectExpr(
        *_SEGMENT_COLUMNS,
        "follows_copy OR precedes_copy AS copied",
        "NOT follows_copy AND (varied OR periodic AND NOT precedes_copy) AS indexed",
        "false AS crowded",
    ).filter("copied OR indexed")


def _flag_segments_by_count(segments: DataFrame) -> DataFrame:
    """Flag hot-anchor segments by joining map-side duplicate counts to first occurrences only."""
    first_occurrences = (
        segments.groupBy("anchor", "digest")
        .agg(
            *named_columns(
                copies="count(*)", place=f"min(struct({', '.join(_SEGMENT_KEY)}))"
            )
        )
        .select("place.*", "copies")
    )
    occurrences = segments.select(*_SEGMENT_COLUMNS).distinct()
    return occurrences.join(
        first_occurrences.hint("merge"), _SEGMENT_KEY, "left"
    ).selectExpr(
        *_SEGMENT_COLUMNS,
        "NOT copies <=> 1 AS copied",
        "copies IS NOT NULL AS indexed",
        "true AS crowded",
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    fields = ["start", "size", "anchor", "digest", "copied", "crowded"]
    segments_by_row = segments.groupBy(*ROW_KEY).agg(
        *named_columns(wanted=f"collect_list(struct({', '.join(fields)}))")
    )
    passthrough_fields = ", ".join(f"s.{name} AS {name}" for name in fields)
    struct_expr = (
        f"struct({passthrough_fields}, substring(whole, s.start + 1, s.size) AS bytes)"
    )
    array_expr = let("whole", "bytes", f"transform(wanted, s -> {struct_expr})")
    return texts.join(segments_by_row.hint("merge"), ROW_KEY).selectExpr(
        *ROW_KEY, f"inline({array_expr})"
    )


def _iter_segment_batches(
    batches: Iterable[pa.RecordBatch],
    unit: _SequenceType,
    length: int,
    anchor_length: int,
) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash(SUBSTRING_BATCH_SIZE + length)
    for batch in batches:
        row_indices, segment_chunks = [], []
        for row_index, text in enumerate(map(unit, values(batch["bytes"]))):
            for offset in range(
                0, len(text.symbols) - length + 1, SUBSTRING_BATCH_SIZE
            ):
                chunk = text.symbols[
                    offset : offset + SUBSTRING_BATCH_SIZE + length - 1
                ]
                starts, stops, *other_columns = _split_segments(
                    chunk, length, anchor_length, hasher
                )
                starts, stops = text.in_bytes(starts + offset, stops + offset)
                row_indices.append(row_index)
                segment_chunks.append(
                    (
                        starts.astype(np.int32),
                        (stops - starts).astype(np.int32),
                        *other_columns,
                    )
                )
        if segment_chunks:
            keys = batch.select(ROW_KEY).take(
                np.repeat(row_indices, [len(chunk[0]) for chunk in segment_chunks])
            )
            columns = [
                np.concatenate(column) for column in zip(*segment_chunks, strict=True)
            ]
            yield pa.record_batch(
                [*keys.columns, *columns], names=[*_SEGMENT_COLUMNS, "periodic"]
            )


def _split_segments(
    symbols: np.ndarray, length: int, anchor_length: int, hasher: RollingHash
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, stop, anchor, digest and whether it may repeat internally."""
    hashes = hasher.of_windows(symbols, anchor_length).view(np.int64)
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    # Runs of a single symbol share an anchor at the last level regardless of their length, so
    # that level emits one segment per substring.
    starts = (
        find_run_starts(anchors) if anchor_length < length else np.arange(len(anchors))
    )
    stops = np.append(starts[1:], len(anchors)) + length - 1
    anchors = anchors[starts]
    view = symbols.data
    bounds = zip(starts.tolist(), stops.tolist(), strict=True)
    digests = np.array(
        [xxh3_64_intdigest(view[start:stop]) for start, stop in bounds], np.uint64
    )
    # A substring can repeat within a segment only if the anchor hash occurs at least twice.
    hashes = np.sort(hashes)
    periodic = hashes.searchsorted(anchors, "right") - hashes.searchsorted(anchors) > 1
    return starts, stops, anchors, digests.view(np.int64), periodic


def _sliding_minimum(items: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        items = np.minimum(items[:-step], items[step:])
        current_size += step
    return items


def _search_segment_batches(
    batches: Iterable[pa.RecordBatch], unit: _SequenceType, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges, as source text offsets, for segments with no exact duplicate."""
    for table in rebatch_by_key(batches, "anchor", SEGMENT_BATCH_SIZE):
        shard_starts = find_run_starts(table["anchor"].to_numpy())
        byte_offsets = np.append(0, np.cumsum(table["size"].to_numpy() + 1))[
            shard_starts
        ]
        boundaries = [
            *shard_starts[find_run_starts(byte_offsets // INDEX_BYTES)],
            table.num_rows,
        ]
        for start_row, end_row in zip(boundaries, boundaries[1:], strict=False):
            segments = table.slice(start_row, end_row - start_row)
            segment_indices, starts, stops = unit.search(
                segments["bytes"].to_pylist(), length
            )
            matches = segments.select([*_SEGMENT_KEY, "copied"]).take(segment_indices)
            segment_offsets = matches["start"].to_numpy()
            ranges = {key: matches[key] for key in ROW_KEY} | {
                "start": (segment_offsets + starts).astype(np.int32),
                "stop": (segment_offsets + stops).astype(np.int32),
            }
            yield from pa.table(ranges).filter(
                ~matches["copied"].to_numpy()
            ).to_batches()

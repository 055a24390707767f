"""Benchmark contamination detection using only DataFrame operations.

1. Compute SimHash fingerprints over sliding windows of items and documents, at about the full and
   half length of each item. Item windows start at every word, so documents can use a stride of 6.
2. Split the fingerprints into bit blocks. Two fingerprints within the Hamming radius differ in at
   most one bit of some block, so an equi-join on blocks finds every such pair (Norouzi, Punjani
   and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
3. Verify each candidate against the actual words, using the weighted fraction of the item's
   shingles that the document contains at that position.

Items that share a template have similar windows and would all join with every document containing
it. A prefix filter limits them to documents with one of their rarest shingles, which any match
must contain.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql, literal, named_columns, struct_of
from skyledger.llm.rows import ROW_KEY, pack_with_row_key, let, unpack_rows
from skyledger.llm.window_simhash import WINDOW_BLOCKS, compute_window_fingerprints
from skyledger.operators.columns import union_all, with_columns, with_cached_expressions
from skyledger.operators.joins import MAX_BROADCAST_ROWS
from skyledger.operators.skew import lookup_join, with_group_aggregates
from skyledger.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 7

# Approximate cap on fingerprints per broadcast index (about 200 MB at the default radius). Larger
# benchmarks are searched in multiple passes.
MAX_INDEX_ENTRIES = 8_000_000

# Item shingles are broadcast up to this size; above it, a salted shuffle join is used.
MAX_BROADCAST_BYTES = 32 << 20

# A shingle found in more items than this is treated as template text. Affects performance only.
TEMPLATE_ITEMS = 16

# Candidate offsets are rounded down to a multiple of this many words, and verified with the same
# margin on each side.
SLACK_WORDS = 8

_START = (
    f"int(floor((position - item_position) / {SLACK_WORDS}) * {SLACK_WORDS}) AS start"
)


@dataclass(frozen=True)
class _ScanConfig:
    """Sliding-window settings for items of `min_words` to `max_words` words."""

    min_words: int
    max_words: int
    feature_words: int
    stride: int

    def windows(
        self, texts: DataFrame, key: Sequence[str], words: Sql, sizes: Iterable[int]
    ) -> DataFrame:
        return compute_window_fingerprints(
            texts, key, words, self.feature_words, self.stride, sizes
        )

    def fitting_blocks(self, words: Sql) -> Sql:
        """Return the largest window size that fits in `words` words at any stride alignment."""
        max_blocks = (
            f"({words} - {self.feature_words + self.stride - 2}) DIV {self.stride}"
        )
        window_sizes = ", ".join(map(str, WINDOW_BLOCKS))
        return f"greatest(array_max(filter(array({window_sizes}), k -> k <= {max_blocks})), 1)"


_SCANS = (
    _ScanConfig(min_words=12, max_words=2**31 - 1, feature_words=2, stride=6),
    _ScanConfig(min_words=1, max_words=11, feature_words=1, stride=1),
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    max_index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Add a `contaminated` flag and the `matches` against `benchmark` (`item_id`, `text`).

    Text is tokenized into lowercase runs of letters and digits. Each match has an `item_id` and a
    `similarity`: the weighted fraction of the item's distinct shingles found in one item-sized
    span of the document. Shingles have the IDF weight `ln(1 + items / items with the shingle)`,
    which down-weights shared templates. Verbatim copies of an item are always detected; edited
    copies are detected if a window's fingerprint stays within `radius` bits.

    An item shorter than `shingle_words` is a single shingle. Items with identical words are
    deduplicated to the smallest id, and items with no words never match. Null and empty documents
    are not flagged, and duplicate rows get the same result.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError("shingle_words must be at least 1, and radius 0 to 31")
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0, and at most 1")
    items, item_metrics = materialize_with_metrics(
        _deduplicate_benchmark_items(benchmark),
        items="count(*)",
        bytes="coalesce(sum(octet_length(array_join(words, ' ')) + 8 * size(words)), 0)",
        **{
            f"scan{n}": f"count_if({_is_in_word_count_range(scan)})"
            for n, scan in enumerate(_SCANS)
        },
    )
    texts = pack_with_row_key(docs)
    scans = [
        scan for n, scan in enumerate(_SCANS) if item_metrics[f"scan{n}"]
    ] or _SCANS[:1]
    shingles, template_metrics = materialize_with_metrics(
        _compute_weighted_shingles(items, item_metrics["items"], shingle_words),
        items="count_if(templated)",
    )
    candidate_dfs = []
    if template_metrics["items"]:
        templated = shingles.filter("templated")
        pairs = materialize(
            _prefix_filter_pairs(texts, templated, shingle_words, min_similarity)
        )
        templated_items = items.join(templated.hint("merge"), "item", "left_semi")
        items = items.join(templated.hint("merge"), "item", "left_anti")
        candidate_dfs += [
            _candidates_among(pairs, texts, templated_items, scan, radius)
            for scan in scans
        ]
    candidate_dfs += [
        _find_candidates(texts, items, scan, radius, max_index_entries)
        for scan in scans
    ]
    candidates = (
        union_all(candidate_dfs)
        .groupBy(*ROW_KEY, "item")
        .agg(*named_columns(starts="collect_set(start)"))
    )

    can_broadcast = item_metrics["bytes"] * shingle_words <= MAX_BROADCAST_BYTES
    candidates_by_doc = (
        lookup_join(candidates, shingles, "item", "inner", "true", can_broadcast)
        .groupBy(*ROW_KEY)
        .agg(
            *named_columns(
                suspects="collect_list(struct(item_id, n_words, width, shingles, starts))"
            )
        )
    )
    verified = let(
        "w", _words("row.text"), f"transform(suspects, s -> {_verify_best_match()})"
    )
    matches = f"sort_array(filter({verified}, m -> m.similarity >= {literal(min_similarity)}))"
    scored_docs = with_cached_expressions(
        texts.join(candidates_by_doc.hint("merge"), ROW_KEY, "left"),
        matches=f"if(suspects IS NULL, array(), {matches})",
    )
    return unpack_rows(scored_docs, contaminated="size(matches) > 0", matches="matches")


def _words(text: Sql) -> Sql:
    word_pattern = literal(r"[\p{L}\p{M}\p{N}]+")
    return f"regexp_extract_all(lower(coalesce({text}, '')), {word_pattern}, 0)"


def _build_shingles(first: Sql, stop: Sql, width: Sql) -> Sql:
    """Build the shingles of word array `w` from `first` up to `stop`, clipped to its bounds.

    Avoids `slice`, which inside a lambda would copy all of `w` for every shingle.
    """
    shingle = f"array_join(transform(sequence(i, i + {width} - 1), k -> w[k]), ' ')"
    starts = f"filter(sequence({first}, {stop} - {width}), i -> i >= 0 AND i + {width} <= size(w))"
    return f"transform({starts}, i -> {shingle})"


def _is_in_word_count_range(scan: _ScanConfig) -> Sql:
    return f"size(words) >= {scan.min_words} AND size(words) <= {scan.max_words}"


def _deduplicate_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct non-empty `words` with its smallest `item_id` and surrogate key `item`."""
    distinct = benchmark.groupBy(*named_columns(words=_words("text"))).agg(
        *named_columns(item_id="min(item_id)")
    )
    return with_columns(
        distinct.filter("size(words) > 0"), item="monotonically_increasing_id()"
    )


def _compute_weighted_shingles(
    items: DataFrame, item_count: int, shingle_words: int
) -> DataFrame:
    """Group each item's distinct `shingles` by IDF `weight`, and flag `templated` items."""
    sized_items = with_columns(
        items, n_words="size(words)", width=f"least(size(words), {shingle_words})"
    )
    item_columns = ["item", "item_id", "n_words", "width"]
    distinct_shingles = let(
        "w", "words", f"array_distinct({_build_shingles('0', 'n_words', 'width')})"
    )
    item_shingles = sized_items.selectExpr(
        *item_columns, f"explode({distinct_shingles}) AS shingle"
    )
    return (
        with_group_aggregates(item_shingles, ["shingle"], holders="count(*)")
        .groupBy(
            *item_columns, *named_columns(weight=f"ln(1 + {item_count} / holders)")
        )
        .agg(*named_columns(members="collect_list(shingle)", holders="max(holders)"))
        .groupBy(*item_columns)
        .agg(
            *named_columns(
                shingles="sort_array(collect_list(struct(weight, members)))",
                templated=f"max(holders) > {TEMPLATE_ITEMS}",
            )
        )
    )


def _prefix_filter_pairs(
    texts: DataFrame, shingles: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return the (row key, `item`) pairs where the text contains one of the item's prefix shingles.

    The prefix has enough of the highest-weight shingles that the rest cannot reach `min_similarity`.
    """
    exploded = shingles.selectExpr("item", "inline(shingles)")
    exploded = exploded.selectExpr("item", "weight", "explode(members) AS shingle")
    sum_over_item = "sum(weight) OVER (PARTITION BY item"
    cumulative = with_columns(
        exploded, share=f"{sum_over_item} ORDER BY weight, shingle) / {sum_over_item})"
    )
    # The rounding tolerance can only add shingles to the prefix.
    prefix_shingles = cumulative.filter(f"share >= {literal(min_similarity)} - 1E-9")
    prefix_shingles, metrics = materialize_with_metrics(
        prefix_shingles.selectExpr("item", "xxhash64(shingle) AS shingle"),
        count="count(*)",
    )
    shingle = f"concat_ws(' ', {', '.join(f'w[at + {n}]' for n in range(width))})"
    starts = f"if(size(w) >= {width}, sequence(0, size(w) - {width}), NULL)"
    doc_shingles = (
        texts.selectExpr(*ROW_KEY, f"{_words('row.text')} AS w")
        .selectExpr("*", f"explode({starts}) AS at")
        .selectExpr(*ROW_KEY, f"xxhash64({shingle}) AS shingle")
    )
    can_broadcast = metrics["count"] <= MAX_BROADCAST_ROWS
    joined = lookup_join(
        doc_shingles, prefix_shingles, "shingle", "inner", "true", can_broadcast
    )
    return joined.select(*ROW_KEY, "item").distinct()


def _verify_best_match() -> Sql:
    """Score candidate `s` against the words `w`, taking the best of its start offsets."""

    def sum_weights(members: Sql) -> Sql:
        return f"aggregate(s.shingles, 0D, (total, g) -> total + g.weight * size({members}))"

    span_shingles = _build_shingles(
        f"at - {SLACK_WORDS}", f"at + s.n_words + {2 * SLACK_WORDS}", "s.width"
    )
    matched_weight = let(
        "held", span_shingles, sum_weights("array_intersect(g.members, held)")
    )
    best_weight = f"array_max(transform(s.starts, at -> {matched_weight}))"
    similarity = f"round({best_weight} / {sum_weights('g.members')}, 12)"
    return struct_of(item_id="s.item_id", similarity=similarity)


def _find_candidates(
    texts: DataFrame,
    items: DataFrame,
    scan: _ScanConfig,
    radius: int,
    max_index_entries: int,
) -> DataFrame:
    """Return (row key, `item`) pairs with similar windows, and the item's estimated `start` word."""
    item_windows = _build_item_windows(
        items.filter(_is_in_word_count_range(scan)), scan
    )
    item_windows, metrics = materialize_with_metrics(
        item_windows, count="count(*)", sizes="collect_set(blocks)"
    )
    sizes = metrics["sizes"] or WINDOW_BLOCKS[-1:]
    doc_windows = scan.windows(
        texts.select(*ROW_KEY, "row.text"), ROW_KEY, _words("text"), sizes
    )

    index_blocks = len(_build_block_keys(radius))
    flip_in_index = metrics["count"] * (index_blocks + 64) <= 2 * max_index_entries
    num_entries = metrics["count"] * (index_blocks + 64 * flip_in_index)
    num_passes = max(math.ceil(num_entries / max_index_entries), 1)
    shards = (
        item_windows.filter(f"pmod(window, {num_passes}) = {i}")
        for i in range(num_passes)
    )
    hits = union_all(
        materialize(find_similar_windows(doc_windows, shard, radius, flip_in_index))
        for shard in shards
    )
    item_lookup = item_windows.select("window", "item", "item_position")
    can_broadcast = metrics["count"] <= MAX_BROADCAST_ROWS
    candidates = lookup_join(
        hits, item_lookup, "window", "inner", "true", can_broadcast
    )
    return candidates.selectExpr(*ROW_KEY, "item", _START)


def _candidates_among(
    pairs: DataFrame, texts: DataFrame, items: DataFrame, scan: _ScanConfig, radius: int
) -> DataFrame:
    """Find candidates as in `_find_candidates`, restricted to the given (row key, `item`) pairs."""
    item_windows, metrics = materialize_with_metrics(
        _build_item_windows(items.filter(_is_in_word_count_range(scan)), scan),
        count="count(*)",
        sizes="collect_set(blocks)",
    )
    texts = texts.select(*ROW_KEY, "row.text").join(
        pairs.hint("merge"), ROW_KEY, "left_semi"
    )
    doc_windows = scan.windows(
        texts, ROW_KEY, _words("text"), metrics["sizes"] or WINDOW_BLOCKS[-1:]
    )
    candidates = lookup_join(
        doc_windows.join(pairs.hint("merge"), ROW_KEY),
        item_windows.withColumnsRenamed(
            {"blocks": "item_blocks", "fingerprint": "other"}
        ),
        "item",
        "inner",
        f"blocks = item_blocks AND bit_count(fingerprint ^ other) <= {radius}",
        metrics["count"] <= MAX_BROADCAST_ROWS,
    )
    return candidates.selectExpr(*ROW_KEY, "item", _START)


def _build_item_windows(items: DataFrame, scan: _ScanConfig) -> DataFrame:
    """Build full- and half-size item windows at every word. Equal windows share a `window` id."""
    shifted = items.selectExpr(
        "item",
        "words",
        f"{scan.fitting_blocks('size(words)')} AS whole",
        f"{scan.fitting_blocks('(size(words) DIV 2)')} AS half",
        f"explode(sequence(0, {scan.stride - 1})) AS origin",
    )
    suffix = "slice(words, origin + 1, size(words))"
    windows = scan.windows(
        shifted, ["item", "whole", "half", "origin"], suffix, WINDOW_BLOCKS
    )
    # Skip half-size windows for short items: such short phrases are too common to be selective.
    size_filter = (
        "blocks = whole OR blocks = half" if scan.stride > 1 else "blocks = whole"
    )
    return windows.filter(size_filter).selectExpr(
        "item",
        "origin + position AS item_position",
        "blocks",
        "fingerprint",
        "xxhash64(blocks, fingerprint) AS window",
    )


def _build_block_keys(radius: int) -> list[tuple[Sql, int]]:
    """Return each fingerprint block's join key and the number of low bits the block occupies.

    With more than `radius / 2` blocks, some block contains at most one of the differing bits.
    """
    num_blocks = max(radius // 2 + 1, 2)
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    max_width = math.ceil(64 / num_blocks)
    keys = []
    for block, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        bits = f"shiftright(fingerprint, {low}) & {(1 << (high - low)) - 1}L"
        keys.append(
            (
                f"(shiftleft(blocks * {num_blocks}L + {block}, {max_width}) | {bits})",
                high - low,
            )
        )
    return keys


def find_similar_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    radius: int,
    flip_in_index: bool = True,
) -> DataFrame:
    """Join document and item windows with equal `blocks` and a `fingerprint` within `radius` bits.

    A pair is returned once per matching block. The item windows are broadcast as an index. One
    side must also be expanded with every single-bit flip of its keys: the index, which is faster,
    or the document windows, which keeps the index of a large benchmark many times smaller.
    """
    exact_keys, flip_masks = [], []
    for key, width in _build_block_keys(radius):
        exact_keys.append(key)
        flip_masks.append(
            f"array({', '.join(f'{1 << bit >> 1}L' for bit in range(width + 1))})"
        )

    def with_join_keys(df: DataFrame, include_flips: bool) -> DataFrame:
        df = df.selectExpr(
            "*", f"posexplode(array({', '.join(exact_keys)})) AS (key_no, key)"
        )
        if include_flips:
            df = with_columns(
                df, flip=f"explode(array({', '.join(flip_masks)})[key_no])"
            )
            df = df.withColumn("key", F.expr("key ^ flip"))
        return df

    probes = with_join_keys(doc_windows, not flip_in_index)
    index = with_join_keys(item_windows, flip_in_index).groupBy("key")
    index = index.agg(*named_columns(listed="collect_set(fingerprint)"))
    joined = with_columns(
        probes.join(F.broadcast(index), "key"), other="explode(listed)"
    )
    return joined.filter(f"bit_count(fingerprint ^ other) <= {radius}").selectExpr(
        *doc_windows.drop("blocks", "fingerprint").columns,
        "xxhash64(blocks, other) AS window",
    )

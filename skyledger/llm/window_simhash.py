"""SimHash fingerprints over sliding word windows, in pure Spark SQL.

A fingerprint needs 64 vote counters. Eight 6-bit counters are packed into one number, a *lane*,
so a single addition updates all eight. Each row holds the votes for a *block* of a few features,
and a window frame sums the rows in each window.

Lanes are stored as doubles, which represent their 48 bits exactly. Spark adds doubles many times
faster than integers, which it checks for overflow.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, explode_structs, struct_of
from skyledger.operators.columns import with_columns
from skyledger.operators.ranking import top_per_group

# Supported window sizes, in blocks. With six features per block, the counts fit in six bits.
WINDOW_BLOCKS = (1, 2, 3, 5, 7, 10)

_COUNT_BITS = 6
_LANES = range(8)
_COUNTER_LSB_MASK = sum(1 << _COUNT_BITS * counter for counter in range(8))


def compute_window_fingerprints(
    texts: DataFrame,
    key_cols: Sequence[str],
    words: Sql,
    ngram_size: int,
    features_per_block: int,
    window_sizes: Iterable[int],
) -> DataFrame:
    """Fingerprint windows of each size, starting at every block of each text's `words`.

    A feature is an n-gram of `ngram_size` words. Input rows are deduplicated on `key_cols`. Each
    output row has the key columns, the window size in `blocks`, the `position` of its first word,
    and its `fingerprint`, in which a bit is set if more than half of the features vote for it.
    """
    window_sizes = sorted(window_sizes)
    frame = f"PARTITION BY {', '.join(key_cols)} ORDER BY position ROWS BETWEEN CURRENT ROW AND"
    window_votes = _count_block_votes(
        texts, key_cols, words, ngram_size, features_per_block
    ).selectExpr(
        *key_cols,
        "position",
        "room",
        *(
            f"sum(lane{lane}) OVER ({frame} {size - 1} FOLLOWING) AS lane{lane}_of_{size}"
            for size in window_sizes
            for lane in _LANES
        ),
    )
    windows_expr = explode_structs(
        struct_of(
            blocks=str(size),
            # Adding this bias sets a counter's top bit exactly when it has a strict majority.
            bias=f"{(31 - size * features_per_block // 2) * _COUNTER_LSB_MASK}D",
            **{f"lane{lane}": f"lane{lane}_of_{size}" for lane in _LANES},
        )
        for size in window_sizes
    )
    full_windows = window_votes.selectExpr(
        *key_cols, "position", "room", windows_expr
    ).filter("blocks <= room")
    majority_bits = {
        f"won{lane}": f"shiftright(bigint(lane{lane} + bias), {_COUNT_BITS - 1}) & {_COUNTER_LSB_MASK}L"
        for lane in _LANES
    }
    return with_columns(full_windows, **majority_bits).selectExpr(
        *key_cols,
        "blocks",
        "position",
        f"{' | '.join(map(_pack_lane_bits, _LANES))} AS fingerprint",
    )


def _count_block_votes(
    texts: DataFrame,
    key_cols: Sequence[str],
    words: Sql,
    ngram_size: int,
    features_per_block: int,
) -> DataFrame:
    """Return each block's `position`, lanes and `room` (blocks left in its text, inclusive)."""
    # Repartition before exploding into blocks, so the window functions need no extra shuffle.
    deduplicated = top_per_group(texts.repartition(*key_cols), key_cols, key_cols[0], 1)
    block_count = f"int((size(words) - {ngram_size - 1}) DIV {features_per_block})"
    blocks = (
        deduplicated.selectExpr(*key_cols, f"{words} AS words")
        .selectExpr(
            "*",
            f"posexplode(if({block_count} > 0, sequence({block_count}, 1), NULL)) AS (block, room)",
        )
        .selectExpr("*", f"block * {features_per_block} AS position")
    )
    offsets = range(features_per_block)
    ngrams = [
        ", ".join(f"words[position + {n + m}]" for m in range(ngram_size))
        for n in offsets
    ]
    hashed = with_columns(
        blocks, **{f"hash{n}": f"xxhash64({ngrams[n]})" for n in offsets}
    )
    hashed = with_columns(
        hashed, **{f"rehash{n}": f"xxhash64(hash{n})" for n in offsets}
    )

    def sum_lane_votes(lane: int) -> Sql:
        # One hash only has enough bits for six lanes.
        source, shift = (
            ("hash", lane) if lane < _COUNT_BITS else ("rehash", lane - _COUNT_BITS)
        )
        terms = (
            f"double(shiftright({source}{n}, {shift}) & {_COUNTER_LSB_MASK}L)"
            for n in offsets
        )
        return f"{' + '.join(terms)} AS lane{lane}"

    return hashed.selectExpr(
        *key_cols, "position", "room", *map(sum_lane_votes, _LANES)
    )


def _pack_lane_bits(lane: int) -> Sql:
    """Pack a lane into the fingerprint: lanes 0-5 share the low 48 bits, and 6-7 the top 16."""
    majority_col = f"won{lane}"
    if lane < _COUNT_BITS:
        return f"shiftleft({majority_col}, {lane})"
    folded = f"({majority_col} | shiftright({majority_col}, 16) | shiftright({majority_col}, 32)) & 65535"
    return f"shiftleft({folded}, {48 + lane - _COUNT_BITS})"

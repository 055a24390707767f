"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import values
from skyledger.llm.graph import find_connected_components
from skyledger.llm.gray_index import CELL_ROWS, find_near_duplicate_links
from skyledger.llm.rows import ROW_KEY, pack_with_row_key, unpack_rows, utf8
from skyledger.operators.ranking import top_per_group
from skyledger.operators.skew import salted_join, with_group_aggregates
from skyledger.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Small enough that a batch's per-bit counts cannot overflow 16-bit counters.
SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash (bitwise majority of the shingles' XXH64 hashes) as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time, and
    tied bits are 0. A text with too few words forms one shingle; with no words, the result is 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, bigint `fingerprint` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is
    the smallest id in the connected component, or null if all its ids are null. Null and blank
    texts have fingerprint 0 and are linked as usual. `cell_rows` limits memory use without
    affecting the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(_cluster_fingerprints(fingerprints, max_distance, cell_rows))
    components = with_group_aggregates(
        clusters, ["root"], component_id="min(first.doc_id)"
    )
    doc_fingerprints = fingerprints.select("doc_id", "fingerprint")
    return salted_join(
        doc_fingerprints,
        components.select("fingerprint", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `near_duplicate_groups`.

    Ties are broken by the smallest text hash. If that row has exact duplicates, one is kept.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, cell_rows
    )
    canonical_keys = (
        clusters.groupBy("root")
        .agg(*named_columns(first="min(first)"))
        .select("first.*")
    )
    canonical_rows = pack_with_row_key(docs).join(
        canonical_keys.hint("merge"), ROW_KEY, "left_semi"
    )
    return unpack_rows(top_per_group(canonical_rows, ROW_KEY, "row_id", 1))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("bigint")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in values(texts)], pa.int64()
        )

    fingerprint_column = fingerprint_texts(F.expr(utf8("row.text"))).alias(
        "fingerprint"
    )
    return materialize(
        pack_with_row_key(docs).select(*ROW_KEY, "row.doc_id", fingerprint_column)
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its `first` row and its cluster's minimum as `root`."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be 0 to 31")
    first_rows = fingerprints.groupBy("fingerprint").agg(
        *named_columns(first="min(struct(row_id, row_hash, doc_id))")
    )
    distinct, metrics = materialize_with_metrics(first_rows, fingerprints="count(*)")
    components = find_connected_components(
        find_near_duplicate_links(
            distinct, metrics["fingerprints"], max_distance, cell_rows
        )
    )
    joined = distinct.join(
        components.hint("merge"), F.expr("fingerprint = node"), "left"
    )
    return joined.selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )

"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index.

Fingerprints with neighbouring Gray ranks share most of their leading bits. Each index node stores
the bits common to all its members as a mask and a pattern. If two nodes' patterns already differ
in too many bits, all pairs below them are pruned. The index follows Tang
et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import rebatch_by_key
from skyledger.llm.graph import union_edges
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.ranking import with_global_rank
from skyledger.scratch import materialize, materialize_with_metrics

# Cells with more fingerprints than this are split into tiles of this size.
CELL_ROWS = 8192

FINGERPRINTS_AT_ONCE = 1 << 15
NODE_PAIRS_AT_ONCE = 1 << 16

# Nodes above the tile level have a fanout of 2^5.
UPPER_FANOUT_BITS = 5


def find_near_duplicate_links(
    fingerprints: DataFrame, count: int, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as the close pairs.

    `fingerprints` has `count` distinct values of the bigint `fingerprint`. They are bucketed into
    cells so that every pair within `max_distance` bits shares a cell. A task emits at most one
    edge per fingerprint, regardless of how many pairs it finds.
    """
    masks = _build_cell_masks(count, max_distance, cell_rows)
    keys = ", ".join(f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks)
    cells = fingerprints.selectExpr(f"explode(array({keys})) AS cell", "fingerprint")
    if count > cell_rows:
        cells = _split_oversized_cells(cells, max_distance, cell_rows)
    sorted_cells = _with_gray_rank(cells.repartition("cell")).sortWithinPartitions(
        "cell", "gray_rank"
    )
    build_links = partial(_build_spanning_links, max_distance=max_distance)
    return sorted_cells.drop("gray_rank").mapInArrow(
        build_links, "node bigint, root bigint"
    )


def _build_cell_masks(count: int, max_distance: int, cell_rows: int) -> list[int]:
    """Build signed bit masks such that close fingerprints are equal under at least one.

    With `max_distance + n` bit blocks, a close pair matches on at least `n`. Larger inputs use a
    larger `n`, up to 3, to keep the typical cell small.
    """
    for num_matching in (1, 2, 3):
        num_blocks = max_distance + num_matching
        if count >> (64 // num_blocks * num_matching) <= cell_rows // 2:
            break
    bounds = [1 << (64 * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in zip(bounds, bounds[1:], strict=False)]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, num_matching)
    ]


def _with_gray_rank(rows: DataFrame) -> DataFrame:
    """Add `gray_rank`, where each bit is the XOR of that fingerprint bit and all higher bits."""
    rows = rows.withColumn("gray_rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        rows = rows.withColumn("gray_rank", prefix_xor)
    return rows


def _split_oversized_cells(
    cells: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Replace each oversized cell with one cell per tile pair that may contain a close pair."""
    oversized, metrics = materialize_with_metrics(
        cells.groupBy("cell").count().filter(f"count > {cell_rows}"), rows="sum(count)"
    )
    if not metrics["rows"]:
        return cells
    oversized = broadcast_if_small(oversized.select("cell"))
    members = _with_gray_rank(cells.join(oversized, "cell", "left_semi"))
    tiled = with_global_rank(members, ["cell", "gray_rank"], "place").selectExpr(
        "cell", f"(place - 1) DIV {cell_rows} AS tile", "fingerprint"
    )
    tile_assignments = _find_candidate_tile_pairs(
        tiled, metrics["rows"] // cell_rows, max_distance
    ).selectExpr(
        "cell",
        "explode(array_distinct(array(a, b))) AS tile",
        "xxhash64(cell, a, b) AS pair",
    )
    replicated = tiled.join(tile_assignments.hint("merge"), ["cell", "tile"])
    small_cells = cells.join(oversized, "cell", "left_anti")
    return small_cells.unionByName(replicated.selectExpr("pair AS cell", "fingerprint"))


def _find_candidate_tile_pairs(
    tiled: DataFrame, last_tile: int, max_distance: int
) -> DataFrame:
    """Traverse the index top-down with joins and return the unpruned tile pairs `a` <= `b`."""
    tiles = materialize(
        tiled.groupBy("cell", "tile").agg(
            *named_columns(ones="bit_and(fingerprint)", zeros="bit_and(~fingerprint)")
        )
    )
    min_distance = "bit_count(a_ones & b_zeros | a_zeros & b_ones)"
    pairs = tiles.selectExpr("cell", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, last_tile.bit_length(), UPPER_FANOUT_BITS)):
        nodes = tiles.groupBy(
            "cell", *named_columns(node=f"shiftright(tile, {shift})")
        ).agg(*named_columns(ones="bit_and(ones)", zeros="bit_and(zeros)"))
        for side in "ab":
            children = nodes.selectExpr(
                "cell",
                f"shiftright(node, {UPPER_FANOUT_BITS}) AS {side}",
                *(f"{name} AS {side}_{name}" for name in ("node", "ones", "zeros")),
            )
            pairs = pairs.join(children, ["cell", side])
        candidates = pairs.filter(
            f"a_node <= b_node AND {min_distance} <= {max_distance}"
        )
        pairs = candidates.selectExpr("cell", "a_node AS a", "b_node AS b")
    return pairs


class _Level(NamedTuple):
    """One index level, holding each node's common bits and the range of cells it covers."""

    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray

    def parents(self) -> "_Level":
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            mask,
            self.pattern[left] & mask,
            self.first_cell[left],
            self.last_cell[right],
        )


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices `a` < `b` of all close pairs within each cell, in bounded chunks.

    The fingerprints must be sorted by cell and Gray rank.
    """
    bits = fingerprints.view(np.uint64)
    levels = [_Level(~np.zeros_like(bits), bits, cells, cells)]
    while len(levels[-1].mask) > 1:
        levels.append(levels[-1].parents())

    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        if not height:
            yield a[a < b], b[a < b]
            continue
        mask, pattern, first_cell, last_cell = levels[height - 1]
        a = (2 * a + [[0], [0], [1], [1]]).ravel()
        b = (2 * b + [[0], [1], [0], [1]]).ravel()
        valid = np.flatnonzero((a <= b) & (b < len(mask)))
        a, b = a[valid], b[valid]
        min_distance = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
        candidates = np.flatnonzero(
            (min_distance <= max_distance) & (last_cell[a] >= first_cell[b])
        )
        for start in range(0, len(candidates), NODE_PAIRS_AT_ONCE):
            chunk = candidates[start : start + NODE_PAIRS_AT_ONCE]
            stack.append((height - 1, a[chunk], b[chunk]))


def _build_spanning_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "cell", FINGERPRINTS_AT_ONCE):
        fingerprints = table["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for a, b in find_close_pairs(
            table["cell"].to_numpy(), fingerprints, max_distance
        ):
            roots = union_edges(roots, node_indices[a], node_indices[b])
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})

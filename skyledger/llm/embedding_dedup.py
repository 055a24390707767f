"""Near-duplicate embedding detection using an exact, pivot-partitioned range join.

On the unit sphere a cosine threshold corresponds to a distance, the *radius*. Each vector's home
cell is that of its nearest pivot. By the triangle inequality, the distance between vectors in
different cells is at least the sum of their distances to the boundary between those cells. So if
they are linked, one of them is within half the radius of that boundary. A vector is replicated
only to the cells across such boundaries, and each cell is joined independently.

By the same inequality, all vectors within half the radius of a pivot, its *core*, are linked. Large
cores are counted rather than compared pairwise, so a huge near-duplicate group takes linear time.

Pivots prune well when vectors are clustered or the threshold is strict. Uniformly distributed
high-dimensional vectors are replicated to a fraction of their label's cells that shrinks only
slowly as cells are added, so the cost is almost quadratic in a label's size. The work is split
into tiles of bounded size.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import find_run_starts
from skyledger.llm.graph import find_connected_components, union_edges
from skyledger.llm.samples import bottom_k_prefilter
from skyledger.operators.columns import with_columns
from skyledger.operators.joins import MAX_BROADCAST_ROWS
from skyledger.operators.skew import lookup_join, salted_join, with_group_aggregates
from skyledger.scratch import materialize, materialize_with_metrics

MIN_COSINE = 0.93

# Use about one pivot per CELL_ROWS distinct vectors, up to MAX_PIVOT_VALUES values across all
# pivots. Beyond that, cells grow and are joined block by block.
CELL_ROWS = 4096
MAX_PIVOT_VALUES = 1 << 20
BLOCK_ROWS = 8192

# A core gets dedicated blocks if it fills more than this fraction of a block.
LARGE_CORE = 0.25

PRODUCTS_AT_ONCE = 1 << 21

# Tolerance for rounding error in distances near 0. It can only add replicas and comparisons.
SLACK = 1e-6

_USABLE = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
)
_CARRIED = ("space", "node", "copies", "embedding", "origin")
_LINKS = "node bigint, root bigint, links bigint"
_DIGEST = {"high": "xxhash64(space, embedding)", "low": "xxhash64(1, embedding, space)"}


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `min_cosine`.

    Returns each row's `vec_id`, `n_links` to other rows, `component_id` (the smallest id in its
    connected component) and `kept` (whether that id is its own). Vectors that are null, empty, all
    zero or unlabelled, or that contain non-finite values, are never linked; nor are vectors of
    different lengths. Duplicate rows link to each other, and rows that tie on the smallest id are
    all kept. `cell_rows` and `block_rows` affect performance only.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be -1 to 1")
    # Vectors are only compared within a space (same dimension and label).
    space = f"if({_USABLE}, concat(size(embedding), ':', label), NULL) AS space"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", space, "embedding")
    distinct = rows.filter("space IS NOT NULL").groupBy("space", "embedding")
    distinct = distinct.agg(*named_columns(copies="count(*)", first_id="min(vec_id)"))
    points, metrics = materialize_with_metrics(
        with_columns(distinct, node="monotonically_increasing_id()", **_DIGEST),
        points="count(*)",
        width="coalesce(max(size(embedding)), 1)",
    )
    num_pivots = min(
        math.ceil(metrics["points"] / cell_rows), MAX_PIVOT_VALUES // metrics["width"]
    )
    sampled = points.filter(
        bottom_k_prefilter("high", num_pivots, str(metrics["points"]))
    ).orderBy(*_DIGEST)
    assigned = materialize(
        _assign_cells(points, sampled.limit(num_pivots), math.sqrt(2 - 2 * min_cosine))
    )
    cell_members = _explode_cell_assignments(assigned, block_rows)
    tiles = _replicate_to_tiles(cell_members).groupBy(
        "space", "cell", "left_block", "right_block"
    )
    tile_links = tiles.applyInArrow(lambda tile: _joined(tile, min_cosine), _LINKS)
    core_links = cell_members.filter("core").selectExpr(
        "node", "core_root AS root", "core_copies - copies AS links"
    )
    links = materialize(tile_links.unionByName(core_links))

    row_digests = materialize(with_columns(rows, **_DIGEST).select("vec_id", *_DIGEST))
    return salted_join(
        row_digests, _summarize_links(points, links), list(_DIGEST), "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _summarize_links(points: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the `n_links` and `component_id` shared by all copies of each distinct vector."""
    link_counts = links.groupBy("node").agg(*named_columns(links="sum(links)"))
    roots = find_connected_components(links.select("node", "root"))
    with_counts = points.join(link_counts.hint("merge"), "node", "left")
    with_roots = with_counts.join(roots.hint("merge"), "node", "left").selectExpr(
        *_DIGEST,
        "first_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
    components = with_group_aggregates(
        materialize(with_roots), ["root"], component_id="min(first_id)"
    )
    return components.select(*_DIGEST, "n_links", "component_id")


def _assign_cells(
    points: DataFrame, pivot_points: DataFrame, radius: float
) -> DataFrame:
    """Add each vector's `cells`, home cell first, and whether it is in its home cell's `core`."""
    sampled_by_space = defaultdict(list)
    for pivot in pivot_points.select("space", "embedding").collect():
        sampled_by_space[pivot.space].append(pivot.embedding)
    pivots_by_space = {
        space: merge_nearby_pivots(_normalize_embeddings(pa.array(sampled)), radius)
        for space, sampled in sampled_by_space.items()
    }

    @F.arrow_udf("cells array<int>, core boolean")
    def assign_batch(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        assignments = [[0]] * len(spaces)
        in_core = np.zeros(len(spaces), bool)
        space_ids = spaces.dictionary_encode().indices.to_numpy()
        order = np.argsort(space_ids)
        for rows in np.split(order, find_run_starts(space_ids[order]))[1:]:
            pivots = pivots_by_space.get(spaces[rows[0]].as_py())
            if pivots is None:
                continue
            for chunk in np.array_split(
                rows, math.ceil(len(rows) * len(pivots) / PRODUCTS_AT_ONCE)
            ):
                vectors = _normalize_embeddings(embeddings.take(chunk))
                for row, cells in zip(
                    chunk,
                    compute_cell_assignments(vectors, pivots, radius),
                    strict=True,
                ):
                    assignments[row] = cells
                home_pivots = pivots[[assignments[row][0] for row in chunk]]
                in_core[chunk] = (
                    np.linalg.norm(vectors - home_pivots, axis=1) <= radius / 2 - SLACK
                )
        columns = [pa.array(assignments, pa.list_(pa.int32())), pa.array(in_core)]
        return pa.StructArray.from_arrays(columns, ["cells", "core"])

    assigned = points.withColumn("place", assign_batch("space", "embedding"))
    return assigned.select("space", "embedding", "node", "copies", "place.*")


def merge_nearby_pivots(pivots: np.ndarray, radius: float) -> np.ndarray:
    """Replace each unit vector and the later ones within `radius` by their mean direction.

    Multiple pivots in one near-duplicate group would replicate the whole group to all their cells.
    A single pivot at the centroid has most of the group in its core.
    """
    # Vectors less than 90 degrees apart cannot cancel out.
    min_cosine = max(1 - radius**2 / 2, 0)
    merged, unmerged = [], np.ones(len(pivots), bool)
    for i, pivot in enumerate(pivots):
        if unmerged[i]:
            later_pivots = pivots[i + 1 :]
            later_unmerged = unmerged[i + 1 :]
            is_near = later_unmerged & (later_pivots @ pivot >= min_cosine)
            merged.append(pivot + later_pivots[is_near].sum(axis=0))
            later_unmerged[is_near] = False
    return merged / np.linalg.norm(merged, axis=1, keepdims=True)


def compute_cell_assignments(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[list[int]]:
    """Return each unit vector's home cell, followed by its replica cells in ascending order."""
    cosines = vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    # Distance to a boundary = the home pivot's cosine margin / the distance between the pivots.
    margins = cosines.max(axis=1, keepdims=True) - cosines
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    replica_masks = (margins <= pivot_distances * radius / 2 + SLACK) & (
        np.arange(len(pivots)) != home_cells[:, None]
    )
    assignments = zip(home_cells.tolist(), replica_masks, strict=True)
    return [
        [home_cell, *np.flatnonzero(mask).tolist()] for home_cell, mask in assignments
    ]


def _explode_cell_assignments(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per vector and cell, with the cell's block counts and core aggregates.

    `origin` is the vector's home cell. On its `home` row, `met` lists its lower-numbered replica
    cells. `core` stays true only on that row, and only if the core is large. A cell's other home
    vectors form its *rim*, and its replicas go in the visitor blocks.
    """
    assigned = with_columns(
        assigned, origin="cells[0]", met="filter(cells, c -> c < cells[0])"
    )
    cell_members = assigned.selectExpr("*", "explode(cells) AS pivot_no").selectExpr(
        *_CARRIED,
        "xxhash64(space, pivot_no) AS cell",
        "pivot_no = origin AS home",
        "pivot_no = origin AND core AS core",
        "if(pivot_no = origin, met, array()) AS met",
    )
    core_rows = f"if(count_if(core) > {LARGE_CORE * block_rows}, count_if(core), 0)"
    cell_stats, metrics = materialize_with_metrics(
        cell_members.groupBy("cell").agg(
            *named_columns(
                core_blocks=f"int(ceil({core_rows} / {block_rows}))",
                rim_blocks=f"int(ceil((count_if(home) - {core_rows}) / {block_rows}))",
                visitor_blocks=f"int(ceil(count_if(NOT home) / {block_rows}))",
                core_root="min(node) FILTER (WHERE core)",
                core_copies="sum(copies) FILTER (WHERE core)",
            )
        ),
        cells="count(*)",
    )
    can_broadcast = metrics["cells"] <= MAX_BROADCAST_ROWS
    with_stats = lookup_join(
        cell_members, cell_stats, "cell", "inner", "true", can_broadcast
    )
    return with_stats.withColumn("core", F.expr("core AND core_blocks > 0"))


def _replicate_to_tiles(cell_members: DataFrame) -> DataFrame:
    """Replicate each vector to its tiles. A tile pairs a home block with itself or a later block.

    A cell's blocks are ordered core, rim, then replicas. Core-core and replica-replica pairs are
    not compared.
    """
    home_blocks = "core_blocks + rim_blocks"
    with_blocks = with_columns(
        cell_members,
        block="CASE WHEN core THEN pmod(hash(node), core_blocks) "
        "WHEN home THEN core_blocks + pmod(hash(node), rim_blocks) "
        f"ELSE {home_blocks} + pmod(hash(node), visitor_blocks) END",
        first_partner="if(core, core_blocks, 0)",
        last_partner=f"{home_blocks} + if(home, visitor_blocks, 0) - 1",
    )
    partners = "explode(sequence(first_partner, last_partner))"
    return with_columns(
        with_blocks.filter("first_partner <= last_partner"), partner=partners
    ).selectExpr(
        *(*_CARRIED, "cell", "met"),
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
        "block",
    )


def _joined(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count and smallest connected node within a tile.

    Two vectors replicated to each other's cells are counted only in the lower-numbered cell. Links
    are summed from an adjacency matrix, since an edge list costs far more when most pairs link.
    """
    tile = tile.sort_by("node")
    vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    origin = tile["origin"].to_numpy()
    earlier_cells = tile["met"].combine_chunks()
    replica_keys = (
        earlier_cells.value_parent_indices().to_numpy() << 32
        | earlier_cells.flatten().to_numpy()
    )

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    right_vectors = vectors[right].T
    chunk_size = max(PRODUCTS_AT_ONCE // max(len(right), 1), 1)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        is_close = vectors[chunk] @ right_vectors >= min_cosine
        rows = is_close.any(axis=1)
        columns = is_close.any(axis=0)
        a = chunk[rows]
        b = right[columns]
        is_close = is_close[rows].compress(columns, axis=1)
        if left_block == right_block:
            is_close &= a[:, None] < b
        else:
            home_cells, inverse = np.unique(origin[b], return_inverse=True)
            is_close &= _not_in_sorted(
                replica_keys, a[:, None] << 32 | home_cells
            ).take(inverse, axis=1)
        if is_close.any():
            link_counts[a] += np.einsum("ab,b->a", is_close, copies[b])
            link_counts[b] += np.einsum("ab,a->b", is_close, copies[a])
            roots = _union_close_pairs(roots, a, b, is_close)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _union_close_pairs(
    roots: np.ndarray, a: np.ndarray, b: np.ndarray, is_close: np.ndarray
) -> np.ndarray:
    """Union the close pairs of `a` and `b`. Merging one edge per node first leaves few to process."""
    rows = is_close.any(axis=1)
    columns = is_close.any(axis=0)
    roots = union_edges(roots, a[rows], b[is_close.argmax(axis=1)[rows]])
    roots = union_edges(roots, a[is_close.argmax(axis=0)[columns]], b[columns])
    left, right = np.nonzero(is_close & (roots[a, None] != roots[b]))
    return union_edges(roots, a[left], b[right])


def _not_in_sorted(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(wanted, "left") == sorted_values.searchsorted(
        wanted, "right"
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

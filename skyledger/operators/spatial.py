"""Point-in-polygon matching as an equi-join, treating longitude and latitude as planar.

Uses ray casting: a point is inside a ring if an eastward ray crosses an odd number of edges. Only
edges at the point's latitude can be crossed, so each feature is split into strips along narrow
latitude bands, and points are joined to strips by band. Most points fall in a strip's core, a
precomputed interior interval. The rest are tested against a few edges, however detailed the map is.
"""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, literal, named_columns, struct_of
from skyledger.operators.columns import with_columns
from skyledger.operators.joins import MAX_BROADCAST_ROWS, has_at_most
from skyledger.operators.skew import lookup_join
from skyledger.scratch import checkpoint

BAND_DEGREES = 0.04


class OutlineIndex:
    """Spatial index of polygon boundaries for point-in-polygon lookups.

    `rings` has one row per closed ring: `feature_id`, `oblast`, `polygon_no`, `ring_no` (1 for
    the outer ring) and `positions`, an array of `[lon, lat]`. The index is broadcast if it has
    at most `broadcast_limit` edges. Larger indexes use a shuffle join, with skewed latitude
    bands salted.
    """

    def __init__(
        self,
        rings: DataFrame,
        band_degrees: float = BAND_DEGREES,
        broadcast_limit: int = MAX_BROADCAST_ROWS,
    ):
        self._band_height = literal(band_degrees)
        edges_df = self._edges_by_band(rings)
        self._is_small = has_at_most(edges_df, broadcast_limit)
        self._strips = self._with_cores(_strips(edges_df))

    def checkpoint(self) -> None:
        """Materialize the index so it can be reused across jobs."""
        self._strips = checkpoint(self._strips)

    def matches(self, points_df: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Return one row per point and containing feature, with `feature_id` and `oblast`.

        `points_df` must have `lon` and `lat`. Points in a hole or on a boundary do not match.
        Unmatched points are dropped, or kept with nulls if `keep_unmatched` is set.
        """
        join_condition = f"""
            lon > _west AND lon < _east
            AND (lon > _core_west AND lon < _core_east OR {_strip_contains_point("lon", "lat")})
        """
        banded_df = with_columns(points_df, _band=self._band("lat"))
        how = "left" if keep_unmatched else "inner"
        joined_df = lookup_join(
            banded_df, self._strips, "_band", how, join_condition, self._is_small
        )
        return joined_df.select(*points_df.columns, "feature_id", "oblast")

    def _band(self, lat: Sql) -> Sql:
        """Build the band index expression, clamping latitude to [-90, 90]."""
        return f"floor(greatest(least({lat}, 90D), -90D) / {self._band_height})"

    def _edges_by_band(self, rings: DataFrame) -> DataFrame:
        """Return one row per edge and band it intersects, with edges oriented so y1 <= y2."""

        def build_edge(lower: Sql, upper: Sql) -> Sql:
            return struct_of(
                x1=f"{lower}[0]", y1=f"{lower}[1]", x2=f"{upper}[0]", y2=f"{upper}[1]"
            )

        starts, ends = (
            f"slice(positions, {start_index}, size(positions) - 1)"
            for start_index in (1, 2)
        )
        upward_edge = (
            f"if(a[1] <= b[1], {build_edge('a', 'b')}, {build_edge('b', 'a')})"
        )
        edges_df = with_columns(
            rings, edge=f"explode(zip_with({starts}, {ends}, (a, b) -> {upward_edge}))"
        )
        bands = f"sequence({self._band('edge.y1')}, {self._band('edge.y2')})"
        return with_columns(edges_df, _band=f"explode({bands})")

    def _with_cores(self, strips_df: DataFrame) -> DataFrame:
        """Add the edge-free interval around each strip's midpoint, if it is inside the feature."""
        mid_lon = "((_west + _east) / 2)"
        edges = "flatten(flatten(_polygons).edges)"
        is_inside = _strip_contains_point(
            mid_lon, f"((_band + 0.5D) * {self._band_height})"
        )
        west = "least(e.x1, e.x2)"
        east = "greatest(e.x1, e.x2)"
        core_west = (
            f"array_max(transform({edges}, e -> if({west} <= {mid_lon}, {east}, NULL)))"
        )
        core_east = (
            f"array_min(transform({edges}, e -> if({east} >= {mid_lon}, {west}, NULL)))"
        )
        return with_columns(
            strips_df,
            _core_west=f"if({is_inside}, {core_west}, _east)",
            _core_east=core_east,
        )


def _strips(edges_df: DataFrame) -> DataFrame:
    """Return one row per band and feature, with its edges nested by polygon and ring."""
    strip_keys = ["_band", "feature_id", "oblast"]
    extent_aggs = {"_west": "min(_west)", "_east": "max(_east)"}
    ring_aggs = named_columns(
        ring="struct(ring_no = 1 AS is_outer, collect_list(edge) AS edges)",
        _west="min(least(edge.x1, edge.x2))",
        _east="max(greatest(edge.x1, edge.x2))",
    )
    return (
        edges_df.repartition("_band")
        .groupBy(*strip_keys, "polygon_no", "ring_no")
        .agg(*ring_aggs)
        .groupBy(*strip_keys, "polygon_no")
        .agg(*named_columns(rings="collect_list(ring)", **extent_aggs))
        .groupBy(*strip_keys)
        .agg(*named_columns(_polygons="collect_list(rings)", **extent_aggs))
    )


def _strip_contains_point(x: Sql, y: Sql) -> Sql:
    """Build a predicate: the point is inside a polygon's outer ring and outside all its holes."""
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    # -1 inside the ring, 0 on its boundary and 1 outside: a crossing flips the sign and touching an
    # edge zeroes it. An edge's upper endpoint is not a crossing, to avoid double-counting vertices.
    ring_side = f"""aggregate(ring.edges, 1, (side, e) -> side * CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR {x} > greatest(e.x1, e.x2) THEN 1
        WHEN {x} < least(e.x1, e.x2) OR {cross_product} > 0 THEN if({y} < e.y2, -1, 1)
        WHEN {cross_product} = 0 THEN 0
        ELSE 1
    END)"""
    return f"""exists(_polygons, rings -> array_contains(rings.is_outer, true)
        AND forall(rings, ring -> {ring_side} = if(ring.is_outer, -1, 1)))"""

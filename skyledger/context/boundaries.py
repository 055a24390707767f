"""Oblast boundaries parsed from GeoJSON geometries."""

from pyspark.sql import DataFrame

from skyledger.operators.columns import with_columns, with_cached_expressions
from skyledger.operators.spatial import OutlineIndex
from skyledger.sources.schemas import check_columns

OBLAST_LEVEL = "4"

# Parse a Polygon as a single-member MultiPolygon.
_POLYGONS = """from_json(
    CASE shape.type
        WHEN 'Polygon' THEN concat('[', shape.coordinates, ']')
        WHEN 'MultiPolygon' THEN shape.coordinates
    END,
    'array<array<array<array<double>>>>'
)"""

_HAS_CLOSED_RINGS = """forall(polygons, polygon -> size(polygon) > 0 AND forall(polygon, ring ->
    size(ring) >= 4
    AND try_element_at(ring, 1) = try_element_at(ring, -1)
    AND forall(ring, at -> abs(get(at, 0)) + abs(get(at, 1)) < double('Infinity'))
))"""


def filter_oblast_features(boundaries: DataFrame) -> DataFrame:
    """Return named oblast-level features. If `admin_level` is absent, assume all are oblasts."""
    check_columns(boundaries.columns, "boundaries")
    if "admin_level" in boundaries.columns:
        boundaries = boundaries.filter(f"string(admin_level) = '{OBLAST_LEVEL}'")
    features = boundaries.filter("name IS NOT NULL")
    return features.selectExpr("feature_id", "name AS oblast", "geometry")


def extract_outline_rings(boundaries: DataFrame) -> DataFrame:
    """Explode valid oblast geometries into one row per ring, with its coordinates."""
    shapes = with_columns(
        filter_oblast_features(boundaries),
        shape="from_json(geometry, 'type string, coordinates string')",
    )
    return (
        with_cached_expressions(shapes, polygons=_POLYGONS)
        .filter(_HAS_CLOSED_RINGS)
        .selectExpr(
            "feature_id", "oblast", "posexplode(polygons) AS (polygon_index, rings)"
        )
        .selectExpr("*", "posexplode(rings) AS (ring_index, positions)")
        .selectExpr(
            "feature_id",
            "oblast",
            "polygon_index + 1 AS polygon_no",
            "ring_index + 1 AS ring_no",
            "ring_index > 0 AS is_hole",
            "positions",
        )
    )


def summarize_rings(boundaries: DataFrame) -> DataFrame:
    """Compute the vertex count and bounding box of each valid ring."""
    return with_columns(
        extract_outline_rings(boundaries),
        vertices="size(positions) - 1",
        min_lon="array_min(transform(positions, at -> at[0]))",
        min_lat="array_min(transform(positions, at -> at[1]))",
        max_lon="array_max(transform(positions, at -> at[0]))",
        max_lat="array_max(transform(positions, at -> at[1]))",
    ).drop("positions")


def build_outline_index(boundaries: DataFrame) -> OutlineIndex:
    """Build a spatial index of oblast boundaries for point-in-polygon lookups."""
    return OutlineIndex(extract_outline_rings(boundaries))

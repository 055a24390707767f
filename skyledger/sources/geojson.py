"""Read geographic features from a GeoJSON file."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import InvalidInputError, MissingInputError
from skyledger.files import FileSystem
from skyledger.functions.expressions import named_columns

_FEATURE_COLLECTION_SCHEMA = """
    type string,
    crs struct<properties: struct<name: string>>,
    features array<struct<properties: map<string, string>, geometry: string>>
"""

# CRS name suffixes that identify WGS 84 longitude/latitude coordinates.
_LON_LAT_CRS_SUFFIXES = (":4326", ":CRS84")


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a FeatureCollection as a `boundaries` table, with feature IDs starting at 1.

    The `admin_level` column is included only if at least one feature has that property.
    """
    if not FileSystem(spark, path).exists(path):
        raise MissingInputError(f"No GeoJSON file at {path}")
    collection_df = spark.read.schema(_FEATURE_COLLECTION_SCHEMA).json(
        path, multiLine=True
    )
    summary = collection_df.select(
        *named_columns(
            usable="type = 'FeatureCollection' AND size(features) > 0",
            system="crs.properties.name",
            has_levels="exists(features, f -> map_contains_key(f.properties, 'admin_level'))",
        )
    ).first()
    if not summary or not summary.usable:
        raise InvalidInputError(
            f"{path} is not a GeoJSON FeatureCollection with features"
        )
    if summary.system and not summary.system.endswith(_LON_LAT_CRS_SUFFIXES):
        raise InvalidInputError(
            f"{path} uses {summary.system}; convert it to EPSG:4326 first"
        )

    features_df = collection_df.selectExpr(
        "posexplode(features) AS (position, feature)"
    ).selectExpr(
        "position + 1L AS feature_id",
        "feature.properties['name'] AS name",
        "feature.properties['admin_level'] AS admin_level",
        "feature.geometry AS geometry",
    )
    return features_df if summary.has_levels else features_df.drop("admin_level")

"""Locate and read input tables in any supported file format."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.csv_files import read_csv_extracts, read_csv_table
from skyledger.sources.geojson import read_feature_collection
from skyledger.sources.schemas import TABLES, to_ddl
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables


class InputFolder(Tables):
    """A folder that stores each table as `NAME.parquet`, `NAME.csv` or `NAME.geojson`.

    Parquet and CSV tables may be single files or folders of files.
    """

    def optional(self, name: str) -> DataFrame | None:
        path = f"{self.location}/{name}"
        if self.files.exists(f"{path}.parquet"):
            return self._read_parquet(f"{path}.parquet", name)
        if self.files.exists(f"{path}.csv"):
            return read_csv_table(self.spark, f"{path}.csv", name)
        if self.files.exists(f"{path}.geojson"):
            return read_feature_collection(self.spark, f"{path}.geojson")
        return None

    def extracts(self, name: str) -> list[DataFrame]:
        """Read a table with all its source columns. CSV input yields one DataFrame per header."""
        path = f"{self.location}/{name}"
        if self.files.exists(f"{path}.parquet"):
            return [self.spark.read.parquet(f"{path}.parquet", mergeSchema=True)]
        return read_csv_extracts(self.spark, f"{path}.csv", name)

    def _read_parquet(self, path: str, name: str) -> DataFrame:
        # An explicit schema would fill missing columns with nulls and hide them from schema
        # validation, so apply it only when the file has exactly the declared columns.
        reader = self.spark.read
        if name in TABLES and set(self.files.parquet_columns(path)) == set(
            TABLES[name]
        ):
            reader = reader.schema(to_ddl(TABLES[name]))
        return reader.parquet(path)


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a location pinned to its latest release, falling back to plain input files."""
    release = Store(spark, location).newest()
    return Store(spark, location, release) if release else InputFolder(spark, location)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a location, or raise an error listing all missing tables."""
    return open_tables(spark, location).require(*names)

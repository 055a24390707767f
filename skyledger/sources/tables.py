"""Common interface for job inputs: a set of named tables, some of which may be missing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import MissingInputError
from skyledger.files import FileSystem
from skyledger.sources.documents import empty_table
from skyledger.sources.schemas import TABLES


class Tables(ABC):
    """Base class for a set of named tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.files = FileSystem(spark, self.location)

    @abstractmethod
    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""

    def require(self, *names: str) -> list[DataFrame]:
        """Return the tables in the given order, or raise an error listing all missing tables."""
        tables = {name: self.optional(name) for name in names}
        missing = [name for name, df in tables.items() if df is None]
        if missing:
            raise MissingInputError(
                f"{self.location} lacks required tables: {', '.join(missing)}"
            )
        return list(tables.values())

    def table(self, name: str) -> DataFrame:
        """Return the table, or raise `MissingInputError` if it does not exist."""
        return self.require(name)[0]

    def table_or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its declared schema if it does not exist."""
        df = self.optional(name)
        return empty_table(self.spark, TABLES[name]) if df is None else df

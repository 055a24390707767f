"""Predefined source ingestion queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.archive import archive_downloads, read_archive
from skyledger.sources.inputs import open_tables
from skyledger.sources.store import create_scratch_store


def raw_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every download as CSV and read the archive back losslessly."""
    archive = create_scratch_store(spark, "archive")
    archive_downloads(open_tables(spark, data_dir).table("raw_attacks"), archive)
    return read_archive(archive)

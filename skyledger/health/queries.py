"""Predefined queries over the run reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from skyledger.sources.inputs import open_tables


def _load_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).table("run_reports")

"""Predefined queries over the raw attack records in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.sources.inputs import open_tables

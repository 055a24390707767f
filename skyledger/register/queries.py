"""Predefined queries over the attack register tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.register import casualties, rollups
from skyledger.register.cleaning import clean_attacks
from skyledger.register.duplicates import find_duplicate_clusters, possible_duplicates
from skyledger.register.sketches import attack_sketches, estimate_distinct_attacks
from skyledger.sources.inputs import open_tables, read_tables
from skyledger.sources.store import create_scratch_store


def normalize_attack_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every register row with normalized string columns and its canonical oblast."""
    tables = open_tables(spark, data_dir)
    return clean_attacks(tables.table("attacks"), OblastDictionary.of(tables))


def possible_duplicate_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attacks with the same start hour, oblast and type as another attack."""
    tables = open_tables(spark, data_dir)
    return possible_duplicates(tables.table("attacks"), OblastDictionary.of(tables))


def attack_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster possible duplicates that are transitively linked by shared oblasts."""
    return find_duplicate_clusters(
        *read_tables(spark, data_dir, "attacks", "attack_regions")
    )


def national_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily national totals of attacks and reported weapons."""
    return rollups.national_daily(_load_daily_totals(spark, data_dir))


def oblast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per day and oblast, in total and by type."""
    return rollups.oblast_daily(
        *read_tables(spark, data_dir, "attacks", "attack_regions")
    )


def oblast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time totals per oblast, ranked by attack count."""
    return rollups.oblast_summary(oblast_daily(spark, data_dir))


def attack_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per type and add a display label."""
    return rollups.attack_type_summary(*read_tables(spark, data_dir, "attacks"))


def interception_by_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum launched and intercepted weapons per day and category."""
    return rollups.interception_by_type_daily(
        *read_tables(spark, data_dir, "attacks", "weapons")
    )


def interception_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weapon reports included in and excluded from the interception metrics."""
    return rollups.interception_coverage(_load_daily_totals(spark, data_dir))


def casualty_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest reported casualty totals per month and oblast."""
    tables = read_tables(spark, data_dir, "attacks", "attack_regions", "casualties")
    return casualties.casualty_monthly(*tables)


def distinct_attack_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per oblast and month, then estimate distinct attacks from the sketches."""
    sketches = attack_sketches(
        *read_tables(spark, data_dir, "attacks", "attack_regions")
    )
    store = create_scratch_store(spark, "sketches")
    with store.publish("sketches") as release:
        release.write("attack_sketches", sketches)
    return estimate_distinct_attacks(store.table("attack_sketches"))


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_totals(*read_tables(spark, data_dir, "attacks", "weapons"))

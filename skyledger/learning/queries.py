"""Feature, validation and model diagnostic queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import QualityGateError
from skyledger.functions.expressions import literal
from skyledger.learning import features
from skyledger.learning.backtest import backtest
from skyledger.operators.columns import union_all, with_columns
from skyledger.sources.inputs import open_tables, read_tables


def attack_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features derived from each attack's start time."""
    (attacks,) = read_tables(spark, data_dir, "attacks")
    return features.with_time_features(attacks.select("attack_id", "started_at"))


def attack_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each attack, count attacks in the same oblast in the prior 6, 24 and 168 hours."""
    (attacks,) = read_tables(spark, data_dir, "attacks")
    return features.with_recent_counts(
        attacks.select("attack_id", "oblast", "started_at")
    )


def unverified_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each oblast's date ranges with an unknown outcome."""
    return features.find_unverified_gaps(
        features.load_daily_outcomes(open_tables(spark, data_dir))
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    holdout_fraction: float = features.HOLDOUT_FRACTION,
) -> DataFrame:
    """Assign each feature row to the training or holdout set by date."""
    return features.assign_splits(
        _load_feature_table(spark, data_dir), holdout_fraction
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day model with the baseline in each of the last four 90-day windows."""
    return backtest(_load_feature_table(spark, data_dir).checkpoint())


def _load_feature_table(spark: SparkSession, data_dir: str) -> features.DayTable:
    return features.build_feature_table(
        features.load_daily_outcomes(open_tables(spark, data_dir))
    )

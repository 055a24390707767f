"""Query wrappers that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import validation
from skyledger.sources.inputs import open_tables, read_tables


def attack_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors in the attack register, with a row count for each."""
    return validation.find_validation_errors(*read_tables(spark, data_dir, "attacks"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null and foreign key violations in the attack register.

    The other tables of the relational model are also checked if they exist.
    """
    inputs = open_tables(spark, data_dir)
    required_tables = ("attacks", "attack_regions", "weapons", "casualties")
    tables = dict(zip(required_tables, inputs.require(*required_tables)))
    for name in validation.CONSTRAINTS:
        if name not in tables and (df := inputs.optional(name)) is not None:
            tables[name] = df
    return validation.count_constraint_violations(tables)

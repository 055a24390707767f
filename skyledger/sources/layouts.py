"""Partition layouts for large stored tables, so a batch reads only the partitions it needs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql

UNDATED_PARTITION = "undated"
NUM_BUCKETS = 16


@dataclass(frozen=True)
class PartitionLayout:
    """A non-null `partition` expression and the sort `order` within each file."""

    partition: Sql
    order: str

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values, bounded by the number of months or buckets."""
        return df.selectExpr(f"collect_set({self.partition})").first()[0]


def partition_by_month(
    date_expr: Sql = "day", sort_column: str = "day"
) -> PartitionLayout:
    """Partition by calendar month (e.g. `202501`), with a separate partition for null dates."""
    return PartitionLayout(
        f"coalesce(string(year({date_expr}) * 100 + month({date_expr})), '{UNDATED_PARTITION}')",
        sort_column,
    )


def get_month_partition(day: date) -> str:
    """Return the `partition_by_month` partition value for a date."""
    return str(day.year * 100 + day.month)


def partition_by_bucket(key: str) -> PartitionLayout:
    """Hash-partition a key column into a fixed number of buckets."""
    return PartitionLayout(f"string(pmod(xxhash64(string({key})), {NUM_BUCKETS}))", key)

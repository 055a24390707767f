"""Ranking operators that avoid shuffling a whole group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql, named_columns
from skyledger.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sql, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based `position`.

    Spark pushes a small limit down to each map task before the shuffle, so a skewed group
    shuffles at most `limit` rows per task.
    """
    position = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{position} AS position").filter(f"position <= {limit}")


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition. The result is
    materialised because recomputing the sort could produce different partition boundaries. A row's
    rank is its local row number plus the row count of all preceding partitions.
    """
    numbered = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _number",
        )
    )
    # One row per shuffle partition, regardless of data size.
    partition_offsets = (
        numbered.groupBy("_range")
        .agg(*named_columns(size="count(*)", last_number="max(_number)"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - last_number AS _shift"
        )
    )
    ranked = numbered.join(F.broadcast(partition_offsets), "_range")
    return ranked.selectExpr(*df.columns, f"_number + _shift AS {output_col}")

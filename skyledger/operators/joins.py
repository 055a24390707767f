"""Join helpers that check table size and key uniqueness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.errors import InvalidInputError
from skyledger.functions.expressions import Sql, named_columns

MAX_BROADCAST_ROWS = 500_000


def has_at_most(df: DataFrame, limit: int) -> bool:
    """Return whether `df` has at most `limit` rows. Each task reads only as many as needed."""
    return df.select().offset(limit).isEmpty()


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if `df` is small, otherwise a sort-merge join. Assumes narrow rows."""
    return F.broadcast(df) if has_at_most(df, limit) else df.hint("merge")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Sql = "true",
    nulls_match: bool = True,
) -> DataFrame:
    """Join on equal keys and an additional condition, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        *(f"{key} {equality_op} {right_key}" for key, right_key in right_keys.items()),
        f"({condition})",
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*right_keys.values())


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `group_size`. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(*named_columns(group_size="count(*)"))
        .filter("group_size > 1")
    )


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `InvalidInputError` on duplicate keys, which would cause join fan-out."""
    duplicate = repeated_keys(df, keys).first()
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise InvalidInputError(
            f"{table_name} has {duplicate.group_size} rows for {key}"
        )

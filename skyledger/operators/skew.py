"""Skew-aware operators for cases where every row of a hot key must be preserved.

Aggregations need no special handling, since they reduce hot keys on the map side. A window or a
join would send all rows of a hot key to one task. Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql, named_columns, quoted
from skyledger.operators.columns import with_columns
from skyledger.operators.joins import equi_join
from skyledger.scratch import checkpoint_with_metrics

# A key with more rows than this is hot.
HOT_KEY_ROWS = 10_000

# Limits the size of the hot key broadcast. Any key beyond the limit has under 1/250,000 of the
# rows and is processed as a regular key, so results are still exact.
MAX_HOT_KEYS = 250_000


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
    **agg_exprs: Sql,
) -> DataFrame:
    """Add aggregates over each row's group, such as `size="count(*)"`.

    Aggregates for hot keys are precomputed and broadcast, so their rows are never shuffled.
    Only the remaining groups use a window function.
    """

    def with_window_aggregates(regular_df: DataFrame) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(keys)})"
        return with_columns(
            regular_df, **{name: f"{sql} {window}" for name, sql in agg_exprs.items()}
        )

    hot_keys_df, metrics = checkpoint_with_metrics(
        _aggregate_hot_keys(df, keys, hot_key_rows, agg_exprs), groups="count(*)"
    )
    if not metrics["groups"]:
        return with_window_aggregates(df)
    hot_keys_df = F.broadcast(hot_keys_df.drop("_rows"))
    regular_df = with_window_aggregates(equi_join(df, hot_keys_df, keys, "left_anti"))
    return regular_df.unionByName(equi_join(df, hot_keys_df, keys))


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row whose key occurs more than once, with its `group_size`."""
    return with_group_aggregates(df, keys, group_size="count(*)").filter(
        "group_size > 1"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    condition: Sql,
    use_broadcast: bool,
) -> DataFrame:
    """Join on a low-cardinality, non-null key, using either a broadcast or a salted join."""
    if use_broadcast:
        return equi_join(
            df, F.broadcast(lookup_df), [key], how, condition, nulls_match=False
        )
    return salted_join(df, lookup_df, [key], how, condition)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Sql = "true",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left join a skewed DataFrame to a lookup table that is too large to broadcast.

    Each hot key is spread over a number of salt buckets proportional to its row count. Only the
    lookup rows of hot keys are replicated, once per bucket.
    """
    salt_counts_df = compute_salt_counts(df, keys, hot_key_rows)

    def with_salt(input_df: DataFrame, salt_expr: Sql) -> DataFrame:
        return with_columns(
            with_salt_count(input_df, salt_counts_df, keys), _salt=salt_expr
        ).drop("_parts")

    left_df = with_salt(df, _deterministic_salt(df))
    right_df = with_salt(lookup_df, "explode(sequence(0, _parts - 1))")
    return equi_join(
        left_df, right_df.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def repartition_for_write(
    df: DataFrame, key: str, rows_per_partition: int
) -> DataFrame:
    """Repartition by key before a write, salting hot keys to spread them over several tasks."""
    with_counts_df = with_salt_count(
        df, compute_salt_counts(df, [key], rows_per_partition), [key]
    )
    return with_counts_df.repartition(key, F.expr(_deterministic_salt(df))).drop(
        "_parts"
    )


def compute_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """Return each hot key with the number of salt buckets (`_parts`) needed to remove its skew."""
    salt_count = f"int(ceil(_rows / {hot_key_rows}))"
    return _aggregate_hot_keys(df, keys, hot_key_rows, {}).selectExpr(
        *keys, f"{salt_count} AS _parts"
    )


def with_salt_count(
    df: DataFrame, salt_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each key's `_parts` from `compute_salt_counts`, defaulting to 1 for regular keys."""
    joined_df = equi_join(df, F.broadcast(salt_counts_df), keys, "left")
    return joined_df.withColumn("_parts", F.expr("coalesce(_parts, 1)"))


def _deterministic_salt(df: DataFrame) -> Sql:
    """Build a salt in `[0, _parts)` by hashing a row's values and input partition ID.

    Including the partition ID also spreads exact duplicates. Unlike a random salt, this assigns
    every row to the same bucket when a task is retried.
    """
    row_hash = f"hash(spark_partition_id(), {', '.join(map(quoted, df.columns))})"
    return f"if(_parts = 1, 0, pmod({row_hash}, _parts))"


def _aggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int, agg_exprs: dict[str, Sql]
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(*named_columns(_rows="count(*)", **agg_exprs))
    hot_keys_df = aggregated_df.filter(f"_rows > {hot_key_rows}")
    return hot_keys_df.orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)

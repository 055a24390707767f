"""Helpers for adding columns and unioning DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    Sql,
    named_columns,
    explode_structs,
    struct_of,
)


def with_columns(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Append new columns from SQL expressions."""
    return rows.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in expressions.items())
    )


def with_cached_expressions(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Append expensive expressions as columns that are evaluated only once per row.

    Catalyst inlines a regular column's expression into every downstream filter on it, which would
    parse the same text two or three times. A generator acts as an optimisation barrier.
    """
    return rows.selectExpr("*", explode_structs([struct_of(**expressions)]))


def with_missing_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Append a typed null column for each entry of `column_types` missing from the DataFrame."""
    existing = set(rows.columns)
    missing = {
        name: f"CAST(NULL AS {column_types[name]})"
        for name in column_types
        if name not in existing
    }
    return with_columns(rows, **missing) if missing else rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined, *others = dfs
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def merge_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(summaries)
    return unioned.agg(
        *named_columns(**{name: f"max({name})" for name in unioned.columns})
    )

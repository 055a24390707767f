"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql

ROW_KEY = ["row_id", "row_hash"]

# Sentinel for a null id in a row key.
MAX_ID = 2**63 - 1

# Spark does not split files below this size, even when cores are idle.
MIN_SPLIT_BYTES = 4 << 20


def pack_with_row_key(
    rows: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Pack each row into a `row` struct and add the two non-null `ROW_KEY` columns.

    Rows share a key only if both their id and content match, so duplicate content does not skew
    joins on the key.
    """
    return rows.selectExpr(
        "struct(*) AS row",
        f"coalesce(bigint({id_column}), {MAX_ID}) AS row_id",
        f"xxhash64({content_column}) AS row_hash",
    )


def unpack_rows(rows: DataFrame, /, **column_exprs: Sql) -> DataFrame:
    """Undo `pack_with_row_key`, adding or replacing the columns named in `column_exprs`."""
    columns: list[Column] = []
    for name in rows.schema["row"].dataType.names:
        override = column_exprs.pop(name.lower(), None)
        columns.append(
            (F.expr(override) if override else F.col("row").getField(name)).alias(name)
        )
    return rows.select(
        *columns, *(F.expr(sql).alias(name) for name, sql in column_exprs.items())
    )


def utf8(text: Sql) -> Sql:
    """Build an expression that casts text to UTF-8 bytes, treating null as empty."""
    return f"binary(coalesce({text}, ''))"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind `value` to `name` in `body` so that it is evaluated only once.

    Otherwise Catalyst may inline a column into a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is too small for one split per core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        rows.repartition(parallelism)
        if estimated_bytes < parallelism * MIN_SPLIT_BYTES
        else rows
    )


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark deletes the shuffle files of completed writes.

    The scheduler retains a reference to its latest job, so run a trivial job first to release it.
    """
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()

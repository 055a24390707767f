"""Training sample collection with limits on row count and total size."""

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, named_columns
from skyledger.scratch import temporary_table


def bottom_k_prefilter(hash_expr: Sql, k: int, total: Sql) -> Sql:
    """Build a predicate selecting candidates for the `k` lowest of `total` distinct 64-bit hashes.

    A limit alone still sends `k` rows from every task to a single task. This filter keeps about
    `2 * k` rows overall, regardless of the number of tasks.
    """
    return f"({hash_expr} / {2.0**64}D + 0.5) * {total} <= {2 * k + 50}"


def collect_sample(
    examples: DataFrame, size_expr: Sql, max_rows: int, max_size: int
) -> pa.Table:
    """Collect examples by ascending bigint `draw`, up to `max_rows` and a total of `max_size`.

    Only the sizes are collected at first, so very long examples cannot exhaust driver memory.
    """
    with temporary_table(examples.filter(f"{size_expr} <= {max_size}")) as candidates:
        draw_stats = candidates.groupBy("draw").agg(
            *named_columns(rows="count(*)", size=f"sum({size_expr})")
        )
        draw_stats = draw_stats.orderBy("draw").limit(max_rows).toArrow()
        cumulative_rows, cumulative_sizes = (
            draw_stats[name].to_numpy().cumsum() for name in ("rows", "size")
        )
        selected_draws = draw_stats["draw"].to_numpy()[
            (cumulative_rows <= max_rows) & (cumulative_sizes <= max_size)
        ]
        predicate = f"draw <= {selected_draws[-1]}L" if len(selected_draws) else "false"
        return candidates.filter(predicate).orderBy("draw").toArrow()

"""Approximate distinct attack counts for any set of oblasts and months, from stored sketches.

Oblast counts are not additive, since one attack may affect several oblasts. HyperLogLog
sketches can be merged instead, so coarser aggregations never need to rescan the register.
"""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.times import month_start
from skyledger.register.events import get_dated_links

# 2^14 HLL registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def attack_sketches(attacks: DataFrame, attack_regions: DataFrame) -> DataFrame:
    """Compute the exact link count and an HLL sketch of attack ids per oblast and month."""
    return (
        get_dated_links(attacks, attack_regions)
        .groupBy("oblast", *named_columns(month=month_start("day")))
        .agg(
            *named_columns(
                links="count(*)", sketch=f"hll_sketch_agg(attack_id, {SKETCH_BITS})"
            )
        )
    )


def estimate_distinct_attacks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct attacks over the (oblast, month) cube; a null dimension means all values.

    Filter the sketches first to restrict the estimates to specific oblasts or months.
    """
    estimate = "hll_sketch_estimate(hll_union_agg(sketch))"
    return sketches.cube("oblast", "month").agg(
        *named_columns(
            links="sum(links)",
            # The link count is exact within one oblast and an upper bound across oblasts.
            distinct_attacks=f"if(grouping(oblast) = 0, sum(links), least({estimate}, sum(links)))",
        )
    )

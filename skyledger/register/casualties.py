"""Casualty counts as min/max ranges, because sources disagree about the same attack."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.times import month_start
from skyledger.register.events import get_dated_attacks, join_on_attack

# Maps each output column to the (aggregate function, source column) computed per attack.
CASUALTY_AGGREGATES = {
    "killed_low": ("min", "killed"),
    "killed_high": ("max", "killed"),
    "injured_low": ("min", "injured"),
    "injured_high": ("max", "injured"),
    "children_killed_high": ("max", "children_killed"),
    "children_injured_high": ("max", "children_injured"),
}


def casualty_monthly(
    attacks: DataFrame, attack_regions: DataFrame, casualties: DataFrame
) -> DataFrame:
    """Sum each attack's lowest and highest reported casualty counts by month and oblast.

    Casualties cannot be split across oblasts, so attacks with no oblast or multiple oblasts are
    grouped under a null oblast, and each month's rows sum to the national total. Negative counts
    are treated as unknown.
    """
    agg_exprs = {
        alias: f"{agg_func}(if({column} >= 0, {column}, NULL))"
        for alias, (agg_func, column) in CASUALTY_AGGREGATES.items()
    }
    casualty_ranges = casualties.groupBy("attack_id").agg(*named_columns(**agg_exprs))
    single_oblast = attack_regions.groupBy("attack_id").agg(
        *named_columns(oblast="if(min(oblast) = max(oblast), min(oblast), NULL)")
    )
    joined = join_on_attack(
        join_on_attack(get_dated_attacks(attacks), casualty_ranges),
        single_oblast,
        "left",
    )
    return joined.groupBy(*named_columns(month=month_start("day")), "oblast").agg(
        *named_columns(
            attacks="count(*)",
            **{alias: f"sum({alias})" for alias in CASUALTY_AGGREGATES},
        )
    )

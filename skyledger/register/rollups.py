"""Counts of attacks and weapons by day, oblast and type.

Weapons are pre-aggregated per attack before joining the deduplicated attacks, and are never
joined to the oblast links. This prevents join fan-out from reloaded or multi-oblast attacks,
and reduces attacks with very many reports before the shuffle.
"""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, lookup, named_columns
from skyledger.operators.columns import with_missing_columns, with_columns
from skyledger.register.events import (
    TYPE_COLUMNS,
    TYPE_COUNTS,
    get_dated_attacks,
    get_dated_links,
    join_on_attack,
)
from skyledger.sources.schemas import check_columns

# Display names of the attack types.
TYPE_LABELS = {
    "uav": "Drones",
    "missile": "Missiles",
    "guided_bomb": "Guided bombs",
    "combined": "Combined attacks",
    "unknown": "Unknown type",
}

# Interception metrics include a report only if both of its counts are present and consistent.
IS_COMPARABLE: Sql = "intercepted_quantity >= 0 AND intercepted_quantity <= quantity"


def daily_totals(attacks: DataFrame, weapons: DataFrame) -> DataFrame:
    """Return daily totals of attacks, reported weapons, reports and comparable reports."""
    return aggregate_daily_totals(get_dated_attacks(attacks), weapons)


def aggregate_daily_totals(dated_attacks: DataFrame, weapons: DataFrame) -> DataFrame:
    """Compute `daily_totals` from attacks that are already deduplicated and dated."""
    check_columns(weapons.columns, "weapons")
    weapon_aggs = {
        "launched_reported": "sum(quantity)",
        "intercepted_reported": "sum(intercepted_quantity)",
        "reports": "count(*)",
        "comparable_reports": f"count_if({IS_COMPARABLE})",
    }
    weapon_totals = weapons.groupBy("attack_id").agg(*named_columns(**weapon_aggs))
    daily_aggs = named_columns(
        attack_records="count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in weapon_aggs},
        **TYPE_COUNTS,
    )
    return (
        join_on_attack(dated_attacks, weapon_totals, "left")
        .groupBy("day")
        .agg(*daily_aggs)
    )


def national_daily(totals: DataFrame) -> DataFrame:
    """Select the national attack and reported weapon counts per day from `daily_totals`."""
    return totals.drop("reports", "comparable_reports")


def interception_coverage(totals: DataFrame) -> DataFrame:
    """Count total, comparable and excluded weapon reports from `daily_totals`."""
    return totals.agg(
        *named_columns(
            total_records="coalesce(sum(reports), 0)",
            comparable_records="coalesce(sum(comparable_reports), 0)",
            excluded_records="coalesce(sum(reports - comparable_reports), 0)",
        )
    )


def attacks_per_day(attacks: DataFrame) -> DataFrame:
    """Return the attack counts of `national_daily`, for views that do not need weapon data."""
    daily_aggs = named_columns(attack_records="count(*)", **TYPE_COUNTS)
    return get_dated_attacks(attacks).groupBy("day").agg(*daily_aggs)


def oblast_daily(attacks: DataFrame, attack_regions: DataFrame) -> DataFrame:
    """Count attacks per day and oblast. A multi-oblast attack counts once in each oblast."""
    return aggregate_oblast_daily(get_dated_links(attacks, attack_regions))


def aggregate_oblast_daily(dated_links: DataFrame) -> DataFrame:
    """Compute `oblast_daily` from links that are already deduplicated and dated."""
    return dated_links.groupBy("day", "oblast").agg(
        *named_columns(attack_events="count(*)", **TYPE_COUNTS)
    )


def oblast_summary(daily_counts: DataFrame) -> DataFrame:
    """Aggregate `oblast_daily` into all-time totals per oblast, ranked by attack count."""
    summary_aggs = named_columns(
        attack_events="sum(attack_events)",
        active_days="count(*)",
        first_seen="min(day)",
        last_seen="max(day)",
        **{column: f"sum({column})" for column in TYPE_COLUMNS.values()},
    )
    return with_columns(
        daily_counts.groupBy("oblast").agg(*summary_aggs),
        position="row_number() OVER (ORDER BY attack_events DESC, oblast)",
    )


def attack_type_summary(attacks: DataFrame) -> DataFrame:
    """Count attacks per raw type value. The label is its display name, or else the value itself."""
    return aggregate_attack_types(get_dated_attacks(attacks))


def aggregate_attack_types(dated_attacks: DataFrame) -> DataFrame:
    """Compute `attack_type_summary` from attacks that are already deduplicated and dated."""
    counts = (
        dated_attacks.filter("attack_type IS NOT NULL").groupBy("attack_type").count()
    )
    return counts.selectExpr(
        "attack_type",
        f"coalesce({lookup('attack_type', TYPE_LABELS)}, attack_type) AS label",
        "count AS attack_records",
    )


def interception_by_type_daily(attacks: DataFrame, weapons: DataFrame) -> DataFrame:
    """Sum launched and intercepted weapons per day and category, using only comparable reports.

    A missing category falls back to the attack type.
    """
    return aggregate_interceptions(get_dated_attacks(attacks), weapons)


def aggregate_interceptions(dated_attacks: DataFrame, weapons: DataFrame) -> DataFrame:
    """Compute `interception_by_type_daily` from attacks that are already deduplicated and dated."""
    check_columns(weapons.columns, "weapons")
    weapon_totals = (
        with_missing_columns(weapons, {"category": "string"})
        .filter(IS_COMPARABLE)
        .groupBy("attack_id", "category")
        .agg(
            *named_columns(
                launched="sum(quantity)",
                intercepted="sum(intercepted_quantity)",
                reports="count(*)",
            )
        )
    )
    daily_aggs = named_columns(
        launched="sum(launched)",
        intercepted="sum(intercepted)",
        not_confirmed_intercepted="sum(launched) - sum(intercepted)",
        source_records="sum(reports)",
    )
    return (
        join_on_attack(weapon_totals, dated_attacks)
        .groupBy("day", *named_columns(category="coalesce(category, attack_type)"))
        .agg(*daily_aggs)
        .filter("category IS NOT NULL")
    )

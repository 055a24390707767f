"""Deduplicated attacks and oblast links, used by every rollup to avoid double counting."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, named_columns
from skyledger.functions.times import utc_day
from skyledger.operators.columns import with_missing_columns, with_columns
from skyledger.sources.schemas import check_columns

# Maps each attack type that rollups count separately to its output column.
TYPE_COLUMNS = {
    "uav": "uav_events",
    "missile": "missile_events",
    "guided_bomb": "guided_bomb_events",
}

TYPE_FLAGS: dict[str, Sql] = {
    f"is_{name}": f"attack_type <=> '{name}'" for name in TYPE_COLUMNS
}

TYPE_COUNTS: dict[str, Sql] = {
    column: f"count_if(is_{attack_type})"
    for attack_type, column in TYPE_COLUMNS.items()
}


def get_dated_attacks(attacks: DataFrame) -> DataFrame:
    """Return one row per attack that has a start time, with its UTC `day`, type and type flags.

    Rows with the same id are duplicates from reloads. The flags let rollups that only need
    per-type counts avoid shuffling the `attack_type` string.
    """
    check_columns(attacks.columns, "attacks")
    flag_aggs = {name: f"bool_or({flag})" for name, flag in TYPE_FLAGS.items()}
    deduplicated = (
        with_missing_columns(attacks, {"attack_type": "string"})
        .filter("attack_id IS NOT NULL AND started_at IS NOT NULL")
        .groupBy("attack_id")
        .agg(
            *named_columns(
                started_at="min(started_at)",
                attack_type="min(attack_type)",
                **flag_aggs,
            )
        )
    )
    return with_columns(deduplicated, day=utc_day("started_at"))


def deduplicate_links(attack_regions: DataFrame) -> DataFrame:
    """Return the distinct (attack_id, oblast) pairs where neither value is null."""
    check_columns(attack_regions.columns, "attack_regions")
    valid_links = attack_regions.filter("attack_id IS NOT NULL AND oblast IS NOT NULL")
    return valid_links.select("attack_id", "oblast").distinct()


def join_on_attack(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two DataFrames on `attack_id`, each already reduced to a few rows per attack.

    Both grow with the register, so neither is broadcast, however well its files compress.
    """
    return left.join(right.hint("merge"), "attack_id", how)


def get_dated_links(attacks: DataFrame, attack_regions: DataFrame) -> DataFrame:
    """Return one row per dated attack and affected oblast."""
    return join_on_attack(deduplicate_links(attack_regions), get_dated_attacks(attacks))

"""Daily rollup tables that dashboard views are built on.

A published snapshot already contains them, so its views never read raw data. For any other
location, they are aggregated from that location's register and raw sources.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from skyledger.context.tables import CONTEXT_BUILDERS, DAILY_TABLES, incident_daily_of
from skyledger.functions.times import utc_day
from skyledger.register.rollups import (
    attacks_per_day,
    interception_by_type_daily,
    oblast_daily,
)
from skyledger.sources.tables import Tables

_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    "national_daily": lambda tables: attacks_per_day(tables.table("attacks")),
    "oblast_daily": lambda tables: oblast_daily(
        *tables.require("attacks", "attack_regions")
    ),
    "interception_by_type_daily": lambda tables: interception_by_type_daily(
        *tables.require("attacks", "weapons")
    ),
    **CONTEXT_BUILDERS,
}


def load_daily_rollup(tables: Tables, name: str) -> DataFrame:
    """Load the published rollup if it exists; otherwise build it from the sources."""
    published = tables.optional(name)
    return _BUILDERS[name](tables) if published is None else published


def load_context_rollup(
    tables: Tables, source: str, count_incidents: bool = True
) -> DataFrame:
    """Load the daily rollup of a context source.

    Views that only need the days on which an oblast had incidents, not the counts, can pass
    `count_incidents=False`.
    """
    name = DAILY_TABLES[source]
    if source == "incidents" and not count_incidents and tables.optional(name) is None:
        return incident_daily_of(tables, count_once=False)
    return load_daily_rollup(tables, name)


def attack_days(tables: Tables) -> DataFrame:
    """Return a `day` column of all days with an attack. It may contain duplicates."""
    published = tables.optional("national_daily")
    if published is not None:
        return published.select("day")
    return tables.table("attacks").selectExpr(f"{utc_day('started_at')} AS day")


def get_latest_attack_day(tables: Tables) -> date | None:
    """Return the latest day with an attack, which is the end date of the standard periods."""
    return attack_days(tables).selectExpr("max(day)").first()[0]

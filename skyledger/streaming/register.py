"""Streaming jobs that aggregate attack register records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import named_columns
from skyledger.functions.times import utc_day
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.columns import union_all
from skyledger.operators.history import mark_new, with_keys_of
from skyledger.register.duplicates import EVENT_KEY_PARTS, extract_event_key_parts
from skyledger.register.events import TYPE_FLAGS, join_on_attack
from skyledger.register.rollups import aggregate_oblast_daily
from skyledger.scratch import temporary_table
from skyledger.session import run_in_parallel
from skyledger.sources.layouts import partition_by_bucket, partition_by_month
from skyledger.sources.store import Release, Store
from skyledger.streaming.runner import publish_batches, read_arriving

OBLAST_DAILY = "oblast_daily"
SEEN_FACTS = "seen_attacks_and_links"
EVENT_GROUPS = "event_groups"

# Columns of the incoming attack records required by these jobs.
ATTACK_INPUT_COLUMNS = ("attack_id", "started_at", "oblast", "attack_type")

_GROUP_AGGREGATIONS = {
    "group_size": "sum",
    "first_attack_id": "min",
    "last_attack_id": "max",
}


def count_attacks(
    landing: str, output: Store, interval: str | None = None
) -> StreamingQuery:
    """Update attack counts per day and oblast from separate attack and region link streams.

    Either side of the join can arrive arbitrarily late, so both are stored as state. Each pair is
    counted exactly once, in the micro-batch where both sides first become available.
    """

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        affected_df = _get_affected_attack_facts(batch_df, output)
        with temporary_table(affected_df) as facts_df:
            counts_df = aggregate_oblast_daily(_get_newly_matched_links(facts_df))
            new_df = facts_df.filter("is_new").drop("is_new")
            writes = [
                partial(
                    release.append, SEEN_FACTS, new_df, partition_by_bucket("attack_id")
                ),
                partial(release.accumulate, OBLAST_DAILY, counts_df, ["day", "oblast"]),
            ]
            run_in_parallel(output.spark, writes)

    stream_dfs = [
        read_arriving(output.spark, landing, "attacks")
        .select(*ATTACK_INPUT_COLUMNS)
        .drop("oblast"),
        read_arriving(output.spark, landing, "attack_regions"),
    ]
    return publish_batches(union_all(stream_dfs), output, process_batch, interval)


def review_duplicates(
    landing: str,
    output: Store,
    dictionary: OblastDictionary,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally upsert groups of attacks with the same hour, oblast and type.

    Single-row groups are also stored because a duplicate can arrive at any time.
    `read_duplicates` filters them out.
    """

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        aggregations = named_columns(
            group_size="count(*)",
            first_attack_id="min(attack_id)",
            last_attack_id="max(attack_id)",
        )
        keyed_df = extract_event_key_parts(batch_df, dictionary).dropna(
            subset=list(EVENT_KEY_PARTS)
        )
        groups_df = keyed_df.groupBy(*EVENT_KEY_PARTS).agg(*aggregations)
        layout = partition_by_month(utc_day("hour_start"), "hour_start")
        release.upsert(
            EVENT_GROUPS, groups_df, EVENT_KEY_PARTS, _GROUP_AGGREGATIONS, layout
        )

    stream_df = read_arriving(output.spark, landing, "attacks").select(
        *ATTACK_INPUT_COLUMNS
    )
    return publish_batches(stream_df, output, process_batch, interval)


def read_duplicates(store: Store) -> DataFrame:
    """Return the groups written by `review_duplicates` that have two or more rows."""
    return store.table(EVENT_GROUPS).filter("group_size > 1")


def _get_newly_matched_links(facts_df: DataFrame) -> DataFrame:
    """Join region links to their attacks, keeping the pairs where either side is new."""
    attacks_df = facts_df.filter("oblast IS NULL").drop("oblast")
    links_df = facts_df.filter("oblast IS NOT NULL").selectExpr(
        "attack_id", "oblast", "is_new AS is_new_link"
    )
    return join_on_attack(links_df, attacks_df).filter("is_new OR is_new_link")


def _get_affected_attack_facts(batch_df: DataFrame, output: Store) -> DataFrame:
    """Return distinct attacks (null oblast) and links for the batch's IDs, with an `is_new` flag."""
    valid_df = batch_df.filter(
        "attack_id IS NOT NULL AND (started_at IS NOT NULL OR oblast IS NOT NULL)"
    )
    incoming_df = valid_df.select(
        "attack_id", "oblast", *named_columns(day=utc_day("started_at"), **TYPE_FLAGS)
    )
    return mark_new(
        incoming_df, with_keys_of(output, SEEN_FACTS, batch_df, "attack_id")
    )

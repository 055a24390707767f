"""Detect possible duplicate attacks. They are flagged for review and never deleted."""

from pyspark.sql import DataFrame

from skyledger.functions.times import epoch_hour, utc_day, utc_hour, utc_hour_start
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.components import cluster_by_shared_keys
from skyledger.operators.skew import find_duplicate_key_rows
from skyledger.register.events import get_dated_links

EVENT_KEY_PARTS = ("hour_start", "oblast", "attack_type")


def extract_event_key_parts(
    attacks: DataFrame, dictionary: OblastDictionary
) -> DataFrame:
    """Return each row's attack id, start hour, canonical oblast and lowercased attack type."""
    return dictionary.with_canonical_name(
        attacks, "oblast", "canonical_oblast"
    ).selectExpr(
        "attack_id",
        f"{utc_hour_start('started_at')} AS hour_start",
        "canonical_oblast AS oblast",
        "lower(attack_type) AS attack_type",
    )


def possible_duplicates(attacks: DataFrame, dictionary: OblastDictionary) -> DataFrame:
    """Return every row with a duplicate `event_key`, along with its group size.

    The key is null if any of its parts is null. Such rows are indistinguishable, so they form a
    single skewed group, which usually holds half of the register.
    """
    event_key = f"""concat(
        string({utc_day("hour_start")}), ' ', lpad(string({utc_hour("hour_start")}), 2, '0'),
        ':00:00+00:00|', oblast, '|', attack_type
    )"""
    key_parts = extract_event_key_parts(attacks, dictionary)
    keyed_attacks = key_parts.selectExpr("attack_id", f"{event_key} AS event_key")
    return find_duplicate_key_rows(keyed_attacks, ["event_key"])


def find_duplicate_clusters(attacks: DataFrame, attack_regions: DataFrame) -> DataFrame:
    """Group attacks with the same start hour and type into connected components by shared oblast."""
    match_keys = get_dated_links(
        attacks.filter("attack_type IS NOT NULL"), attack_regions
    ).selectExpr(
        "attack_id AS item",
        f"{epoch_hour('started_at')} AS scope",
        # The length prefix prevents key collisions when a name contains the separator.
        "concat_ws('|', string(octet_length(oblast)), oblast, lower(attack_type)) AS key",
    )
    clusters = cluster_by_shared_keys(match_keys).filter("cluster_size > 1")
    return clusters.withColumnRenamed("item", "attack_id")

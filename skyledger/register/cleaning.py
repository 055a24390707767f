"""Normalize the register's string columns without dropping rows or imputing values."""

from pyspark.sql import DataFrame

from skyledger.functions.text import trim, trim_column
from skyledger.functions.times import parse_time
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.operators.columns import with_missing_columns


def clean_attacks(attacks: DataFrame, dictionary: OblastDictionary) -> DataFrame:
    """Trim and lowercase the categorical columns and add the canonical oblast name.

    Timestamps stored as strings are parsed. The transformation is idempotent.
    """
    attacks = with_missing_columns(
        attacks.drop("oblast_normalized"), {"ended_at": "timestamp"}
    )
    dtypes = dict(attacks.dtypes)
    timestamp_exprs = [
        f"{parse_time(name)} AS {name}" if dtypes[name] == "string" else name
        for name in ("started_at", "ended_at")
    ]
    return dictionary.with_canonical_name(
        attacks, "oblast", "oblast_normalized"
    ).selectExpr(
        "attack_id",
        *timestamp_exprs,
        f"{trim('oblast')} AS oblast",
        "oblast_normalized",
        f"lower({trim_column('attack_type')}) AS attack_type",
        f"lower({trim_column('confidence')}) AS confidence",
    )

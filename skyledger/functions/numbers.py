"""Numeric parsing, null-aware ratios and bucketing."""

from collections.abc import Mapping

from skyledger.functions.expressions import Sql, Value, first_match, literal
from skyledger.functions.text import matches, trim

_NUMBER_PATTERN = (
    r"(?U:^\s*)[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?(?U:\s*\z)"
)

# Fast path for common formats, which need no trimming and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,18}(?:\.\d*)?\z"
_PLAIN_INTEGER_PATTERN = r"^-?\d{1,18}(?:\.0*)?\z"

# Handled separately because a cast to decimal treats `0e99` as an overflow.
_ZERO_WITH_EXPONENT_PATTERN = r"(?U:^\s*)[+-]?(?:0+\.?0*|\.0+)[eE][+-]?\d+(?U:\s*\z)"


def parse_number(text: Sql) -> Sql:
    """Parse a finite decimal number as a double; null for invalid input such as `~12` or `NaN`."""
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite_value = f"nanvl(try_cast({trim(text)} AS DOUBLE) % double('Infinity'), NULL)"
    return f"""CASE
        WHEN {matches(text, _PLAIN_NUMBER_PATTERN)} THEN double({text})
        WHEN {matches(text, _NUMBER_PATTERN)} THEN {finite_value}
    END"""


def is_whole_number(text: Sql) -> Sql:
    """Check whether the text represents an integer, such as `7`, `7.0` or `1.5e3`.

    Inspects the digits directly, since a double would round `1.00000000000000001` to an integer.
    """
    int_part, frac_part, exponent = (
        f"regexp_extract({text}, {literal(_NUMBER_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    last_nonzero_pos = (
        f"length(trim(TRAILING '0' FROM concat({int_part}, {frac_part})))"
    )
    decimal_pos = f"length({int_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    return f"""({matches(text, _PLAIN_INTEGER_PATTERN)} OR (
        {matches(text, _NUMBER_PATTERN)} AND {last_nonzero_pos} <= greatest({decimal_pos}, 0)
    ))"""


def parse_count(text: Sql) -> Sql:
    """Parse an integer as an exact bigint; null if malformed, fractional or beyond 64 bits."""
    return f"""CASE
        WHEN {matches(text, _PLAIN_INTEGER_PATTERN)}
            THEN bigint(substring_index({text}, '.', 1))
        WHEN {matches(text, _ZERO_WITH_EXPONENT_PATTERN)} THEN 0
        WHEN {is_whole_number(text)}
            THEN try_cast(try_cast({trim(text)} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def ratio(numerator: Sql, denominator: Sql, default: float | None = None) -> Sql:
    """Return `numerator / denominator` if the denominator is positive, otherwise `default`."""
    return f"if({denominator} > 0, ({numerator}) / ({denominator}), {literal(default)})"


def percent(part: Sql, total: Sql, default: float | None = None) -> Sql:
    """Return `part` as a percentage of `total` if the total is positive, otherwise `default`."""
    return ratio(f"100D * ({part})", total, default)


def percent_change(current: Sql, previous: Sql) -> Sql:
    """Return the percentage change from `previous`; null unless `previous` is positive."""
    return percent(f"{current} - {previous}", previous)


def bucket_by_lower_bound(
    value: Sql, lower_bounds: Mapping[Value, float], default: Value
) -> Sql:
    """Return the first bucket whose lower bound is at or below the value, or `default`."""
    conditions = {
        label: f"{value} >= {literal(bound)}" for label, bound in lower_bounds.items()
    }
    return first_match(conditions, default)


def bucket_by_upper_bound(
    value: Sql, upper_bounds: Mapping[Value, float], default: Value
) -> Sql:
    """Return the first bucket whose upper bound is at or above the value, or `default`."""
    conditions = {
        label: f"{value} <= {literal(bound)}" for label, bound in upper_bounds.items()
    }
    return first_match(conditions, default)

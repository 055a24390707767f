"""Timestamp parsing and UTC date arithmetic.

Spark's `to_date`, `hour` and `date_trunc` depend on the session time zone. These helpers use
epoch offsets instead, so they return the same UTC dates on every cluster.
"""

from skyledger.functions.expressions import Sql, literal
from skyledger.functions.text import matches, trim

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

GRAINS = ("day", "week", "month")

_TIMESTAMP_PATTERN = (
    r"(?U:^\s*)(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?)?(?U:\s*\z)"
)

# A Z is appended before parsing. It sets the zone to UTC, or is ignored if a zone is present.
_TIME_FORMAT = "yyyy-MM-dd[[' ']['T']HH:mm[:ss[.SSSSSS]]]XXX['Z']"

# Fast path for common formats (unpadded, UTC, whole seconds), which only need a plain cast.
_PLAIN_TIMESTAMP_PATTERN = (
    r"^[1-9]\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\+00:00|Z)?)?)?\z"
)


def parse_time(text: Sql) -> Sql:
    """Parse `YYYY-MM-DD[ HH:MM[:SS[.f]][zone]]` as a timestamp; null for any other format.

    The time defaults to midnight and the zone to UTC. The patterns validate the format; Spark
    then rejects invalid dates and times.
    """
    timestamp_ntz = f"try_cast(substring({text}, 1, 19) AS TIMESTAMP_NTZ)"
    return f"""CASE
        WHEN {matches(text, _PLAIN_TIMESTAMP_PATTERN)}
            THEN timestamp_seconds(to_unix_timestamp({timestamp_ntz}))
        WHEN {matches(text, _TIMESTAMP_PATTERN)}
            THEN try_to_timestamp(concat({trim(text)}, 'Z'), {literal(_TIME_FORMAT)})
    END"""


def epoch_hour(instant: Sql) -> Sql:
    """Return the number of hours since the Unix epoch, rounded down."""
    return f"floor(unix_seconds({instant}) / 3600)"


def utc_hour_start(instant: Sql) -> Sql:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({epoch_hour(instant)} * 3600)"


def utc_hour(instant: Sql) -> Sql:
    """Return the UTC hour of the day, from 0 to 23."""
    return f"int(pmod({epoch_hour(instant)}, 24))"


def utc_day(instant: Sql) -> Sql:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))"


def utc_midnight(day: Sql) -> Sql:
    """Return the timestamp at the start of a UTC day."""
    return f"timestamp_micros(unix_date({day}) * {MICROS_PER_DAY})"


def floor_micros(micros: Sql, interval_micros: Sql) -> Sql:
    """Round epoch microseconds down to a multiple of `interval_micros`."""
    return f"({micros} - pmod({micros}, {interval_micros}))"


def micros_between(start: Sql, end: Sql) -> Sql:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def age_in_days(start: Sql, end: Sql) -> Sql:
    """Count full 24-hour periods between two timestamps, clamped at 0; null if either is null."""
    return f"if({start} > {end}, 0, int({micros_between(start, end)} DIV {MICROS_PER_DAY}))"


def month_start(day: Sql) -> Sql:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'MONTH')"


def week_start(day: Sql) -> Sql:
    """Return the Monday on or before the date."""
    return f"date_sub({day}, weekday({day}))"


def chart_bucket(day: Sql, grain: Sql) -> Sql:
    """Return the date's bucket label. Chart weeks end on Monday and are labeled by that date."""
    return f"""CASE {grain}
        WHEN 'month' THEN {month_start(day)}
        WHEN 'week' THEN next_day(date_sub({day}, 1), 'Monday')
        ELSE {day}
    END"""


def chart_step(grain: Sql) -> Sql:
    """Return the interval between consecutive buckets at the given grain."""
    return f"""CASE {grain}
        WHEN 'month' THEN make_interval(0, 1)
        WHEN 'week' THEN make_interval(0, 0, 1)
        ELSE make_interval(0, 0, 0, 1)
    END"""


def format_local_time(instant: Sql, time_zone: str) -> Sql:
    """The wall-clock time in a named zone, written like `31.01.2025 17:05`."""
    # Use to_csv because it accepts an explicit time zone; date_format uses the session's.
    options = (
        f"map('timestampFormat', 'dd.MM.yyyy HH:mm', 'timeZone', {literal(time_zone)})"
    )
    return f"if({instant} IS NULL, NULL, to_csv(struct({instant}), {options}))"

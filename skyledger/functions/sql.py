"""DuckDB SQL helpers for parsing text, timestamps and lists.

Each package's `sql` module holds reference implementations of its queries, written for clarity
rather than scale. The tests run them on DuckDB and compare the results with Spark's. They share
no code with the Spark implementation, and the jobs never import them.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_QUOTED_PATTERN = r"""(?:''[^'']*''|"[^"]*")"""
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d{2}-\d{2}"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"(coalesce({trim_whitespace(text)}, '') = '')"


def parse_timestamp(text: str) -> str:
    """Parse a string into a timezone-naive UTC timestamp."""
    text = trim_whitespace(text)
    local_ts = (
        rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    sign, hours, minutes = (
        rf"regexp_extract({text}, '([+-])(\d\d):(\d\d)$', {group})"
        for group in (1, 2, 3)
    )
    offset = f"({sign} || '1')::INT * (try_cast({hours} AS INT) * 60 + try_cast({minutes} AS INT))"
    utc_ts = f"{local_ts} - to_minutes(coalesce({offset}, 0))"
    return f"(CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN {utc_ts} END)"


def to_utc(instant: str) -> str:
    """Convert a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({instant}))"


def parse_number(text: str) -> str:
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    is_valid = f"regexp_full_match({trim_whitespace(text)}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"(CASE WHEN {is_valid} THEN {value} END)"


def parse_tokens(text: str) -> str:
    text = f"coalesce({trim_whitespace(text)}, '')"
    item_pattern = f"{_WHITESPACE_PATTERN}*{_QUOTED_PATTERN}{_WHITESPACE_PATTERN}*"
    return _trim_and_drop_blanks(rf"""CASE
        WHEN {text} = '{{}}' THEN []
        WHEN regexp_full_match({text}, '\[({item_pattern},)*({item_pattern}|{_WHITESPACE_PATTERN}*)\]')
            THEN [quoted[2:-2] FOR quoted IN regexp_extract_all({text}, '{_QUOTED_PATTERN}')]
        ELSE regexp_split_to_array({text}, ',{_WHITESPACE_PATTERN}*|{_WHITESPACE_PATTERN}+and{_WHITESPACE_PATTERN}+')
    END""")


def split_pipe_delimited(text: str) -> str:
    return _trim_and_drop_blanks(f"string_split(coalesce({text}, ''), '|')")


def full_days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::INT"


def canonicalize_name(raw_name: str) -> str:
    alias_lookup = f"SELECT k.oblast FROM oblast_aliases k WHERE k.alias = lower({trim_whitespace(raw_name)})"
    return f"coalesce(({alias_lookup}), {trim_whitespace(raw_name)})"


def generate_date_range(start: str, end: str) -> str:
    """Generate one row per date from `start` to `end`, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def _trim_and_drop_blanks(tokens: str) -> str:
    return f"[{trim_whitespace('piece')} FOR piece IN ({tokens}) IF {trim_whitespace('piece')} <> '']"

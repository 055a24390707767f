"""Table-driven tests for row-level expressions. The malformed values are synthetic."""

import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import pytest

from skyledger.functions import numbers, text, times
from skyledger.functions.expressions import literal
from tests.helpers import make_dataframe, rows, utc


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dict to its value."""

    def assert_expression(expression, expected, data_type="string"):
        cases_df = make_dataframe(
            spark, f"n int, value {data_type}", enumerate(expected)
        )
        results = rows(cases_df.selectExpr("n", f"{expression('value')} AS result"))
        assert {
            value: result for value, (_, result) in zip(expected, results)
        } == expected

    return assert_expression


@pytest.mark.parametrize(
    "value", ["it's", "a\\b\\", "${spark.app.name}", "\\u0041", "é\n😀", "%_"]
)
def test_literal_round_trips_through_sql(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


@pytest.mark.parametrize("trim", [text.trim, text.trim_column])
def test_trim_strips_only_leading_and_trailing_unicode_whitespace(check, trim):
    padded = {f"{space}a b": "a b" for space in text.WHITE_SPACE}
    padded |= {f"Ї{space}": "Ї" for space in text.WHITE_SPACE}
    check(trim, padded | {"": "", " ": "", None: None, "\u200bx": "\u200bx", "Р": "Р"})


def test_is_blank_matches_null_empty_or_whitespace(check):
    blank_cases = dict.fromkeys([*text.WHITE_SPACE, "", None], True)
    check(
        text.is_blank,
        blank_cases | dict.fromkeys(["a", " a", "~", "😀", "\u200b"], False),
    )


def test_list_tokens(check):
    expected = {
        "['a', \"b'c\" , ' d ',]": ["a", "b'c", "d"],
        "['a, b', 'c and d', '']": ["a, b", "c and d"],
        "a and b,c\u00a0and\td, and e": ["a", "b", "c", "d", "and e"],
        "a and  and b": ["a", "and b"],
        "a and and b": ["a", "and b"],
        "a ,and b and , c": ["a", "and b", "c"],
        "Sandy And band": ["Sandy And band"],
        "['a', 'b'": ["['a'", "'b'"],
        "[a, b]": ["[a", "b]"],
        "['a' 'b']": ["['a' 'b']"],
        **dict.fromkeys([None, "", " [] ", "{}", ","], []),
    }
    check(text.list_tokens, expected)


def test_list_tokens_parses_very_long_input(check):
    names = [f"place {number}" for number in range(30_000)]
    check(
        text.list_tokens, {str(names): names, "a" + " " * 200_000 + "and b": ["a", "b"]}
    )


def test_pipe_entries_and_tags(check):
    check(text.pipe_entries, {" a || b ": ["a", "b"], "|": [], None: []})
    matches = dict.fromkeys(["uav", "uav|x", "x|uav", "|uav|"], True)
    non_matches = dict.fromkeys(["UAV", "x| uav", "uav_sighting", "xuav|y", ""], False)
    check(lambda value: text.has_tag(value, "uav"), matches | non_matches)


def test_parse_time_accepts_all_supported_formats(check):
    expected = {
        "2025-01-03": utc("2025-01-03"),
        "\t2025-01-03\u00a0": utc("2025-01-03"),
        "2025-01-01 20:00": utc("2025-01-01 20:00"),
        "2025-01-01T20:00Z": utc("2025-01-01 20:00"),
        "2025-01-01 00:30+02:00": utc("2024-12-31 22:30"),
        "2025-01-01 20:00:01+00:00": utc("2025-01-01 20:00:01"),
        "2025-01-01T20:00:01.5-03:30": utc("2025-01-01 23:30:01.500"),
        "2024-02-29 23:59:59.999999": utc("2024-02-29 23:59:59.999999"),
        "1969-12-31 23:59:59": utc("1969-12-31 23:59:59"),
        # This wall-clock time falls in a DST gap in the session time zone.
        "2025-03-09 02:30": utc("2025-03-09 02:30"),
        " 2025-03-09 02:30": utc("2025-03-09 02:30"),
    }
    check(times.parse_time, expected)


def test_parse_time_returns_null_for_invalid_input(check):
    invalid = [
        *(
            None,
            "",
            "today",
            "2025",
            "2025-1-3",
            "03.01.2025",
            "2025-02-30",
            "0000-01-01",
        ),
        *("2025-01-01 24:00", " 2025-01-01 24:00", "2025-01-01 10:60", "2025-01-01 10"),
        *("2025-01-01 23:59:60", "2025-01-01 10:00:00.1234567", "2025-01-01Z"),
        *(
            "2025-01-01 10:00 +02:00",
            "2025-01-01 10:00+02",
            "2025-01-01 10:00+02:75",
            "٢٠٢٥-01-01",
        ),
    ]
    check(times.parse_time, dict.fromkeys(invalid))


def generate_mutations(samples, alphabet, count=3000):
    """Yield random samples with up to two characters replaced, inserted or deleted."""
    rng = random.Random(7)
    for _ in range(count):
        characters = list(rng.choice(samples))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randint(0, 1)] = rng.choice([*alphabet, ""])
        yield "".join(characters)


def test_parse_time_matches_python_on_fuzzed_input(check):
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"

    def parse(value):
        try:
            parsed = datetime.fromisoformat(re.fullmatch(pattern, value.strip())[0])
        except (TypeError, ValueError):
            return None
        parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
        return parsed if abs(parsed.utcoffset()) <= timedelta(hours=18) else None

    basic_samples = ["2024-02-29", "2025-11-02 01:30", "1999-12-31T23:59:59Z"]
    offset_samples = ["2025-01-01 10:00:00+00:00", "2025-06-01T10:00:00.125-03:30"]
    values = generate_mutations(basic_samples + offset_samples, "0123459-:+TZ. \n")
    check(times.parse_time, {value: parse(value) for value in values})


def test_parse_count_matches_python_on_fuzzed_input(check):
    def parse(value):
        try:
            number = Decimal(value)
        except InvalidOperation:
            return None
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == int(number)
            else None
        )

    values = generate_mutations(
        ["12", "-7.00", "1.25e2", "9223372036854775807", "300e-2"], "019.e-+ "
    )
    check(numbers.parse_count, {value: parse(value) for value in values})


def test_parse_number(check):
    valid = {
        "7": 7.0,
        " -7.50\t": -7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1e300": 1e300,
    }
    invalid = [
        "~12",
        "3-5",
        "1,200",
        "NaN",
        "Infinity",
        "1e999",
        "7d",
        "0x1p3",
        ".",
        "e5",
        "",
    ]
    check(numbers.parse_number, valid | dict.fromkeys([*invalid, None]))


def test_parse_count_is_exact_to_64_bits(check):
    valid = {
        "7.0": 7,
        " -3 ": -3,
        "1.5e3": 1500,
        "1200e-2": 12,
        "0e-400": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1e40",
        "2.5",
        "1.00000000000000000001",
        "1e-400",
        "x",
        None,
    ]
    check(numbers.parse_count, valid | dict.fromkeys(invalid))


def test_day_and_hour_are_extracted_in_utc(check):
    after_midnight = utc("2025-01-01 00:30")
    pre_epoch = utc("1969-12-31 23:59:59.5")
    check(
        times.utc_day,
        {after_midnight: date(2025, 1, 1), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(times.utc_hour, {after_midnight: 0, pre_epoch: 23, None: None}, "timestamp")


def test_chart_weeks_end_and_calendar_weeks_start_on_monday(check):
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    week_end_dates = {monday: monday, tuesday: date(2025, 1, 13)}
    check(lambda value: times.chart_bucket(value, "'week'"), week_end_dates, "date")
    check(times.week_start, {monday: monday, tuesday: monday}, "date")


def test_age_counts_full_days_and_is_never_negative(check):
    ages = {
        utc("2025-01-08"): 2,
        utc("2025-01-08 00:00:01"): 1,
        utc("2025-02-01"): 0,
        None: None,
    }
    as_of = "TIMESTAMP'2025-01-10 00:00:00Z'"
    check(lambda value: times.age_in_days(value, as_of), ages, "timestamp")


def test_format_local_time_handles_dst(check):
    expected = {
        utc("2025-01-31 15:05:59"): "31.01.2025 17:05",
        utc("2025-06-30 21:30"): "01.07.2025 00:30",
        None: None,
    }
    check(
        lambda value: times.format_local_time(value, "Europe/Kyiv"),
        expected,
        "timestamp",
    )


def test_percent_change_and_bucket_bounds(check):
    check(lambda value: numbers.percent_change("6", value), {4: 50.0, 0: None}, "int")
    lower_cases = {75.0: "high", 74.9: "low"}
    check(
        lambda value: numbers.bucket_by_lower_bound(value, {"high": 75.0}, "low"),
        lower_cases,
        "double",
    )
    upper_cases = {2.5: "low", 2.51: "high"}
    check(
        lambda value: numbers.bucket_by_upper_bound(value, {"low": 2.5}, "high"),
        upper_cases,
        "double",
    )

"""Small synthetic tables covering edge cases: ties, nulls, whitespace and malformed text."""

import json
import math
import random
from datetime import date, timedelta

from tests.helpers import ALIASES, COAST, NORTH, box, feature, utc

OBLASTS = [NORTH, NORTH, COAST, "Hills", "hills", "Ｚone", "😀", "", None]
OBLAST_SPELLINGS = [
    *OBLASTS,
    "north",
    " NORTH\xa0",
    "ПІВНІЧНА",
    "nord",
    "coas",
    "Port O'Vel",
    "\u2003",
]
ATTACK_TYPES = [
    "uav",
    "uav",
    "missile",
    "guided_bomb",
    "UAV",
    " uav",
    "combined",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-12-01 24:00",
    "2025-12-1",
    "2025-12-01Z",
]
NUMBERS = ["0", "3", "7.0", " 12\t", "-2", "-0", "2.5", "1e2", "+4", ".5", "5."]
INVALID_NUMBERS = ["~12", "1,200", "NaN", "1e999", "7d", " ", "", None]
COUNTS = [0, 1, 2, 5, 9, -1, None]
METRICS = [0.1, 0.102, 0.12, 0.2, 0.25, 0.3, math.nan, None]
URLS = [
    "https://rescue.example",
    "https://press.example/a.jpg",
    "https://press.example.org/a.jpg",
    "https://north.example:8/a",
    "http://south.example/a",
    "photos/a.jpg",
    " ",
]
BOUNDARIES = [
    feature(1, NORTH, [box(0, 0, 4, 4), box(1, 1, 2, 2)], [box(5, 5, 6, 6)]),
    feature(2, COAST, [[[3, 0], [7, 2], [3, 4], [5, 2], [3, 0]]]),
    feature(3, COAST, [box(3, 3, 5.5, 5.5)]),
    feature(4, "Lake", [box(1, 1, 2, 2)]),
    feature(5, "Open", [box(0, 0, 9, 9)[:-1]]),
    feature(6, "Country", [box(0, 0, 9, 9)], admin_level="2"),
    feature(7, None, [box(0, 0, 9, 9)]),
    feature(8, "", [box(0, 4, 2, 6)]),
    {"feature_id": 9, "name": "Lost", "admin_level": "4", "geometry": "{"},
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        days_back = int(rng.expovariate(1 / 45)) % 220
        return utc("2026-01-01") - timedelta(
            days_back, minutes=choice([0, 0, 30, 360, 1439])
        )

    def fuzz_timestamp(timestamp):
        variants = [
            f"{timestamp:%Y-%m-%d %H:%M}",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
            f"\xa0{timestamp:%Y-%m-%d %H:%M:%S}.0\n",
            f"{timestamp + timedelta(hours=2):%Y-%m-%dT%H:%M}+02:00",
            f"{timestamp - timedelta(minutes=210):%Y-%m-%d %H:%M:%S}.000001-03:30",
            f"{timestamp:%Y-%m-%d}",
        ]
        return choice([*variants, choice(INVALID_TIMESTAMPS)])

    def sample_non_empty(values, max_count):
        return [
            value for value in rng.choices(values, k=rng.randint(0, max_count)) if value
        ]

    def fuzz_oblast_list():
        names = sample_non_empty(OBLAST_SPELLINGS, 4)
        quoted = ", ".join(
            f'"{name}"' if "'" in name else f"'{name}'" for name in names
        )
        joined = choice([", ", " and ", "\tand\xa0", " And "]).join(names)
        return choice(
            [f"[{quoted}]", f" [{quoted},] ", f"[{quoted}", joined, "{}", None]
        )

    def generate_with_duplicates(make_row, count):
        records = [make_row(index) for index in range(count)]
        records += rng.choices(records, k=count // 5) + [records[0]] * (count // 2)
        return rng.sample(records, len(records))

    def random_attack_id():
        return choice([rng.randint(-20, 420)] * 4 + [7, None])

    def make_raw_attack(_):
        return {
            "time_start": fuzz_timestamp(random_timestamp()),
            "time_end": fuzz_timestamp(random_timestamp()),
            "model": choice(
                ["SHAHED", " x-drone ", "Kabul", "guided bomb, uav", 'R"1\\', "", None]
            ),
            "launched": choice(NUMBERS + INVALID_NUMBERS),
            "destroyed": choice(NUMBERS + INVALID_NUMBERS),
            "affected_region": fuzz_oblast_list(),
            "target_main": fuzz_oblast_list(),
            "source": choice(["https://news.example/1", 'a,"b"\r\nc\\', " ", "", None]),
        }

    def make_raw_incident(_):
        coords = [
            "0",
            "-0.0",
            "0.5",
            "1",
            "1.0",
            "1.5",
            "2",
            "3.5",
            " 4",
            "5",
            "5.25",
            "6e0",
            "x",
        ]
        return {
            "datetime": fuzz_timestamp(random_timestamp()),
            "lon": choice(coords),
            "lat": choice([*coords, "95"]),
            "place_name": choice(OBLAST_SPELLINGS),
            "event_type": choice(
                ["uav", "uav|airstrike", "a|airstrike|b", "|uav|", "UAV", None]
            ),
            "headline": choice(["Fire", " FIRE ", "Smoke", "Blast", "", " ", None]),
        }

    def make_raw_alert(_):
        start = random_timestamp()
        end = start + timedelta(minutes=choice([-5, 0, 1, 30, 330, 360, 1440, 9000]))
        times = {
            "started_at": fuzz_timestamp(start),
            "finished_at": fuzz_timestamp(end),
        }
        return {"region": choice(OBLAST_SPELLINGS), **times}

    def make_attack(index):
        return {
            "attack_id": index - 10,
            "started_at": choice([random_timestamp()] * 9 + [None]),
            "oblast": choice(OBLAST_SPELLINGS),
            "attack_type": choice(ATTACK_TYPES),
            "confidence": choice(["reported", " Reported", "guess", "", None]),
            "created_at": random_timestamp(),
        }

    def make_weapon():
        counts = {"quantity": choice(COUNTS), "intercepted_quantity": choice(COUNTS)}
        return {
            "attack_id": random_attack_id(),
            "category": choice(ATTACK_TYPES),
            **counts,
        }

    def make_casualty():
        count_columns = ("killed", "injured", "children_killed", "children_injured")
        return {
            "attack_id": random_attack_id(),
            **{name: choice(COUNTS) for name in count_columns},
        }

    def make_event_card():
        return {
            "event_id": choice([str(rng.randint(0, 300)), None]),
            "date": fuzz_timestamp(random_timestamp()),
            "oblast": choice(OBLASTS),
            **{
                name: choice(["Text"] * 5 + ["\t", None])
                for name in ("title", "summary", "damage")
            },
            "source_name": choice(["Office", "office", None]),
            "source_url": choice([*URLS, "https://press.example\n", None]),
            "image_urls": choice([" | ".join(sample_non_empty(URLS, 5)), "|", None]),
            "image_alts": choice(
                ["|".join(sample_non_empty(["Roof", " Yard ", " "], 4)), None]
            ),
            "is_verified": choice(["true", "TRUE", "true", " true", "no", None]),
        }

    def make_model_metrics():
        metrics = {
            "brier_score": choice(METRICS),
            "average_precision": choice(METRICS[:-2] + [None]),
        }
        return choice([metrics] * 4 + [None])

    def make_run_report(index):
        rates = [0, 0.1, 0.25, 0.4, 0.9, "0.3", " 0.2 ", "n/a", None, -1]
        count_fields = ("unmapped_region_rows", "blocking_errors", "warnings")
        quality = {
            "region_coverage_rate": choice(rates),
            "recent_region_coverage_90d": choice(rates),
            **{name: choice([0, 0, 0, 3, "2", 2.7, "", True]) for name in count_fields},
            "model_ready_for_serving": choice([True, True, True, False, "true", 1]),
        }
        payload = json.dumps(quality)
        return {
            "run_id": index * index - 50,
            "deployment": choice(["main", "main", "main", "desk", "Desk"]),
            "generated_at": random_timestamp(),
            "latest_source_event_at": fuzz_timestamp(random_timestamp()),
            "quality_json": choice(
                [payload] * 9 + [payload[:-1], f"{payload} x", f"[{payload}]", None]
            ),
            "status": choice([None] * 4 + ["blocked_unverified_outcomes", "other"]),
            "holdout_start": fuzz_timestamp(random_timestamp()),
            "champion_data_end": fuzz_timestamp(random_timestamp() - timedelta(60)),
            **{
                role: make_model_metrics()
                for role in ("candidate", "baseline", "champion")
            },
        }

    def make_observation_day():
        midnight = utc("2026-01-01") - timedelta(rng.randint(0, 230))
        return {
            "oblast": choice(OBLASTS),
            "day": fuzz_timestamp(midnight),
            "observed_complete": choice([True] * 8 + [False, None]),
            "source_reference": choice(["audit"] * 8 + ["\xa0", None]),
        }

    fetch_dates = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 11, 3),
        date(2026, 1, 5),
    ]
    return {
        "raw_attacks": [
            {**row, "fetched_on": choice(fetch_dates)}
            for row in generate_with_duplicates(make_raw_attack, 400)
        ],
        "raw_incidents": [
            {**row, "file_month": choice(["2025-11", "2025-12"])}
            for row in generate_with_duplicates(make_raw_incident, 1500)
        ],
        "raw_alerts": generate_with_duplicates(make_raw_alert, 600),
        "attacks": generate_with_duplicates(make_attack, 400),
        "attack_regions": [
            {"attack_id": random_attack_id(), "oblast": choice(OBLASTS)}
            for _ in range(900)
        ],
        "weapons": [make_weapon() for _ in range(900)],
        "casualties": [make_casualty() for _ in range(400)],
        "event_cards": [make_event_card() for _ in range(300)],
        "run_reports": [make_run_report(index) for index in range(700)],
        "observation_days": [make_observation_day() for _ in range(1200)],
        "boundaries": BOUNDARIES,
        "oblast_aliases": ALIASES,
    }

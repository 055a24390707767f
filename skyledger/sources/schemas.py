"""Input table schemas and required-column validation."""

from collections.abc import Iterable, Mapping

from skyledger.errors import InvalidInputError

Columns = Mapping[str, str]


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# The columns of an attack record as the source publishes it.
SOURCE_COLUMNS = (
    "time_start",
    "time_end",
    "model",
    "launched",
    "destroyed",
    "affected_region",
    "target_main",
    "source",
)

# The columns of a curated news card.
CARD_COLUMNS = (
    "event_id",
    "date",
    "oblast",
    "title",
    "attack_types",
    "summary",
    "damage",
    "casualties",
    "source_name",
    "source_url",
    "image_urls",
    "image_alts",
    "image_license",
    "is_verified",
)

INCIDENT_COLUMNS = ("datetime", "lon", "lat", "place_name", "event_type", "headline")

MODEL_ROLES = ("candidate", "baseline", "champion")
MODEL_METRICS_SCHEMA = (
    "struct<test_rows: bigint, positives: bigint, brier_score: double,"
    " average_precision: double, roc_auc: double, balanced_accuracy: double>"
)

TABLES: dict[str, Columns] = {
    "raw_attacks": {
        "record_no": "bigint",
        "fetched_on": "date",
        **_string_columns(*SOURCE_COLUMNS),
    },
    "raw_incidents": {
        "incident_no": "bigint",
        **_string_columns("file_month", *INCIDENT_COLUMNS),
    },
    "raw_alerts": _string_columns("region", "started_at", "finished_at"),
    "attacks": {
        "attack_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        **_string_columns("oblast", "attack_type", "confidence", "description"),
        "created_at": "timestamp",
    },
    "attack_regions": {"attack_id": "bigint", "oblast": "string"},
    "weapons": {
        "weapon_id": "bigint",
        "attack_id": "bigint",
        **_string_columns("category", "type"),
        "quantity": "bigint",
        "intercepted_quantity": "bigint",
    },
    "casualties": {
        "casualty_id": "bigint",
        "attack_id": "bigint",
        "killed": "bigint",
        "injured": "bigint",
        "children_killed": "bigint",
        "children_injured": "bigint",
        "source_id": "bigint",
    },
    "event_cards": {"card_no": "bigint", **_string_columns(*CARD_COLUMNS)},
    "run_reports": {
        "run_id": "bigint",
        "deployment": "string",
        "generated_at": "timestamp",
        **_string_columns("latest_source_event_at", "quality_json", "status"),
        **_string_columns("holdout_start", "champion_data_end"),
        **dict.fromkeys(MODEL_ROLES, MODEL_METRICS_SCHEMA),
    },
    "observation_days": {
        **_string_columns("oblast", "day"),
        "observed_complete": "boolean",
        "source_reference": "string",
    },
    "boundaries": {
        "feature_id": "bigint",
        **_string_columns("name", "admin_level", "geometry"),
    },
    "oblast_aliases": _string_columns("alias", "oblast"),
}

# Inputs missing any of these columns are rejected. Other columns are optional and default to null.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_attacks": ("time_start", "model", "launched", "destroyed", "source"),
    "raw_incidents": INCIDENT_COLUMNS,
    "raw_alerts": ("region", "started_at", "finished_at"),
    "attacks": ("attack_id", "started_at"),
    "attack_regions": ("attack_id", "oblast"),
    "weapons": ("attack_id", "quantity", "intercepted_quantity"),
    "event_cards": CARD_COLUMNS,
    "observation_days": ("oblast", "day", "observed_complete", "source_reference"),
    "boundaries": ("feature_id", "name", "geometry"),
    "oblast_aliases": ("alias", "oblast"),
}

# Columns that are omitted rather than null-filled, because missing and null differ in meaning.
OMITTED_IF_ABSENT = ("admin_level",)

# Each table's arrival-order column. It is generated on read for files that lack it.
ORDER_COLUMNS = {
    "raw_attacks": "record_no",
    "raw_incidents": "incident_no",
    "weapons": "weapon_id",
    "casualties": "casualty_id",
    "event_cards": "card_no",
}

# Regexes that extract a column's value from the CSV file name when the header lacks the column.
FILE_NAME_COLUMNS = {"file_month": r"(?<!\d)\d{4}-\d\d(?!\w)"}

# Legacy column names mapped to their current names.
HEADER_ALIASES = {"affected region": "affected_region"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def normalize_header(names: Iterable[str]) -> list[str]:
    """Trim column names and replace each legacy name unless its current name is also present."""
    trimmed = [name.strip() for name in names]
    renames = {old: new for old, new in HEADER_ALIASES.items() if new not in trimmed}
    return [renames.get(name, name) for name in trimmed]


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise `InvalidInputError` listing all missing required columns, if there are any."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise InvalidInputError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def check_columns(columns: Iterable[str], table_name: str) -> None:
    """Validate that an input has all required columns of the declared table."""
    require_columns(columns, REQUIRED_COLUMNS[table_name], table_name)

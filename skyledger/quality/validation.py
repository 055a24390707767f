"""Data quality checks for the register's allowed values, keys and referential integrity."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    Sql,
    literal,
    named_columns,
    is_in,
    explode_structs,
    struct_of,
)
from skyledger.operators.columns import union_all
from skyledger.operators.joins import repeated_keys
from skyledger.sources.documents import from_documents

# The columns required to validate attacks, and the allowed confidence values.
ATTACK_COLUMNS = ("attack_id", "started_at", "oblast", "attack_type", "confidence")
CONFIDENCE_LEVELS = ("confirmed", "probable", "reported", "unverified")

_ERROR_COLUMNS = {"error": "string", "value": "string", "row_count": "bigint"}


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the same column of a parent table."""

    rule: str
    column: str
    parent: str


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, not-null, foreign key and unique constraints."""

    key: tuple[str, ...]
    required: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique_name: tuple[str, ...] = ()


_ATTACK_FK = ForeignKey("unknown_attack", "attack_id", "attacks")
_SOURCE_FK = ForeignKey("unknown_source", "source_id", "sources")
_GEOGRAPHY_FK = ForeignKey("unknown_place", "geo_id", "geography")

# The relational model of the register.
CONSTRAINTS = {
    "sources": Constraints(
        ("source_id",), ("source_name", "source_url", "source_type")
    ),
    "geography": Constraints(
        ("geo_id",), ("oblast",), (), ("oblast", "raion", "settlement")
    ),
    "attacks": Constraints(
        ("attack_id",), ("started_at", "attack_type", "confidence"), (_GEOGRAPHY_FK,)
    ),
    "attack_regions": Constraints(
        ("attack_id", "oblast"), ("attack_id", "oblast"), (_ATTACK_FK, _GEOGRAPHY_FK)
    ),
    "attack_sources": Constraints(
        ("attack_id", "source_id"), ("attack_id", "source_id"), (_ATTACK_FK, _SOURCE_FK)
    ),
    "weapons": Constraints(
        ("weapon_id",), ("attack_id", "category"), (_ATTACK_FK, _SOURCE_FK)
    ),
    "casualties": Constraints(
        ("casualty_id",), ("attack_id", "killed", "injured"), (_ATTACK_FK, _SOURCE_FK)
    ),
    "alerts": Constraints(("alert_id",), ("started_at",), (_SOURCE_FK,)),
}


def find_validation_errors(attacks: DataFrame) -> DataFrame:
    """Return one row per validation error with its row count, or no rows if all are valid.

    If required columns are missing, only that error is reported.
    """
    missing_columns = sorted(set(ATTACK_COLUMNS) - set(attacks.columns))
    if missing_columns:
        error = {"error": "missing_columns", "value": ", ".join(missing_columns)}
        return from_documents(attacks.sparkSession, [error], _ERROR_COLUMNS)

    def build_error_rows(
        df: DataFrame, error: str, value: Sql = "''", weight: Sql = "1L"
    ) -> DataFrame:
        return df.select(
            *named_columns(error=literal(error), value=value, weight=weight)
        )

    duplicate_ids = repeated_keys(attacks, ["attack_id"])
    invalid_confidence = attacks.filter(f"NOT {is_in('confidence', CONFIDENCE_LEVELS)}")
    error_dfs = [
        build_error_rows(duplicate_ids, "duplicate_attack_id", weight="group_size - 1"),
        build_error_rows(attacks.filter("started_at IS NULL"), "missing_started_at"),
        build_error_rows(invalid_confidence, "invalid_confidence", value="confidence"),
    ]
    return (
        union_all(error_dfs)
        .groupBy("error", "value")
        .agg(*named_columns(row_count="sum(weight)"))
    )


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows checked and the violations for each given table and constraint.

    A foreign key is checked only if both its column and its parent table are present.
    """
    checks = []
    for table_name, df in tables.items():
        constraints = CONSTRAINTS[table_name]
        any_null = " OR ".join(f"{column} IS NULL" for column in constraints.required)
        key_counts = df.groupBy(*constraints.key).agg(
            *named_columns(count="count(*)", incomplete=f"count_if({any_null})")
        )
        checks.append(
            _aggregate_violations(
                key_counts,
                table_name,
                repeated_key="count - 1",
                null_required="incomplete",
            )
        )
        if constraints.unique_name:
            name_counts = df.groupBy(*constraints.unique_name).count()
            checks.append(
                _aggregate_violations(
                    name_counts, table_name, repeated_name="count - 1"
                )
            )
        for foreign_key in constraints.foreign_keys:
            if foreign_key.parent in tables and foreign_key.column in df.columns:
                checks.append(
                    _check_foreign_key(
                        df, table_name, foreign_key, tables[foreign_key.parent]
                    )
                )
    return union_all(checks)


def _check_foreign_key(
    df: DataFrame, table_name: str, foreign_key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    parent_keys = (
        parent_df.select(foreign_key.column)
        .distinct()
        .selectExpr("*", "true AS is_known")
    )
    value_counts = (
        df.groupBy(foreign_key.column)
        .count()
        .join(parent_keys.hint("merge"), foreign_key.column, "left")
    )
    orphan_count = (
        f"if({foreign_key.column} IS NOT NULL AND is_known IS NULL, count, 0)"
    )
    return _aggregate_violations(
        value_counts, table_name, **{foreign_key.rule: orphan_count}
    )


def _aggregate_violations(
    groups: DataFrame, table: str, **violations: Sql
) -> DataFrame:
    """Sum the violations per rule. Each row of `groups` represents `count` rows of the table."""
    violation_sums = {
        rule: f"coalesce(sum({expression}), 0)"
        for rule, expression in violations.items()
    }
    unpivot_expr = explode_structs(
        struct_of(
            table_name=literal(table),
            rule=literal(rule),
            rows_checked="total",
            violations=rule,
        )
        for rule in violations
    )
    return groups.agg(
        *named_columns(total="coalesce(sum(count), 0)", **violation_sums)
    ).selectExpr(unpivot_expr)

"""Building blocks for Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str
Value = str | bool | int | float | date | None

# Spark would read an unescaped "${name}" as a session variable.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Value) -> Sql:
    """Render a SQL literal. Floats become doubles, since a bare `0.25` would be a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def quoted(name: str) -> Sql:
    """Quote a column name so that it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: Sql, values: Iterable[Value]) -> Sql:
    """Build an IN predicate, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def between(expression: Sql, low: Value, high: Value) -> Sql:
    """Check whether the expression is between two constants, inclusive."""
    return f"({expression} >= {literal(low)} AND {expression} <= {literal(high)})"


def holds(condition: Sql) -> Sql:
    """Evaluate the condition, treating null as false."""
    return f"coalesce({condition}, false)"


def first_match(conditions: Mapping[Value, Sql], default: Value = None) -> Sql:
    """Build a CASE expression that returns the first key whose condition is true."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(key)}" for key, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def all_matches(conditions: Mapping[str, Sql]) -> Sql:
    """Build an array of all names whose condition is true, preserving their order."""
    elements = ", ".join(
        f"if({cond}, {literal(name)}, '')" for name, cond in conditions.items()
    )
    return f"array_remove(array({elements}), '')"


def lookup(key: Sql, mapping: Mapping[Value, Value]) -> Sql:
    """Look up a key in a small map literal, returning null if it is missing."""
    pairs = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {key})" if pairs else "CAST(NULL AS STRING)"


def struct_of(**fields: Sql) -> Sql:
    """Build a struct with the given field names."""
    pairs = ", ".join(f"'{name}', {expression}" for name, expression in fields.items())
    return f"named_struct({pairs})"


def explode_structs(structs: Iterable[Sql]) -> Sql:
    """Build a generator that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def named_columns(**expressions: Sql) -> list[Column]:
    """Convert expressions to aliased columns for `select`, `groupBy` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]

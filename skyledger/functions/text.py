"""Helpers for trimming whitespace and parsing the two list formats used by the sources."""

from skyledger.functions.expressions import Sql, literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# With (?U), \s matches the same characters as WHITE_SPACE.
_QUOTED_LIST_PATTERN = (
    r"""(?U)^\s*(?:\[\s*(?:(?:'[^']*'|"[^"]*")\s*(?:,\s*|(?=\])))*+\]|\{\})\s*\z"""
)
_QUOTED_ITEM_PATTERN = r"""(?s)(['"])(.*?)\1"""
_SEPARATOR_PATTERN = r"(?U),\s*|(?<!\s)\s++and\s+"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the text contains a match for a Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def trim(text: Sql) -> Sql:
    """Strip Unicode whitespace from both ends; Spark's built-in `trim` only strips spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim_column(name: str) -> Sql:
    """Trim a stored column; several times faster than `trim` for unpadded Latin text."""
    last_byte = f"substring(CAST({name} AS BINARY), -1, 1)"
    ends_with_visible_ascii = f"{last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({_starts_with_non_whitespace(name)} AND {ends_with_visible_ascii}, {name}, {trim(name)})"


def is_blank(text: Sql) -> Sql:
    """Check whether the text is null, empty or only whitespace."""
    has_content = matches(text, r"(?U)\S")
    return f"({text} IS NULL OR NOT ({_starts_with_non_whitespace(text)} OR {has_content}))"


def list_tokens(text: Sql) -> Sql:
    """Parse a free-text list into an array of tokens, preserving their order.

    A list like `['a', "b"]` yields its quoted strings. Anything else, including a malformed
    list, is split on commas and the word `and`, so its tokens can be reviewed instead of being
    silently dropped. Separators match from left to right: `and` consumes all surrounding
    whitespace, and a comma consumes all whitespace after it.
    """
    tokens = f"""CASE
        WHEN {matches(text, _QUOTED_LIST_PATTERN)}
            THEN regexp_extract_all({text}, {literal(_QUOTED_ITEM_PATTERN)}, 2)
        WHEN contains({text}, ',') OR contains({text}, 'and')
            THEN split({trim(text)}, {literal(_SEPARATOR_PATTERN)})
        WHEN {text} IS NOT NULL THEN array({text})
    END"""
    return _non_blank_items(tokens)


def pipe_entries(text: Sql) -> Sql:
    """Split pipe-delimited text into trimmed, non-blank entries; null yields an empty array."""
    separator = literal(r"\|")
    return _non_blank_items(f"split({text}, {separator})")


def has_tag(text: Sql, tag: str) -> Sql:
    """Check whether any pipe-delimited entry exactly matches the tag."""
    prefix, infix, suffix = map(literal, (f"{tag}|", f"|{tag}|", f"|{tag}"))
    return f"""({text} = {literal(tag)} OR startswith({text}, {prefix})
        OR endswith({text}, {suffix}) OR contains({text}, {infix}))"""


def _starts_with_non_whitespace(text: Sql) -> Sql:
    """Cheaply check that the first character is in a code point range with no whitespace."""
    return (
        f"({text} >= '!' AND {text} < '~' OR {text} >= '\u00a1' AND {text} < '\u1680')"
    )


def _non_blank_items(array: Sql) -> Sql:
    return f"coalesce(array_remove(transform({array}, item -> {trim('item')}), ''), array())"

"""Resolve oblast spellings to canonical names using the alias dictionary."""

import logging

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, lookup, named_columns, is_in, struct_of
from skyledger.functions.text import trim
from skyledger.oblasts.spellings import built_in_aliases
from skyledger.operators.columns import with_columns
from skyledger.operators.joins import require_unique
from skyledger.operators.skew import salted_join
from skyledger.sources.schemas import check_columns
from skyledger.sources.tables import Tables

logger = logging.getLogger(__name__)

# Spark scans a map literal linearly, so a join is faster for larger dictionaries.
MAX_INLINE_ALIASES = 1_000


def get_alias_table(tables: Tables) -> DataFrame:
    """Return the `oblast_aliases` input table, or warn and fall back to the built-in aliases."""
    aliases = tables.optional("oblast_aliases")
    if aliases is None:
        logger.warning(
            "%s has no oblast_aliases; using the built-in spellings", tables.location
        )
        return built_in_aliases(tables.spark)
    return aliases


class OblastDictionary:
    """Maps known spellings (`alias`, trimmed and lowercase) to canonical names (`oblast`).

    A spelling with no matching alias is trimmed and used as its own canonical name. A name is
    recognised if the dictionary lists it as an oblast.

    A dictionary with at most `inline_limit` entries is inlined into the query to avoid a join.
    A larger one uses a salted join to handle skewed spellings, with identical results.
    """

    def __init__(self, aliases: DataFrame, inline_limit: int = MAX_INLINE_ALIASES):
        check_columns(aliases.columns, "oblast_aliases")
        self.aliases = aliases.select("alias", "oblast")
        head = self.aliases.take(inline_limit + 1)
        self._entries = dict(head) if len(head) <= inline_limit else None
        if self._entries is None or len(self._entries) < len(head):
            require_unique(self.aliases, ["alias"], "oblast_aliases")

    @classmethod
    def of(cls, tables: Tables) -> "OblastDictionary":
        """Build the dictionary for a set of input tables."""
        return cls(get_alias_table(tables))

    def with_canonical_name(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the canonical name for `input_col` as `output_col`, even if it is unrecognised."""
        if self._entries is not None:
            resolved = (
                f"coalesce({self._oblast_of(trim(input_col))}, {trim(input_col)})"
            )
            return with_columns(
                df, **{output_col: self._unless_canonical(input_col, resolved)}
            )
        keyed = with_columns(df, _alias=f"lower({trim(input_col)})")
        joined = salted_join(
            keyed, self.aliases.toDF("_alias", "_oblast"), ["_alias"], "left"
        )
        return joined.selectExpr(
            *df.columns, f"coalesce(_oblast, {trim(input_col)}) AS {output_col}"
        )

    def with_resolved_tokens(self, df: DataFrame, tokens: Sql) -> DataFrame:
        """Split an array of trimmed spellings into resolved `oblasts` and `unmapped` tokens.

        Both new arrays are deduplicated and ordered by first occurrence.
        """
        with_tokens = with_columns(df, _tokens=tokens)
        if self._entries is None:
            resolved = salted_join(
                with_tokens, self._mentions_by_join(with_tokens), ["_tokens"], "left"
            )
        else:
            exact_match = f"if({is_in('token', sorted(set(self._entries.values())))}, token, NULL)"
            oblast = f"coalesce({self._oblast_of('token')}, {exact_match})"
            mention = struct_of(
                token="token", oblast=self._unless_canonical("token", oblast)
            )
            resolved = with_columns(
                with_tokens, _mentions=f"transform(_tokens, token -> {mention})"
            )

        def extract_distinct(field: str, condition: Sql) -> Sql:
            return f"coalesce(array_distinct(filter(_mentions, m -> {condition}).{field}), array())"

        return resolved.selectExpr(
            *df.columns,
            f"{extract_distinct('oblast', 'm.oblast IS NOT NULL')} AS oblasts",
            f"{extract_distinct('token', 'm.oblast IS NULL')} AS unmapped",
        )

    def _oblast_of(self, trimmed: Sql) -> Sql:
        return lookup(f"lower({trimmed})", self._entries)

    def _unless_canonical(self, spelling: Sql, resolved: Sql) -> Sql:
        """Skip expensive case folding when the spelling is already canonical (the common case)."""
        canonical_names = sorted(
            name
            for name in set(self._entries.values())
            if name == name.strip() and self._entries.get(name.lower(), name) == name
        )
        return f"if({is_in(spelling, canonical_names)}, {spelling}, {resolved})"

    def _mentions_by_join(self, df: DataFrame) -> DataFrame:
        """Pair the tokens of each distinct list with their recognised names, preserving order."""
        token_lists = df.select("_tokens").distinct()
        tokens = token_lists.selectExpr(
            "_tokens", "posexplode(_tokens) AS (position, token)"
        )
        canonical_names = self.aliases.selectExpr("oblast AS name", "oblast").distinct()
        mentions = salted_join(
            self.with_canonical_name(tokens, "token", "name"),
            canonical_names,
            ["name"],
            "left",
        )
        sorted_mentions = "sort_array(collect_list(struct(position, token, oblast)))"
        return mentions.groupBy("_tokens").agg(
            *named_columns(_mentions=sorted_mentions)
        )

"""Remove byte ranges from document text."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import Sql, named_columns, struct_of
from skyledger.llm.rows import ROW_KEY, pack_with_row_key, let, unpack_rows, utf8
from skyledger.operators.columns import with_columns


def remove_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove byte ranges, given by row key, `start` and exclusive `stop`, from each document.

    Ranges may overlap, but one that starts later must not stop earlier. The result has all rows
    and columns of `docs`, with these columns added or replaced:

    - `n_bytes`, `n_removed`: the original text length in UTF-8 bytes and the number removed.
    - `removed_spans`: the merged ranges, as zero-based `start` and `stop` byte offsets.
    - `kept_bytes`: the exact remaining bytes.
    - `text`: the remaining text without partial characters at range boundaries. Null stays null.
    """
    ranges_by_doc = ranges.groupBy(*ROW_KEY).agg(
        *named_columns(ranges="sort_array(collect_list(struct(start, stop)))")
    )
    span_starts = "filter(r, (x, i) -> i = 0 OR x.start > get(r, i - 1).stop)"
    span_ends = "filter(r, (x, i) -> i = size(r) - 1 OR x.stop < get(r, i + 1).start)"
    span = struct_of(start="a.start", stop="b.stop")
    merged_spans = f"zip_with({span_starts}, {span_ends}, (a, b) -> {span})"
    spans_by_doc = ranges_by_doc.selectExpr(
        *ROW_KEY, f"{let('r', 'ranges', merged_spans)} AS cuts"
    )

    joined = pack_with_row_key(docs).join(spans_by_doc.hint("merge"), ROW_KEY, "left")
    docs_with_size = with_columns(joined, n_bytes="coalesce(octet_length(row.text), 0)")
    aligned_text = _kept(
        _align_to_char_boundary("a", "+"), _align_to_char_boundary("b", "-")
    )
    return unpack_rows(
        docs_with_size,
        text=f"if(cuts IS NULL, row.text, {aligned_text})",
        n_bytes="bigint(n_bytes)",
        n_removed="coalesce(aggregate(cuts, 0L, (total, cut) -> total + cut.stop - cut.start), 0)",
        removed_spans="coalesce(cuts, array())",
        kept_bytes=utf8(f"if(cuts IS NULL, row.text, {_kept('a', 'b')})"),
    )


def _kept(start: Sql, stop: Sql) -> Sql:
    """Build SQL that concatenates the text segments outside the removed spans.

    In `start` and `stop`, `a` is the end of one removed span and `b` is the start of the next.
    """
    segment = let(
        "at", start, f"string(substring(bytes, at + 1, greatest({stop} - at, 0)))"
    )
    span_ends = "concat(array(0), cuts.stop)"
    span_starts = "concat(cuts.start, array(n_bytes))"
    concatenated = (
        f"array_join(zip_with({span_ends}, {span_starts}, (a, b) -> {segment}), '')"
    )
    return let("bytes", "binary(row.text)", concatenated)


def _align_to_char_boundary(offset: Sql, direction: str) -> Sql:
    """Build SQL that aligns `offset` to the nearest UTF-8 character boundary in `direction`."""
    byte = f"substring(bytes, {offset} {direction} step + 1, 1)"
    is_continuation = (
        f"transform(array(0, 1, 2, 3), step -> {byte} >= X'80' AND {byte} <= X'BF')"
    )
    return f"({offset} {direction} int(greatest(array_position({is_continuation}, false) - 1, 0)))"

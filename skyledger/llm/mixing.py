"""Mix sources to target weights using hash-threshold sampling.

A source sampled at 1.4x contributes every document once, plus a second copy of those whose hash is
below the threshold covering 40% of its words. The threshold comes from a histogram of word counts
by hash bucket, refined only in the boundary bucket. Documents are never sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql, literal, named_columns
from skyledger.llm.rows import unpack_rows
from skyledger.operators.columns import union_all, with_columns
from skyledger.operators.joins import MAX_BROADCAST_ROWS, equi_join
from skyledger.operators.ranking import with_global_rank
from skyledger.operators.skew import salted_join
from skyledger.scratch import checkpoint, checkpoint_with_metrics, materialize

MAX_REPEATS = 3

HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Sql = "text") -> Sql:
    """Return a SQL expression counting words separated by ASCII whitespace, or 0 for null."""
    word_pattern = literal(r"[^\x20\x09-\x0D]+")
    return f"bigint(regexp_count(coalesce({text}, ''), {word_pattern}))"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_global_rank(sources, [F.asc_nulls_last("source")], "place")
    weights_sql = ", ".join(literal(float(weight)) for weight in cycle)
    return ranked.selectExpr(
        "source", f"array({weights_sql})[(place - 1) % {len(cycle)}] AS weight"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
    size: Sql = word_count(),
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include for each budget.

    A budget is a fraction of the total corpus size, allocated to sources by `weights` (`source`,
    `weight`). Each target is capped at `max_repeats` times its source's size, and the excess is
    redistributed to the other sources by weight. Each source ends up within half a document of
    its target, and the mix for a smaller budget is a subset of the mix for a larger one.

    Returns one row per document and budget, with the input columns, `budget`, `size`, the source's
    `source_size` and `target`, `copies`, and the words sampled as `taken`. A null source is its
    own group, and sources without a positive weight are not sampled. Null text has size 0. Rows
    with the same id and source are sampled together as one document.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "Mixing needs a budget, none below 0, and max_repeats of at least 1"
        )
    sampling_key = f"coalesce(bigint(doc_id), xxhash64({size}))"
    hashed_docs = docs.selectExpr(
        "struct(*) AS row",
        "source",
        f"coalesce(bigint({size}), 0) AS size",
        f"shiftrightunsigned(xxhash64({seed}L, {sampling_key}), {64 - HASH_BITS}) AS draw",
    )
    sizes = materialize(hashed_docs.drop("row"))
    histogram = checkpoint(_build_histogram(sizes, ["source"], HASH_BITS - BUCKET_BITS))
    sources, totals = _compute_source_stats(histogram, weights, max_repeats)
    targets = union_all(
        _allocate_target_sizes(sources, share, totals["size"])
        for share in sorted({*budgets})
    )
    can_broadcast = totals["sources"] * len(budgets) <= MAX_BROADCAST_ROWS
    thresholds = _compute_sampling_thresholds(sizes, histogram, targets, can_broadcast)

    copies_expr = "epochs + int(draw < threshold)"
    return unpack_rows(
        _joined(hashed_docs, thresholds, ["source"], can_broadcast),
        **{name: name for name in ("budget", "size", "source_size", "target")},
        copies=copies_expr,
        taken=f"size * ({copies_expr})",
    )


def explode_copies(mix: DataFrame) -> DataFrame:
    """Explode the mix into one row per document copy, numbered from 1 in `epoch`."""
    return mix.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )


def _compute_source_stats(
    histogram: DataFrame, weights: DataFrame, max_repeats: int
) -> tuple[DataFrame, dict]:
    """Return `source_size`, `weight` and `ceiling` per source, and totals across all sources."""
    weights = weights.selectExpr("source", "double(weight) AS weight")
    sizes_and_weights = union_all([histogram.select("source", "size"), weights])
    sources = sizes_and_weights.groupBy("source").agg(
        *named_columns(
            source_size="sum(size)",
            ceiling=f"sum(size) * {max_repeats}",
            weight="greatest(max(weight), 0)",
        )
    )
    sources_with_docs = sources.filter("source_size IS NOT NULL")
    return checkpoint_with_metrics(
        sources_with_docs, sources="count(*)", size="coalesce(sum(source_size), 0)"
    )


def _allocate_target_sizes(
    sources: DataFrame, share: float, total_size: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each source at its `ceiling`."""
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND ceiling <= weight * {literal(size_per_weight)}"
        num_capped, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, ceiling, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            (share * total_size - capped_size) / uncapped_weight, size_per_weight
        )
        prev_num_capped = num_capped
    return sources.selectExpr(
        "source",
        f"{literal(float(share))} AS budget",
        "source_size",
        f"least(double(ceiling), weight * {literal(size_per_weight)}) AS target",
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, histogram: DataFrame, targets: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Add each target's full `epochs` and the hash `threshold` below which a copy is added."""
    target_cols = [*targets.columns, "epochs"]
    targets = with_columns(
        targets, epochs="int(floor(target / greatest(source_size, 1)))"
    )
    targets = with_columns(targets, missing="target - epochs * source_size")
    resolved = [
        targets.filter("missing <= 0").selectExpr(*target_cols, "0L AS threshold")
    ]

    buckets = equi_join(histogram, targets.filter("missing > 0"), ["source"])
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        preceding_size = (
            "sum(size) OVER (PARTITION BY source, budget ORDER BY bucket) - size"
        )
        remainders = buckets.withColumn(
            "missing", F.expr(f"missing - ({preceding_size})")
        )
        boundaries, metrics = checkpoint_with_metrics(
            remainders.filter("missing > 0 AND missing <= size"),
            open="count_if(lowest < highest)",
        )
        # Include a single-document bucket if that brings the total at least as close to the target.
        threshold_expr = "lowest + int(2 * missing >= size) AS threshold"
        resolved.append(
            boundaries.filter("lowest = highest").selectExpr(
                *target_cols, threshold_expr
            )
        )
        if not metrics["open"]:
            break
        unresolved = boundaries.filter("lowest < highest").select(
            *target_cols, "missing", "bucket"
        )
        bucketed_sizes = with_columns(sizes, bucket=f"shiftright(draw, {shift})")
        boundary_sizes = _joined(
            bucketed_sizes, unresolved, ["source", "bucket"], can_broadcast
        ).drop("bucket")
        buckets = _build_histogram(
            boundary_sizes, [*target_cols, "missing"], shift - BUCKET_BITS
        )
    return union_all(resolved)


def _build_histogram(
    sizes: DataFrame, group_keys: Sequence[str], shift: int
) -> DataFrame:
    buckets = sizes.groupBy(
        *group_keys, *named_columns(bucket=f"shiftright(draw, {shift})")
    )
    return buckets.agg(
        *named_columns(size="sum(size)", lowest="min(draw)", highest="max(draw)")
    )


def _joined(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], can_broadcast: bool
) -> DataFrame:
    if can_broadcast:
        return equi_join(rows, F.broadcast(lookup), join_keys)
    return salted_join(rows, lookup, join_keys)

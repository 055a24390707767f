"""Document quality scoring with a classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import values
from skyledger.llm.nbsvm import NbSvm, fit
from skyledger.llm.ngrams import FEATURE_BITS, NgramHasher
from skyledger.llm.rows import utf8
from skyledger.llm.samples import bottom_k_prefilter, collect_sample
from skyledger.operators.ranking import top_per_group
from skyledger.scratch import materialize_with_metrics

THRESHOLD = 0.3

MAX_EXAMPLES = 10_000
MAX_SAMPLE_FEATURES = 16_000_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_sample_features: int = MAX_SAMPLE_FEATURES,
) -> NbSvm:
    """Train a text-only classifier on the 0/1 `label_column` of `labels`, joined on `doc_id`.

    The training set is sampled by id hash and capped at `max_examples` full texts and
    `max_sample_features` n-grams in total. Only the sampled texts are shuffled. Null ids, null
    labels and ids with conflicting labels are ignored, and examples are deduplicated by id.
    """
    valid_labels = (
        labels.selectExpr("doc_id", f"int(`{label_column}`) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(label="min(label) = 1", agreed="min(label) = max(label)"))
        .filter("agreed")
        .join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    candidates, metrics = materialize_with_metrics(
        valid_labels.selectExpr("doc_id", "label", "xxhash64(doc_id) AS draw"),
        rows="count(*)",
    )
    candidates = candidates.filter(
        bottom_k_prefilter("draw", max_examples, str(metrics["rows"]))
    )
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(max_examples))
    texts = docs.selectExpr("doc_id", f"{utf8('text')} AS bytes").join(
        sampled_labels, "doc_id"
    )

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(NgramHasher().features, values(texts)), pa.list_(pa.int32())
        )

    examples = top_per_group(texts, ["draw"], "xxhash64(bytes)", 1)
    examples = examples.select(
        "draw", "label", extract_features("bytes").alias("features")
    )
    sample = collect_sample(
        examples, "size(features)", max_examples, max_sample_features
    )
    feature_arrays = [example.values.to_numpy() for example in sample["features"]]
    return fit(
        feature_arrays, sample["label"].to_numpy().astype(np.bool_), 1 << FEATURE_BITS
    )


def score_quality(
    docs: DataFrame, model: NbSvm, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`).

    Each row is scored independently on its full text, without a shuffle. Null and empty texts
    have no n-grams, so their score depends only on the model's bias.
    """

    @F.arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        feature_arrays = map(NgramHasher().features, values(texts))
        return pa.array(map(model.probability, feature_arrays), pa.float64())

    # Mark the UDF nondeterministic so Catalyst does not run it twice when the result is filtered.
    scored = docs.withColumn(
        "score", predict_scores.asNondeterministic()(F.expr(utf8("text")))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

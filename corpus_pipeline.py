"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the location of the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve the input columns.
Every stage accepts empty input; see the operator docstrings for details.

    spark-submit corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import Sql
from skyledger.llm.decontamination import flag_contamination
from skyledger.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from skyledger.llm.quality import score_quality
from skyledger.llm.queries import quality_model
from skyledger.llm.rows import (
    ROW_KEY,
    pack_with_row_key,
    cleanup_shuffle_files,
    repartition_if_small,
    unpack_rows,
)
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.suffix_dedup import PASSAGE_WORDS, remove_repeats
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize, new_scratch_path, scratch_scope
from skyledger.session import build_session
from skyledger.sources.inputs import read_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    scored = score_quality(_pack_operator_input(docs), quality_model(spark, sf_dir))
    return _unpack_operator_output(scored.filter("predicted = 1"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate and blank texts, keeping the row with the lowest ID per group."""
    return drop_near_duplicates(repartition_if_small(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 400 bytes or 50 words and drop documents that become blank.

    `n_chars` is updated to match. Documents with nothing removed, including those with null text,
    pass through unchanged.
    """
    deduplicated = remove_repeats(_pack_operator_input(docs), min_words=PASSAGE_WORDS)
    deduplicated = deduplicated.filter(r"n_removed = 0 OR text RLIKE '\\S'")
    if "n_chars" not in docs.columns:
        return _unpack_operator_output(deduplicated)
    return _unpack_operator_output(
        deduplicated, n_chars="if(n_removed = 0, row.n_chars, length(text))"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains a benchmark item.

    Passage deduplication removes an item quoted by several documents but leaves its answer.
    Modified documents are therefore also checked using their original text in `documents`,
    looked up by ID when they have one. Null and empty texts never match an item.
    """
    originals, benchmark = read_tables(spark, sf_dir, "documents", "benchmark")
    flagged_originals = flag_contamination(
        _get_changed_originals(docs, originals), benchmark
    )
    contaminated_keys = materialize(
        flagged_originals.filter("contaminated").select(ROW_KEY)
    )
    cleanup_shuffle_files(spark)
    flagged = flag_contamination(_pack_operator_input(docs), benchmark)
    clean = pack_with_row_key(
        _unpack_operator_output(flagged.filter("NOT contaminated"))
    )
    return unpack_rows(
        clean.join(broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting up to 3 copies each, numbered by `epoch`."""
    mixed = mix_sources(
        _pack_operator_input(docs, "source"), assign_cyclic_weights(docs)
    )
    return _unpack_operator_output(explode_copies(mixed), epoch="epoch")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and reading it back."""
    (docs,) = read_tables(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        cleanup_shuffle_files(spark)
        docs = spark.read.parquet(stage_path)
    return docs


def _get_changed_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the row key, ID and original `text` of each document whose text has changed."""
    keyed_originals = pack_with_row_key(originals.filter("doc_id IS NOT NULL"))
    changed_keys = materialize(
        pack_with_row_key(docs)
        .select(ROW_KEY)
        .subtract(keyed_originals.select(ROW_KEY))
    )
    original_texts = keyed_originals.select("row_id", "row.doc_id", "row.text")
    return materialize(original_texts.join(broadcast_if_small(changed_keys), "row_id"))


def _pack_operator_input(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns and pack the original columns into a `row` struct.

    The struct prevents operator output from overwriting the original columns. Its `text` field
    is left empty to avoid shuffling the text twice.
    """
    row = F.struct("*").withField("text", F.lit(""))
    return repartition_if_small(docs).select(
        "doc_id", "text", *extra_columns, row.alias("row")
    )


def _unpack_operator_output(packed: DataFrame, **output_exprs: Sql) -> DataFrame:
    return unpack_rows(packed, text="text", **output_exprs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "input", help="location of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    arguments = parser.parse_args()
    session = build_session()
    with scratch_scope(session):
        run(session, arguments.input).write.parquet(arguments.output)

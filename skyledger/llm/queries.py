"""Queries that run the corpus operators with default settings on the tables at a location."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.files import FileSystem
from skyledger.llm.decontamination import flag_contamination
from skyledger.llm.embedding_dedup import find_near_duplicate_vectors
from skyledger.llm.html_extraction import extract_main_text, train_extractor
from skyledger.llm.html_labels import build_weakly_labelled_pages
from skyledger.llm.language import identify_languages, train_language_model
from skyledger.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from skyledger.llm.nbsvm import NbSvm
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.rows import ROW_KEY, pack_with_row_key, repartition_if_small
from skyledger.llm.sentence_dedup import remove_repeated_sentences
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.suffix_dedup import count_duplicate_passage_bytes, remove_repeats
from skyledger.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sources.inputs import read_tables

# Predicates for the documents held out from training to measure model accuracy.
HELD_OUT_FOR_QUALITY = "crc32(string(doc_id)) % 5 <=> 0"
HELD_OUT_FOR_LANGUAGE = "crc32(string(doc_id)) % 4 <=> 2"

_CUT_SUMMARY = (
    "doc_id",
    "n_bytes",
    "n_removed",
    "bigint(size(removed_spans)) AS n_spans",
)


def page_main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main text, excluding menus, adverts, comments and markup."""
    (pages,) = read_tables(spark, location, "pages")
    extracted = extract_main_text(
        repartition_if_small(pages), train_extractor(build_weakly_labelled_pages(pages))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_byte_removal(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's bytes in duplicate 400-byte substrings and a digest of the rest.

    `n_passage_bytes` counts the bytes covered by duplicate 50-word passages. Passages shorter
    than 400 bytes are reported only in that column and are not removed.
    """
    docs = _read_documents(spark, location)
    passage_stats = materialize(count_duplicate_passage_bytes(docs))
    deduplicated = remove_repeats(
        pack_with_row_key(docs).select(*ROW_KEY, "row.doc_id", "row.text")
    )
    summary = deduplicated.selectExpr(
        *ROW_KEY, *_CUT_SUMMARY, "sha2(kept_bytes, 256) AS kept_sha256"
    )
    joined = summary.join(passage_stats.hint("merge"), ROW_KEY, "left")
    return joined.drop(*ROW_KEY).fillna(0, "n_passage_bytes")


def embedding_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's link count and group within its label, at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(*read_tables(spark, location, "embeddings"))


def quality_model(spark: SparkSession, location: str) -> NbSvm:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    docs, labels = read_tables(spark, location, "documents", "labels")
    return train_quality_model(docs, labels.filter(f"NOT {HELD_OUT_FOR_QUALITY}"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(
        _read_documents(spark, location), quality_model(spark, location)
    )
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT_FOR_QUALITY} AS held_out", "score", "predicted"
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs = _read_documents(spark, location)
    model = train_language_model(docs.filter(f"NOT {HELD_OUT_FOR_LANGUAGE}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT_FOR_LANGUAGE} AS held_out", "lang_pred", "score"
    )


def repeated_sentence_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    deduplicated = remove_repeated_sentences(_read_documents(spark, location))
    return deduplicated.selectExpr(*_CUT_SUMMARY, "text")


def simhash_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, at Hamming distance <= 4."""
    return near_duplicate_groups(_read_documents(spark, location)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives, index them, and read back each page's record metadata."""
    (pages,) = read_tables(spark, location, "pages")
    scratch_path = new_scratch_path(spark, "archives")
    with FileSystem(spark, scratch_path).temporary_folder(scratch_path) as staging_path:
        write_archives(pages, staging_path)
        normalise_archives(spark, staging_path, f"{scratch_path}/indexed")
    records = read_records(read_index(spark, f"{scratch_path}/indexed"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    (benchmark,) = read_tables(spark, location, "benchmark")
    return flag_contamination(_read_documents(spark, location), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "array_join(matches.item_id, ',') AS items",
    )


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Return how many words each document contributes to a mixture the size of the corpus."""
    docs = _read_documents(spark, location)
    doc_sizes = materialize(
        docs.selectExpr("doc_id", "source", f"{word_count()} AS size")
    )
    mixture = mix_sources(doc_sizes, assign_cyclic_weights(doc_sizes), size="size")
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return repartition_if_small(*read_tables(spark, location, "documents"))

"""Extract the main text of web pages with a conditional random field over their blocks."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import values
from skyledger.llm.crf import ChainModel, fit
from skyledger.llm.html_blocks import extract_block_features, extract_leaf_blocks
from skyledger.llm.rows import utf8
from skyledger.llm.samples import collect_sample

MAX_TRAINING_PAGES = 5_000
MAX_TRAINING_BLOCKS = 100_000

BLOCK_SEPARATOR = "\n\n"


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> ChainModel:
    """Train a main-text block classifier on pages with `html` and `main_text` columns.

    A block is labelled positive if it matches a line of `main_text` after whitespace
    normalisation. Training uses a hash-based sample of at most `max_pages` pages and `max_blocks`
    total blocks. Nulls are treated as empty, and a model trained on no blocks extracts nothing.
    """
    block_type = pa.struct({"features": pa.string(), "is_main": pa.bool_()})

    @F.arrow_udf("array<struct<features: string, is_main: boolean>>")
    def label_blocks_udf(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        blocks = map(_label_blocks, values(pages), values(main_texts))
        return pa.array(blocks, pa.list_(block_type))

    blocks = label_blocks_udf.asNondeterministic()(
        F.expr(utf8("html")), F.expr(utf8("main_text"))
    )
    examples = labelled_pages.select(
        F.xxhash64("html", "main_text").alias("draw"), blocks.alias("blocks")
    )
    sample = collect_sample(examples, "size(blocks)", max_pages, max_blocks)
    return fit(
        (
            [block["features"].split() for block in page],
            [block["is_main"] for block in page],
        )
        for page in values(sample["blocks"])
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a `text` column with the main blocks of the full `html`, separated by blank lines.

    Pages that are null, empty or have no main text get an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed independently, without a shuffle.
    """

    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        decoded_pages = (html.decode(errors="replace") for html in values(pages))
        return pa.array([main_text(html, model) for html in decoded_pages], pa.string())

    return pages.withColumn("text", extract_text_udf(F.expr(utf8("html"))))


def main_text(html: str, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    predictions = zip(blocks, model.decode(extract_block_features(blocks)), strict=True)
    return BLOCK_SEPARATOR.join(block.text for block, is_main in predictions if is_main)


def _label_blocks(html: bytes, wanted: bytes) -> list[tuple[str, bool]]:
    blocks = extract_leaf_blocks(html.decode(errors="replace"))
    main_lines = {
        " ".join(line.split()) for line in wanted.decode(errors="replace").split("\n")
    }
    block_features = zip(blocks, extract_block_features(blocks), strict=True)
    return [
        (" ".join(features), block.text in main_lines)
        for block, features in block_features
    ]

"""Language identification with a byte-level recurrent network."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import literal, named_columns
from skyledger.llm.adam import Adam
from skyledger.llm.batches import values
from skyledger.llm.gru import PADDING, BidirectionalGru
from skyledger.llm.rows import unpack_rows, utf8
from skyledger.llm.samples import bottom_k_prefilter
from skyledger.operators.ranking import top_per_group

UNDETERMINED = "und"

# Texts are split into consecutive windows, which the network processes in batches.
WINDOW_BYTES = 128
WINDOW_BATCH_SIZE = 1024
WINDOW_SORT_BUFFER_SIZE = 32 * WINDOW_BATCH_SIZE

EXCERPT_CHARACTERS = 512

_HAS_LETTER = "text RLIKE " + literal(r"\p{L}")


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, network size and training schedule.

    The sample has one excerpt per document, with at most `docs_per_language` documents per
    language and `max_docs` in total. The defaults suit a handful of languages; dozens need a
    larger `width` and more `steps`.
    """

    docs_per_language: int = 1000
    max_docs: int = 50_000
    width: int = 16
    steps: int = 240
    batch_sequences: int = 96
    sequence_bytes: int = 48
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: BidirectionalGru

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the model to arrays that `from_arrays` can load."""
        parameters = {
            f"parameter{i}": array for i, array in enumerate(self.network.parameters)
        }
        return {"languages": np.array(self.languages), **parameters}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "LanguageModel":
        """Rebuild a model from the output of `to_arrays`."""
        languages = tuple(arrays["languages"].tolist())
        width = arrays["parameter0"].shape[-1]
        network = BidirectionalGru(len(languages), width, np.random.default_rng())
        for i, array in enumerate(network.parameters):
            array[...] = arrays[f"parameter{i}"]
        return cls(languages, network)

    def byte_probabilities(self, text: bytes) -> np.ndarray:
        """Return the language probabilities for each byte of a text."""
        chunks = [np.empty((0, len(self.languages)), np.float32)]
        windows = (window for _, window in _iter_windows([text]))
        while batch := list(islice(windows, WINDOW_BATCH_SIZE)):
            probs = self.network.probabilities(_pad_sequences(batch))
            chunks.append(probs.transpose(2, 0, 1).reshape(-1, len(self.languages)))
        return np.concatenate(chunks)[: len(text)]

    def pooled(self, texts: Iterable[bytes], num_texts: int) -> np.ndarray:
        """Return the mean-pooled byte probabilities of each text, or zeros for an empty text."""
        totals = np.zeros((num_texts, len(self.languages)))
        windows = _iter_windows(texts)
        while buffer := list(islice(windows, WINDOW_SORT_BUFFER_SIZE)):
            buffer.sort(key=lambda indexed_window: len(indexed_window[1]))
            for start in range(0, len(buffer), WINDOW_BATCH_SIZE):
                text_indices, batch = zip(
                    *buffer[start : start + WINDOW_BATCH_SIZE], strict=True
                )
                sums = self.network.probabilities(_pad_sequences(batch)).sum(axis=0)
                np.add.at(totals, list(text_indices), sums.T.astype(np.float64))
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on a sample selected by text hash.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Languages are
    sampled uniformly during training. With no usable rows, the model always predicts `und`.
    """
    excerpts = _sample_excerpts(docs, config)
    languages = tuple(sorted(excerpts)) or (UNDETERMINED,)
    rng = np.random.default_rng(config.seed)
    network = BidirectionalGru(len(languages), config.width, rng)
    optimizer = Adam(network.parameters, config.rate, config.steps)
    for _ in range(config.steps if len(languages) > 1 else 0):
        labels = rng.integers(len(languages), size=config.batch_sequences)
        sequences = []
        for label, (excerpt_rand, offset_rand, case_rand) in zip(
            labels, rng.random((len(labels), 3))
        ):
            lang_excerpts = excerpts[languages[label]]
            text = lang_excerpts[int(excerpt_rand * len(lang_excerpts))]
            # Augment with uppercase text: all-caps input is rare but must still be classified.
            text = (text.upper() if case_rand < 0.1 else text).encode()
            start = int(offset_rand * max(len(text) - config.sequence_bytes + 1, 1))
            sequences.append(text[start : start + config.sequence_bytes])
        optimizer.step(network.gradients(_pad_sequences(sequences), labels))
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as `lang_pred` and its mean per-byte probability as `score`.

    Texts that are null or have no letters get `und` and a score of 0. Ties are broken by language
    name. Rows are processed independently, without a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        probs = model.pooled(values(texts), len(texts))
        labels = np.where(
            probs.any(axis=1), np.take(model.languages, probs.argmax(1)), UNDETERMINED
        )
        scores = np.where(labels == UNDETERMINED, 0.0, probs.max(axis=1))
        columns = [pa.array(labels.tolist(), pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    text_bytes = F.expr(utf8(f"if({_HAS_LETTER}, text, NULL)"))
    predictions = docs.select(
        F.struct("*").alias("row"), predict_language_udf(text_bytes).alias("result")
    )
    return unpack_rows(predictions, lang_pred="result.lang_pred", score="result.score")


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> dict[str, list[str]]:
    start_expr = (
        f"int(pmod(draw, greatest(length(text) - {EXCERPT_CHARACTERS}, 0) + 1)) + 1"
    )
    candidates = (
        docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
        .selectExpr("string(lang) AS lang", "text", "xxhash64(text) AS draw")
        .selectExpr(
            "lang",
            "draw",
            f"substring(text, {start_expr}, {EXCERPT_CHARACTERS}) AS excerpt",
        )
    )
    counts = candidates.groupBy("lang").agg(
        *named_columns(texts="approx_count_distinct(draw)")
    )
    # The sample cannot contain more than `max_docs` languages, which bounds the broadcast size.
    counts = F.broadcast(counts.orderBy(F.desc("texts"), "lang").limit(config.max_docs))
    prefiltered = candidates.join(counts, "lang").filter(
        bottom_k_prefilter("draw", config.docs_per_language, "texts")
    )
    sample = top_per_group(
        prefiltered.distinct(), ["lang"], "draw", config.docs_per_language
    )
    sample = sample.orderBy("position", "lang").limit(config.max_docs)
    excerpts: dict[str, list[str]] = {}
    for lang, excerpt in sample.select("lang", "excerpt").collect():
        excerpts.setdefault(lang, []).append(excerpt)
    return excerpts


def _iter_windows(texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), WINDOW_BYTES):
            yield text_index, text[start : start + WINDOW_BYTES]


def _pad_sequences(sequences: Sequence[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, sequences), np.int64)
    batch = np.full((len(sequences), lengths.max()), PADDING, np.int16)
    mask = np.arange(batch.shape[1]) < lengths[:, None]
    batch[mask] = np.frombuffer(b"".join(sequences), np.uint8)
    return np.ascontiguousarray(batch.T)

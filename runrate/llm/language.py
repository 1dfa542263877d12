"""Language identification with a byte-level convolutional network.

Spark draws a bounded stratified sample with an equal quota per language, NumPy trains the network
on it, and each task then classifies its own documents. The corpus is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    when,
    xxhash64,
)

from runrate.llm.byte_network import PADDING, ByteNetwork
from runrate.llm.texts import (
    sizes_to_offsets,
    map_text_batches,
    get_utf8_buffers,
    sanitised_text,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_BATCH_WINDOWS = 64
_SHORTEST_TRAINING_WINDOW = 8


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and the language label for each of its outputs."""

    languages: list[str]
    network: ByteNetwork

    def classify(self, texts: pa.StringArray) -> pa.StructArray:
        """Classify each text by averaging its windows' probabilities, weighted by byte length."""
        data, offsets = get_utf8_buffers(texts)
        counts = np.maximum(-(-np.diff(offsets) // WINDOW_BYTES), 1)
        rows = np.repeat(np.arange(len(texts)), counts)
        first_windows = sizes_to_offsets(counts)[:-1]
        starts = (
            offsets[rows] + (np.arange(len(rows)) - first_windows[rows]) * WINDOW_BYTES
        )
        sizes = np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES)
        probs = self.network.predict(_extract_windows(_pad_bytes(data), starts, sizes))
        weighted_sums = np.add.reduceat(
            probs * np.maximum(sizes, 1)[:, None], first_windows
        )
        predictions = pa.array(self.languages).take(weighted_sums.argmax(axis=1))
        scores = weighted_sums.max(axis=1) / weighted_sums.sum(axis=1)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )


def train_language_model(
    labelled: DataFrame,
    *,
    max_documents: int = 12_000,
    excerpt_chars: int = 1024,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Uses at most ``max_documents`` excerpts of ``excerpt_chars`` characters, each starting at a
    hash-derived offset. If no rows qualify, the model classifies every text as undetermined.
    """
    sample = _sample_excerpts(labelled, max_documents, excerpt_chars)
    rng = np.random.default_rng(seed)
    if not sample.num_rows:
        return LanguageModel([UNDETERMINED], ByteNetwork(1, rng))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = get_utf8_buffers(sample["text"].combine_chunks().cast(pa.string()))
    padded = _pad_bytes(data)
    lengths = np.diff(offsets)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.integers(len(labels), size=_BATCH_WINDOWS)
        # Include partial windows so the network learns short texts and the ends of long ones.
        sizes = rng.integers(
            _SHORTEST_TRAINING_WINDOW, WINDOW_BYTES + 1, size=len(rows)
        )
        sizes = np.minimum(sizes, lengths[rows])
        starts = offsets[rows] + rng.integers(lengths[rows] - sizes + 1)
        return _extract_windows(padded, starts, sizes), labels[rows]

    network = ByteNetwork(len(languages), rng)
    network.fit(sample_batch, steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Text that is null or contains no letters is labelled ``und`` with score 0. Ties between
    languages are broken alphabetically.
    """
    predictions = documents.select(
        "doc_id",
        col("text").rlike(_LETTER).alias("readable"),
        map_text_batches(model.classify, "struct<lang: string, score: double>").alias(
            "guess"
        ),
    )
    has_letter = col("readable")
    return predictions.select(
        "doc_id",
        when(has_letter, col("guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, col("guess.score")).otherwise(0.0).alias("score"),
    )


def _sample_excerpts(
    labelled: DataFrame, max_documents: int, excerpt_chars: int
) -> pa.Table:
    """Return a deterministic stratified sample of excerpts with an equal quota per language."""
    eligible = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    counts = dict(eligible.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return pa.table({})
    count_by_lang = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    rows = eligible.select(
        "lang", sanitised_text().alias("text"), xxhash64("doc_id").alias("draw")
    )
    start = 1 + pmod(xxhash64("draw"), greatest(length("text") - excerpt_chars, lit(1)))
    return (
        rows.filter(
            pmod("draw", count_by_lang[col("lang")]) < max_documents / len(counts)
        )
        .withColumn("text", substring("text", start.cast("int"), excerpt_chars))
        .orderBy("draw", "lang", "text")
        .limit(max_documents)
        .toArrow()
    )


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.pad(data, (0, WINDOW_BYTES))


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Extract one window per start offset, padded after its first ``sizes`` bytes."""
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= sizes[:, None]] = PADDING
    return windows

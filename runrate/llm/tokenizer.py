"""Batch text encoding with a Hugging Face ``tokenizers`` file."""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from runrate.llm.texts import map_words

# Larger batches benefit more from word deduplication.
ENCODING_SLICE_BYTES = 12 << 20

# Cannot occur inside a word, because words are split at any space after a visible character.
_SEPARATOR = "| |"
_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's  one of the 12 probes: \n\n  naïve\u00a0 x,\t y.\nIn the end. "


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """A tokenizer that is broadcast once, so its file only needs to exist on the driver.

    Ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.
    With ``by_word``, each distinct word in a batch is encoded only once, which is several times
    faster. Disable it if tokens can cross word boundaries or merge a word with a trailing comma,
    full stop or newline.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, *, by_word: bool = True
    ) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.max_id = max(tokenizer.get_vocab().values())
        expected_ids = _encode_text(tokenizer, _PROBE_TEXT)
        self._by_word = by_word
        if by_word:
            tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
            raise ValueError(
                f"{path} does not encode words independently; pass by_word=False"
            )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._by_word:
            return map_words(texts, self._encode_words, also_before=b"\n,.")
        encoded = [
            _encode_text(self._tokenizer.value, text) for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.uint32()))

    def flat_ids(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        encoded = self.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, joined by a special token so each is tokenized independently."""
        tokenizer = self._tokenizer.value
        id_buffer = array("I")
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            id_buffer.fromlist(_encode_text(tokenizer, _SEPARATOR.join([*batch, ""])))
        ids = np.asarray(id_buffer)
        is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids[~is_separator])


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

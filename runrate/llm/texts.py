"""Helpers for processing whole texts with NumPy in size-bounded batches and selecting documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

SLICE_BYTES = 4 << 20

_WORDS_PER_BATCH = 1 << 15
# Non-ASCII characters a tokenizer may treat as whitespace, and a lookup on their last two bytes.
_WIDE_SPACES = (*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e", "▁")
_ENDS_SPACE = np.zeros((256, 256), bool)
_ENDS_SPACE[tuple(zip(*(space.encode()[-2:] for space in _WIDE_SPACES)))] = True


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def text_digest() -> Column:
    """Return a 64-bit hash of the ``text`` column, treating null as an empty string."""
    return xxhash64(coalesce(col("text"), lit("")))


def map_text_batches(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column computed by applying ``func`` to size-bounded batches of sanitised text."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield func(texts[row_slice].cast(pa.string()))
                _release_memory()

    return process_batches(sanitised_text())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows get their own."""
    cumulative, start = np.cumsum(sizes), 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            cumulative, cumulative[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the text offsets into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` as a binary array split at ``offsets``, given in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def map_words(
    texts: pa.StringArray,
    func: Callable[[list[str]], pa.ListArray],
    also_before: bytes = b"",
) -> pa.ListArray:
    """Map words to lists with ``func`` and concatenate the results for each text.

    Texts are split before each space that follows a visible character, so words keep their leading
    whitespace and the split is lossless. Most words in a batch are duplicates, so each distinct
    word is mapped only once. ``also_before`` lists extra ASCII delimiters to split before:
    whitespace follows the same rule as a space, and other characters split only after a-z.
    """
    data, offsets = get_utf8_buffers(texts)
    bounds = _word_bounds(data, offsets, also_before)
    words = binary_array(data, bounds).view(pa.string()).dictionary_encode()
    batch_starts = range(0, max(1, len(words.dictionary)), _WORDS_PER_BATCH)
    results = [
        func(words.dictionary.slice(i, _WORDS_PER_BATCH).to_pylist())
        for i in batch_starts
    ]
    _release_memory()
    lists = pa.concat_arrays(results).take(words.indices)
    _release_memory()
    return pa.ListArray.from_arrays(
        lists.offsets.take(bounds.searchsorted(offsets)), lists.values
    )


def select_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one row of ``documents`` for each ``doc_id`` and text ``digest`` in ``selection``.

    The composite key identifies a row even if its id is null or duplicated. Duplicate rows are
    dropped map-side before the only shuffle of the texts, and the join reuses that partitioning.
    """
    selected_keys = selection.select(concat_ws(":", "digest", "doc_id").alias("key"))
    join_key = concat_ws(":", text_digest(), "doc_id").alias("key")
    return (
        documents.select(join_key, struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(selected_keys.distinct(), "key")
        .select("row.*")
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray, also_before: bytes
) -> np.ndarray:
    ends_word = np.zeros((256, 256), bool)
    for sep in b" " + also_before:
        preceding = (
            slice(ord("!"), None) if sep <= ord(" ") else slice(ord("a"), ord("z") + 1)
        )
        ends_word[preceding, sep] = True
    splits = np.flatnonzero(data[1:] <= max(b" " + also_before)) + 1
    splits = splits[ends_word[data[splits - 1], data[splits]]]
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[splits[~_ENDS_SPACE[data[splits - 2], data[splits - 1]]]] = is_bound[
        offsets
    ] = True
    return np.flatnonzero(is_bound).astype(np.int32)


def _release_memory() -> None:
    """Release unused buffers held by Arrow's memory pool, which NumPy cannot otherwise reuse."""
    pa.default_memory_pool().release_unused()

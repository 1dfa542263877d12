"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are hash-partitioned into groups of bounded size, so each group reflects the corpus's length
distribution. Groups are packed independently by bin completion, using only keys and lengths.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from runrate.llm.bin_completion import BinCompletion
from runrate.llm.texts import binary_array, sizes_to_offsets, map_text_batches
from runrate.llm.tokenizer import ENCODING_SLICE_BYTES, TextEncoder
from runrate.sources.scratch import stage

_ID_BYTES = 4


def chunk_documents(
    documents: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Encode each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece``, its ``start`` in the document, its ``length`` and
    its ``ids`` as little-endian unsigned 32-bit integers. Empty or null text yields only the end
    id. Duplicate rows produce duplicate pieces.
    """

    def encode_and_split(texts: pa.StringArray) -> pa.ListArray:
        ids, offsets = encoder.flat_ids(texts, end_id)
        starts = [
            np.arange(start, stop, capacity)
            for start, stop in zip(offsets, offsets[1:])
        ]
        pieces = binary_array(
            ids.astype("<u4", copy=False), np.concatenate([*starts, [len(ids)]])
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, starts))), pieces
        )

    pieces = map_text_batches(encode_and_split, "array<binary>", ENCODING_SLICE_BYTES)
    return documents.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    group_size: int = 50_000,
    search_steps: int = 2_000_000,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Lengths must be from 1 to ``capacity``. Each group has about ``group_size`` pieces and adds
    about one sequence of overhead. ``search_steps`` is the search budget per group: the packing is
    optimal if the search finishes, and never worse than best fit. Rows of equal length are placed
    in input order, which is staged so that it stays stable after executor loss.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    keyed = stage(rows.withColumn("key", monotonically_increasing_id()))
    num_groups = max(1, math.ceil(keyed.count() / group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        lengths = group["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every length must be from 1 to {capacity}")
        bins = BinCompletion(lengths.tolist(), capacity, search_steps).solve()
        slot_sizes = np.concatenate(bins)
        counts = list(map(len, bins))
        bin_ids = np.repeat(np.arange(len(bins)), counts)
        starts = sizes_to_offsets(slot_sizes)
        offsets = starts[:-1] - starts[sizes_to_offsets(counts)[bin_ids]]
        # Sorting both pieces and slots by length aligns them one to one.
        slot_order = np.argsort(slot_sizes, kind="stable")
        return pa.table(
            {
                "key": keys[np.lexsort((keys, lengths))],
                "sequence_id": bin_ids[slot_order] * num_groups
                + group["group"][0].as_py(),
                "offset": offsets[slot_order],
            }
        )

    assignments = (
        keyed.select(
            "key", "row.length", pmod(xxhash64("key"), lit(num_groups)).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, "key long, sequence_id long, offset long")
    )
    return keyed.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )

"""Read and write token ids as flat binary files that a training loop can memory-map.

A corpus is a directory of shards in ascending ``doc_id`` order. Each shard has three headerless,
little-endian files:

* ``<name>.tokens``: token ids as unsigned 16-bit integers, or 32-bit for a larger vocabulary.
* ``<name>.offsets``: unsigned 64-bit token offsets, one per document plus a final end offset.
* ``<name>.documents``: signed 64-bit document ids.

The Parquet table ``manifest`` lists each shard with its base offsets: the token and document counts
of all preceding shards. Each task attempt writes to unique file names, and only attempts that Spark
commits appear in the manifest, so failed or retried tasks cannot corrupt the corpus.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from runrate.llm.texts import binary_array, slice_by_size, sanitised_text
from runrate.llm.tokenizer import ENCODING_SLICE_BYTES, TextEncoder
from runrate.operators.frames import running_totals, repartition_evenly
from runrate.sources.folders import Folder
from runrate.sources.scratch import stage

_FILES = ("tokens", "offsets", "documents")
_SHARD_SCHEMA = (
    "shard long, name string, id_bytes long, documents long, unnamed long, tokens long"
)
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame, encoder: TextEncoder, location: str, end_id: int
) -> DataFrame:
    """Write the corpus to a directory shared by all executors and return its manifest.

    ``end_id`` is appended to each row's ids, and is the only token for empty or null text. Rows
    with a null ``doc_id`` sort first, and rows with the same ``doc_id`` are ordered by text hash.
    Raises ``FileExistsError`` if the directory already contains a corpus.
    """
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if folder.has("manifest"):
        raise FileExistsError(f"{location} already holds a corpus")
    uri = folder.uri()
    id_bytes = 2 if max(encoder.max_id, end_id) < 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"shard-{partition_id:06d}-{uuid4().hex}"
        counts = {"documents": 0, "unnamed": 0, "tokens": 0}
        with ExitStack() as stack:
            token_file, offset_file, doc_id_file = (
                stack.enter_context(_open_output_stream(uri, f"{name}.{ext}"))
                for ext in _FILES
            )
            offset_file.write(np.zeros(1, "<u8"))
            for batch in _slice_batches(chain([first_batch], batches)):
                ids, offsets = encoder.flat_ids(batch["text"].cast(pa.string()), end_id)
                token_file.write(ids.astype(f"<u{id_bytes}"))
                offset_file.write((counts["tokens"] + offsets[1:]).astype("<u8"))
                doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
                counts["documents"] += len(batch)
                counts["unnamed"] += batch["doc_id"].null_count
                counts["tokens"] += len(ids)
        shard = {"shard": partition_id, "name": name, "id_bytes": id_bytes, **counts}
        yield pa.RecordBatch.from_pylist([shard])

    # Sort by source partition id last to spread heavily duplicated rows across range partitions.
    shards = stage(
        documents.select(col("doc_id").cast("long"), sanitised_text().alias("text"))
        .withColumn("origin", spark_partition_id())
        .orderBy("doc_id", xxhash64("text"), "origin")
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    base_cols = {"token_base": "tokens", "document_base": "documents"}
    manifest = running_totals(shards, col("shard"), base_cols).withColumns(
        {
            base_col: col(base_col) - col(count_col)
            for base_col, count_col in base_cols.items()
        }
    )
    manifest.write.parquet(folder.path("manifest"))
    return spark.read.parquet(folder.path("manifest"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of packed little-endian unsigned 32-bit integers. Files on a mounted
    file system are memory-mapped, while those in HDFS or an object store use range reads.
    """
    folder = Folder(spark, location)
    uri = folder.uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard)

    shards = repartition_evenly(spark.read.parquet(folder.path("manifest")))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), ENCODING_SLICE_BYTES
        ):
            yield batch[rows]


def _read_shard(uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(_open(uri, f"{shard['name']}.{ext}")) for ext in _FILES
        )
        width = shard["id_bytes"]
        num_docs = shard["documents"]
        expected_sizes = (width * shard["tokens"], 8 * (num_docs + 1), 8 * num_docs)
        if (
            token_file.size(),
            offset_file.size(),
            doc_id_file.size(),
        ) != expected_sizes:
            raise OSError(f"the files of {shard['name']} do not match the manifest")
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        for rows in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            ids = np.frombuffer(
                token_file.read_buffer(width * (bounds[-1] - bounds[0])), f"<u{width}"
            )
            null_mask = np.arange(rows.start, rows.stop) < shard["unnamed"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[rows], mask=null_mask),
                    "start": shard["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_array(ids.astype("<u4"), bounds - bounds[0]),
                }
            )


def _open_output_stream(uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    return fs.open_output_stream(f"{folder}/{name}")


def _open(uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    return open_file(f"{folder}/{name}")

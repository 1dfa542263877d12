"""Exact top-k search by inner product, with a KD-tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and a
task processes one shard and one block at a time. Nothing is broadcast. Shards are searched in
rounds that grow eightfold, with each query's kth best score as the next round's threshold. This
prunes later trees and keeps each query's hits near 7 * k rows per round rather than k per shard.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from runrate.llm.kd_tree import BlockSearch, KdTree
from runrate.sources.scratch import stage

_WAVE_GROWTH = 8
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each ``vec_id`` with an integer ``vector``, computed as ``floor(scale * embedding)``.

    Embeddings that are null or have a null, infinite or NaN component are dropped.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    vector = transform("embedding", lambda value: floor(value.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    returns all other candidates if there are fewer than ``k``. Ties go to the smaller ``vec_id``.
    Rows with a null in the id or vector are dropped, duplicate ids keep only their greatest
    vector, and shorter vectors are zero-padded.
    """
    queries = stage(_deduplicate_vectors(queries))
    candidates = stage(_deduplicate_vectors(candidates))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    queries = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _HITS_SCHEMA.empty_table()
        return _search_shard(block, shard, k, leaf_size)

    top_k = _top_k_hits(
        queries.sparkSession.createDataFrame(_HITS_SCHEMA.empty_table()), k
    )
    start = 0
    while start < num_shards:
        stop = min(num_shards, max(1, start * _WAVE_GROWTH))
        thresholds = (
            top_k.filter(col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "floor_id", "floor")
        )
        round_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "shard", _explode_indices(start, stop)
        )
        round_candidates = candidates.filter(col("shard").between(start, stop - 1))
        hits = (
            round_queries.groupBy("shard", "block")
            .cogroup(
                round_candidates.withColumn(
                    "block", _explode_indices(0, num_blocks)
                ).groupBy("shard", "block")
            )
            .applyInArrow(search_cogroup, "query_id long, vec_id long, score long")
        )
        top_k = stage(_top_k_hits(hits.unionByName(top_k.drop("rank")), k))
        start = stop
    return top_k


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<long>")).alias("vector"))
    )


def _explode_indices(start: int, stop: int) -> Column:
    return explode(sequence(lit(start).cast("long"), lit(stop - 1)))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_size: int) -> pa.Table:
    """Return up to ``k`` shard candidates per query that outrank the query's threshold."""
    vectors = _to_matrix(
        pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
    )
    queries, points = np.split(vectors, [block.num_rows])
    query_ids = block["vec_id"].to_numpy()
    threshold_scores = block["floor"].fill_null(0).to_numpy().astype(vectors.dtype)
    threshold_scores[block["floor"].is_null().to_numpy()] = -np.inf
    threshold_ids = block["floor_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    search = BlockSearch(query_ids, queries, k, threshold_scores, threshold_ids)
    search.traverse(KdTree(shard["vec_id"].to_numpy(), points, leaf_size))
    rows, cols = np.nonzero(search.found())
    scores = search.scores[rows, cols]
    if np.any(np.abs(scores) >= 2.0**63):
        raise OverflowError("an inner product does not fit into 64 bits")
    return pa.table(
        [query_ids[rows], search.ids[rows, cols], scores.astype(np.int64)], _HITS_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack integer vectors as rows, in a float dtype wide enough to keep their products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    width = max(1, lengths.max())
    max_abs = np.abs(values.astype(float)).max(initial=0)
    dtype = np.float64 if 4 * width * max_abs**2 < 2**53 else np.longdouble
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix

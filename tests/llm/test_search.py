"""Tests for top-k search against a brute-force reference."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from runrate.llm.kd_tree import BlockSearch, KdTree
from runrate.llm.queries import nearest_embeddings
from runrate.llm.queries_sql import NEAREST_EMBEDDINGS
from runrate.llm.search import quantise, top_inner_products
from tests.llm.corpus import row_multiset
from tests.support import assert_same_table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, k):
    for query_id, query in rows:
        candidates = (
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("largest", [1, 100, 10**9])
def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n - 50, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(160)
    ]
    rows += [(200 + n, rows[0][1]) for n in range(80)] + [(300, []), (301, [largest])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS shard", "'x' AS score"
    )
    top_k_df = top_inner_products(
        vectors_df, vectors_df, 5, shard_rows=20, block_rows=90, leaf_size=3
    )
    assert row_multiset(top_k_df) == Counter(brute_force_top_k(rows, 5))


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (3, None),
    ]
    rows += [(4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [1.0, -math.inf])]
    vectors_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 256
    )
    top_k_df = top_inner_products(vectors_df, vectors_df, 5)
    score = 128 * 256 - 256
    assert row_multiset(top_k_df) == {(1, 1, 2, score): 1, (2, 1, 1, score): 1}


def test_empty_input(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([(1, [1])], [])
    )
    assert top_inner_products(single_row_df, empty_df, 5).isEmpty()
    assert top_inner_products(empty_df, single_row_df, 5).isEmpty()


def test_bounding_boxes_prune_and_seeded_lower_bound_prunes_more():
    points = np.random.default_rng(0).integers(-99, 99, size=(4096, 3)).astype(float)
    ids = np.arange(len(points))
    tree = KdTree(ids, points, leaf_size=16)
    sentinel_ids = np.full(20, len(ids))
    unseeded = BlockSearch(ids[:20], points[:20], 5, np.full(20, -np.inf), sentinel_ids)
    unseeded.traverse(tree)
    seeded = BlockSearch(ids[:20], points[:20], 5, unseeded.scores[:, -1], sentinel_ids)
    seeded.traverse(tree)
    assert (seeded.ids == unseeded.ids).all()
    assert seeded.pairs_scored < unseeded.pairs_scored < 0.25 * 20 * len(points)


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet")
        )
        expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_table(nearest_embeddings(spark, sample_dir).toArrow(), expected)

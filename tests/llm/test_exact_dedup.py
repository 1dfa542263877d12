"""Tests for fuse filters, snapshots and exact deduplication."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, zeroifnull

from runrate.llm import exact_dedup
from runrate.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    exact_duplicate_groups,
    match_batch,
)
from runrate.llm.fuse_filter import FuseFilter
from runrate.llm.queries import exact_duplicates, read_table
from runrate.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import row_multiset, documents, edge_case_rows
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_table,
    configured,
    get_physical_operators,
    plan_of,
)


def reference_duplicate_groups(table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(EXACT_DUPLICATES).to_arrow_table()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 11_500, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 300_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).sum() < 20
    assert len(fuse_filter.slots) <= (2.4 if size > 100_000 else 2.7) * size + 500


def test_report_matches_reference_sql(spark, sample_dir):
    expected = reference_duplicate_groups(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_same_table(exact_duplicates(spark, sample_dir).toArrow(), expected)
    assert not spark.catalog.listTables(pattern="snapshot_*")


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 2)
    weak_digest = zeroifnull(length("text")).cast("long") % 7
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: weak_digest)
    rows = edge_case_rows() + [
        (n, ("hot", "Hot", "hot ")[n % 3]) for n in (*range(-40, -10), 50, 51)
    ]
    docs_df = documents(spark, rows)
    assert_same_table(
        exact_duplicate_groups(docs_df).toArrow(),
        reference_duplicate_groups(docs_df.toArrow()),
    )


def test_matches_batch_against_multiple_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 2)
    snapshot_rows = {
        "january": [(1, "a"), (2, "b"), (3, None)],
        "february": [(4, "b"), (5, "c")],
    }
    for name, rows in snapshot_rows.items():
        Snapshot(spark, name).seal(documents(spark, rows), str(tmp_path / name))
    batch_df = documents(
        spark, list(enumerate(["b", "c", "c", "d", "d", "e", ""], start=6))
    )
    matches_df = match_batch(
        batch_df, [Snapshot(spark, name) for name in snapshot_rows]
    )
    keep_ids_df = matches_df.select("doc_id", "keep_id")
    assert set(row_multiset(keep_ids_df.filter("known"))) == {
        (6, 2),
        (7, 5),
        (8, 5),
        (12, 3),
    }
    assert set(row_multiset(keep_ids_df.filter("NOT known"))) == {
        (9, 10),
        (10, 10),
        (11, 11),
    }
    with pytest.raises(FileExistsError):
        Snapshot(spark, "march").seal(batch_df, str(tmp_path / "january"))


def test_hot_key_uses_skew_join_and_snapshot_uses_bucketed_scan(spark, tmp_path):
    batch_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    # Duplicates compress well, so they only register as skew and span multiple tasks if partitions are small.
    small_partition_config = {
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with configured(spark, LARGE_DATA_CONFIG | small_partition_config):
        snapshot = Snapshot(spark, "hot").seal(
            documents(spark, [(-1, "0")]), str(tmp_path)
        )
        matches_df = match_batch(batch_df, [snapshot])
        assert matches_df.toArrow()["keep_id"].to_pylist().count(-1) == 20_000
        assert "skew=true" in plan_of(matches_df) and "Bucketed: true" in plan_of(
            matches_df
        )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, ""),
        (4, None),
        (None, "a"),
        (None, "b"),
        (1, "c"),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert row_multiset(deduped_df) == row_multiset(
        documents(spark, [(2, "a"), (4, None), (None, "b"), (1, "c")])
    )


def test_dedup_shuffles_each_join_side_once(spark, sample_dir):
    deduped_df = drop_exact_duplicates(read_table(spark, sample_dir, "documents"))
    with configured(spark, LARGE_DATA_CONFIG):
        assert get_physical_operators(deduped_df).count("Exchange") == 2


def test_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()

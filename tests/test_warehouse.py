"""Tests that warehouse overwrites are atomic and change only the specified partitions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from runrate.session import run_concurrently
from runrate.sources.scratch import new_scratch_path, stage
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, stopped_at


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def by_tens(spark):
    return Split("tens", (col("id") / 10).cast("int"))


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def test_table_can_be_overwritten_with_result_derived_from_itself(spark, warehouse):
    original_df = warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", original_df.withColumn("id", col("id") + 1))
    assert ids(warehouse.read("numbers")) == [1, 2, 3]
    assert ids(original_df) == [0, 1, 2]


def test_interrupted_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("numbers")
    with stopped_at("numbers"):
        table.replace(spark.range(9))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.create_if_absent(spark.range(2))
    with stopped_at("numbers"):
        table.replace(spark.range(9), progress=1)
    assert ids(table.create_if_absent(spark.range(5))) == [0, 1]
    assert table.awaits(1)


def test_partition_overwrite_keeps_other_files_and_can_clear_partition(
    spark, warehouse, by_tens
):
    table = warehouse.table("numbers", by_tens)
    table.replace(spark.range(5, 40, 10))
    untouched_files = set(table.read(["0", "3"]).inputFiles())
    table.replace_splits(spark.range(11, 13), ["1", "2"], progress=7)
    assert collect_sorted_rows(table.read()) == [(5, 0), (11, 1), (12, 1), (35, 3)]
    assert untouched_files < set(table.read().inputFiles())
    assert ids(table.read_last_write()) == [11, 12]
    assert (table.awaits(7), table.awaits(8)) == (False, True)


def test_table_rejects_mismatched_bucket_count(spark, warehouse):
    warehouse.table("numbers", Split.by_hash(["id"], 2)).append(spark.range(4))
    with pytest.raises(ValueError, match="bucket_of_2"):
        warehouse.table("numbers", Split.by_hash(["id"], 3)).append(spark.range(4))


def test_compaction_merges_appended_files(spark, warehouse, by_tens):
    table = warehouse.table("numbers", by_tens)
    for batch_id in range(3):
        table.append(spark.range(batch_id, 20, 10), progress=batch_id)
    before = table.read()
    after = table.replace(before, table.progress(), gather=True)
    assert (len(before.inputFiles()), len(after.inputFiles())) == (6, 2)
    assert (collect_sorted_rows(after), table.progress()) == (
        collect_sorted_rows(before),
        2,
    )


def test_unused_folders_are_unreferenced_and_not_deleted(spark, warehouse, by_tens):
    table = warehouse.table("numbers", by_tens)
    table.replace(spark.range(20))
    table.replace_splits(spark.range(3), ["0"])
    table.replace_splits(spark.range(4), ["0"])
    (unused_dir,) = table.unused_folders()
    assert Path(unused_dir).is_dir()
    assert not any(unused_dir in path for path in table.read().inputFiles())


def test_stage_writes_to_shared_checkpoint_dir(spark):
    staged = stage(spark.range(3))
    assert ids(staged) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in staged.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

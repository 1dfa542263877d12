"""Exact deduplication of incoming batches against immutable snapshots.

A snapshot stores its distinct texts in a bucketed table, with static binary fuse filters over their
digests. A batch first probes the filters with its digests only. Filter hits are then verified by
joining to the bucketed table on the full text. Rows that share a digest within the batch are also
grouped by full text, so hash collisions never cause false matches. Snapshot texts are not
reshuffled unless the session has more shuffle partitions than the one that wrote the snapshot.

Texts are compared byte for byte. Null text is treated as an empty string.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
)

from runrate.llm.fuse_filter import FuseFilter
from runrate.llm.texts import select_documents, text_digest
from runrate.operators.frames import join_skewed, union_by_name
from runrate.sources.folders import Folder
from runrate.sources.scratch import new_scratch_path, stage

# Target number of digests per task when building or probing a filter.
DIGESTS_PER_TASK = 1 << 18

_CONTENT = ["digest", "text"]


@dataclass(frozen=True)
class Snapshot:
    """An immutable pair of catalog tables, ``<name>_buckets`` and ``<name>_filters``."""

    spark: SparkSession
    name: str

    def seal(self, documents: DataFrame, location: str) -> "Snapshot":
        """Write the snapshot tables to a new folder, keeping the largest ``doc_id`` per text."""
        # Use one bucket per shuffle partition so each aggregation task writes its own buckets.
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        texts = (
            _select_text_with_digest(documents)
            .groupBy(*_CONTENT)
            .agg(F.max("doc_id").alias("keep_id"))
        )
        self._save(texts.write.bucketBy(num_buckets, *_CONTENT), "buckets", location)

        digests = self.buckets.select("digest")
        num_shards = max(1, math.ceil(digests.count() / DIGESTS_PER_TASK))

        def build_filter(rows: pa.Table) -> pa.Table:
            fields = asdict(FuseFilter.build(rows["digest"].to_numpy()))
            shard = rows["shard"][0].as_py()
            return pa.Table.from_pylist(
                [{"shard": shard, "shards": num_shards, "filter": fields}]
            )

        filters = (
            digests.withColumn("shard", pmod("digest", lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(
                build_filter,
                "shard long, shards long,"
                " filter struct<seed: long, segment_length: long, slots: binary>",
            )
        )
        self._save(filters.write, "filters", location)
        return self

    @property
    def buckets(self) -> DataFrame:
        """The bucketed table of each distinct ``text`` with its ``digest`` and ``keep_id``."""
        return self.spark.table(f"{self.name}_buckets")

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct ``digest`` values to those that may be in the snapshot.

        Each task gets one filter and a bounded number of digests, however large either side is.
        """
        filters = self.spark.table(f"{self.name}_filters")
        num_shards = filters.agg(F.max("shards")).first()[0] or 1
        num_salts = max(1, math.ceil(digests.count() / (num_shards * DIGESTS_PER_TASK)))
        salted = digests.select(
            "digest",
            pmod("digest", lit(num_shards)).alias("shard"),
            pmod(F.hash("digest"), lit(num_salts)).alias("share"),
        )
        replicas = filters.withColumn(
            "share", explode(sequence(lit(0), lit(num_salts - 1)))
        )

        def probe_filter(digest_rows: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not digest_rows.num_rows or not filter_rows.num_rows:
                return pa.table({"digest": pa.array([], pa.int64())})
            keys = digest_rows["digest"].to_numpy()
            is_hit = FuseFilter(**filter_rows["filter"][0].as_py()).may_hold(keys)
            return pa.table({"digest": keys[is_hit]})

        cogrouped = salted.groupBy("shard", "share").cogroup(
            replicas.groupBy("shard", "share")
        )
        return cogrouped.applyInArrow(probe_filter, "digest long")

    def forget(self) -> None:
        """Drop the tables from the catalog. They are external, so their files are not deleted."""
        for suffix in ("buckets", "filters"):
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(?)", [f"{self.name}_{suffix}"]
            )

    def _save(self, writer: DataFrameWriter, suffix: str, location: str) -> None:
        folder = Folder(self.spark, location)
        if folder.has(suffix):
            raise FileExistsError(f"{location} already holds a snapshot")
        options = {"path": folder.path(suffix), "compression": "zstd"}
        writer.saveAsTable(f"{self.name}_{suffix}", format="parquet", **options)


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``text_sha256``, ``keep_id`` and ``known`` flag.

    A text found in a snapshot is ``known`` and takes its ``keep_id`` from the first such snapshot.
    Other texts take their largest ``doc_id`` in the batch, which is null only if all their ids are.
    """
    rows = _select_text_with_digest(batch)
    digests = stage(rows.groupBy("digest").agg((count("*") > 1).alias("repeated")))
    filter_hits = (
        snapshot.screen(digests).withColumn("age", lit(index))
        for index, snapshot in enumerate(snapshots)
    )
    candidate_digests = stage(
        union_by_name(
            digests.filter("repeated").withColumn("age", lit(len(snapshots))),
            *filter_hits,
        )
        .groupBy("digest")
        .agg(collect_list("age").alias("ages"))
    )
    # Only candidate duplicates need their text downstream.
    is_candidate = col("ages").isNotNull()
    flagged = stage(
        rows.withColumn("text_sha256", sha2("text", 256))
        .join(candidate_digests, "digest", "left")
        .withColumn("text", when(is_candidate, col("text")))
    )
    candidates = flagged.filter(is_candidate)
    matches = [
        candidates.withColumns({"age": lit(len(snapshots)), "keep_id": col("doc_id")})
    ]
    for index, snapshot in enumerate(snapshots):
        join_keys = (
            candidates.filter(array_contains("ages", index))
            .select(*_CONTENT)
            .distinct()
        )
        confirmed = snapshot.buckets.join(join_keys, _CONTENT, "left_semi")
        matches.append(confirmed.withColumn("age", lit(index)))
    # Prefer the earliest snapshot containing the text, then the largest id in the batch.
    best = F.max(struct((-col("age")).alias("seniority"), "keep_id"))
    canonical_ids = (
        union_by_name(*matches)
        .groupBy(*_CONTENT)
        .agg(
            best["keep_id"].alias("keep_id"),
            (-best["seniority"] < len(snapshots)).alias("known"),
        )
    )
    unique_defaults = {"keep_id": col("doc_id"), "known": lit(False)}
    unique = flagged.filter(~is_candidate).withColumns(unique_defaults)
    resolved = union_by_name(
        unique, join_skewed(candidates, canonical_ids, _CONTENT, "inner")
    )
    return resolved.select("doc_id", "digest", "text_sha256", "keep_id", "known")


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The largest ``doc_id`` in each group of identical texts is kept. Duplicate rows all count
    towards the group size and get the same result.
    """
    resolved = _match_duplicates(documents)
    group_sizes = resolved.groupBy("text_sha256").agg(count("*").alias("group_size"))
    return join_skewed(resolved, group_sizes, ["text_sha256"], "inner").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping a single copy of the row with the largest ``doc_id``."""
    return select_documents(documents, _match_duplicates(documents).filter("kept"))


def _match_duplicates(documents: DataFrame) -> DataFrame:
    """Match a full table as two batches. Larger ids take precedence, so they form the snapshot."""
    spark = documents.sparkSession
    median = documents.agg(approx_percentile("doc_id", 0.5)).first()[0]
    is_above_median = coalesce(col("doc_id") > lit(median), lit(False))
    upper_half = documents.filter(is_above_median)
    lower_half = documents.filter(~is_above_median)
    snapshot = Snapshot(spark, f"snapshot_{uuid4().hex}")
    try:
        snapshot.seal(upper_half, new_scratch_path(spark))
        resolved = stage(
            union_by_name(match_batch(upper_half), match_batch(lower_half, [snapshot]))
        )
    finally:
        snapshot.forget()
    return resolved.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def _select_text_with_digest(documents: DataFrame) -> DataFrame:
    text = coalesce("text", lit("")).alias("text")
    return documents.select("doc_id", text_digest().alias("digest"), text)

"""Exact token statistics from a histogram of document lengths.

The corpus is encoded once, and each task emits one count per length. A corpus of T tokens has at
most sqrt(2 T) + 1 distinct lengths, so the histogram stays small. Its suffix sums give totals,
quantiles and the effect of any context limit without rescanning the texts.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from runrate.llm.texts import map_text_batches
from runrate.llm.tokenizer import ENCODING_SLICE_BYTES, TextEncoder
from runrate.operators.frames import running_totals
from runrate.sources.scratch import stage


def token_lengths(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, which is 0 for empty or null text."""
    length = map_text_batches(
        lambda texts: pc.list_value_length(encoder.encode(texts)),
        "int",
        ENCODING_SLICE_BYTES,
    )
    return documents.select("doc_id", length.cast("long").alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Aggregate all rows of ``lengths`` by ``n_tokens``, treating null as length 0.

    * ``documents`` and ``tokens``: totals for documents of exactly this length.
    * ``documents_at_least`` and ``tokens_at_least``: suffix sums over this length and above. At
      the minimum length, these equal the corpus totals.
    * ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    * ``quantile``: the fraction of documents of this length or shorter.
    """
    length = col("n_tokens")
    counts = stage(
        lengths.groupBy(zeroifnull(length).alias("n_tokens"))
        .agg(count("*").alias("documents"))
        .withColumn("tokens", length * col("documents"))
    )
    total_docs, total_tokens = (
        lit(total).cast("long")
        for total in counts.agg(*map(F.sum, counts.columns[1:])).first()
    )
    suffix_sums = {"documents_at_least": "documents", "tokens_at_least": "tokens"}
    longer_docs = col("documents_at_least") - col("documents")
    return running_totals(counts, -length, suffix_sums).withColumns(
        {
            "truncated_tokens": total_tokens
            - _tokens_over_limit(length, *map(col, suffix_sums)),
            "quantile": (total_docs - longer_docs) / total_docs,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each requested ``share`` of the documents."""
    probability = explode(lit([float(p) for p in probabilities])).alias("share")
    return (
        histogram.select(probability, "n_tokens", "quantile")
        .filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_effects(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``."""
    limit = col("context_limit")

    def sum_above_limit(col_name: str) -> Column:
        return F.max(when(col("n_tokens") > limit, col(col_name)).otherwise(0))

    truncated_docs = sum_above_limit("documents_at_least")
    tokens_lost = _tokens_over_limit(
        limit, truncated_docs, sum_above_limit("tokens_at_least")
    )
    return (
        histogram.withColumn("context_limit", explode(lit(list(limits))))
        .groupBy(limit)
        .agg(
            truncated_docs.alias("documents_cut"),
            (F.max("tokens_at_least") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def _tokens_over_limit(limit: Column, num_docs: Column, num_tokens: Column) -> Column:
    """Count the tokens beyond ``limit`` from the suffix sums of documents at least that long."""
    return num_tokens - limit * num_docs

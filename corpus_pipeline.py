"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns, including extra ones, and return an empty result for
empty input. Null text is treated as empty. Command line usage::

    python corpus_pipeline.py run <input folder> --export <output folder>
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.cli import main
from runrate.llm.credentials import redact_secrets
from runrate.llm.exact_dedup import drop_exact_duplicates
from runrate.llm.packing import pack_pieces
from runrate.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    toxicity_model,
    training_pieces,
)
from runrate.llm.simhash import drop_near_duplicates
from runrate.llm.toxicity import drop_toxic
from runrate.sources.scratch import stage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty ones."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` (nulls rank lowest)."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    packed_df = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})

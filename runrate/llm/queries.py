"""Report queries that run each operator on a data directory, for auditing and comparison.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet``
(``doc_id``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Large outputs, like
token ids, are reduced to checksums here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
    zeroifnull,
)

from runrate.llm.credentials import scan_secrets
from runrate.llm.exact_dedup import exact_duplicate_groups
from runrate.llm.language import identify_languages, train_language_model
from runrate.llm.packing import chunk_documents, pack_pieces
from runrate.llm.search import quantise, top_inner_products
from runrate.llm.sentence_pieces import encode_pieces, load_piece_model
from runrate.llm.simhash import near_duplicate_groups
from runrate.llm.token_counts import length_histogram, token_lengths
from runrate.llm.token_files import read_token_files, write_token_files
from runrate.llm.tokenizer import TextEncoder, vocabulary_path
from runrate.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from runrate.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on a 75% training split."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector, by integer inner product."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a checksum of its strong findings, and all spans."""
    strong_findings = F.filter("parts", lambda part: ~part["weak"])

    def count_findings(kind: str) -> Column:
        findings = F.filter("parts", lambda part: part["kind"] == kind)
        return size(findings).cast("long").alias(f"n_{kind}")

    def format_spans(parts: Column | str) -> Column:
        spans = transform(
            parts, lambda part: concat_ws(":", part.kind, part.start, part.end)
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans("parts").alias("spans"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read them back as a per-document index."""
    encoder = TextEncoder(spark, vocabulary_path(BYTE_VOCABULARY))
    location = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"), encoder, location, end_id=0
    )
    stored = read_token_files(spark, location)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that is kept: the one with the largest id."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document checksums of SentencePiece ids and decoded text, and byte coverage."""
    documents = read_table(spark, data_dir, "documents")
    model = load_piece_model(vocabulary_path(PIECE_VOCABULARY))
    return encode_pieces(documents, model, add_eos=True, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-2))).cast("long").alias("source_bytes"),
    )


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals."""
    encoder = TextEncoder(spark, vocabulary_path(BYTE_VOCABULARY))
    return length_histogram(
        token_lengths(read_table(spark, data_dir, "documents"), encoder)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity probability with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on an 80% split of the labels in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, with token ids and a checksum."""
    encoder = TextEncoder(documents.sparkSession, vocabulary_path(WORD_VOCABULARY))
    pieces = chunk_documents(documents, encoder, SEQUENCE_TOKENS, end_id=1)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids"
    )


def _is_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

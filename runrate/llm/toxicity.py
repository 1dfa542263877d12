"""Toxicity scoring based on maximal-scoring segments of token log-odds.

Training counts tokens in labelled text and converts the counts to log-odds with Dirichlet
smoothing. A linear scan then finds each document's high-scoring passages. Long non-toxic documents
contain such passages by chance, so each is tested against a length-adjusted extreme-value null
distribution. Significant passages are aggregated into an evidence score, which logistic
calibration maps to a probability. The null distribution and the calibration are both fitted on
out-of-fold scores. Scoring requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from runrate.llm.segments import Segment, maximal_segments
from runrate.llm.texts import map_words, map_text_batches, text_digest, sanitised_text
from runrate.operators.frames import union_by_name
from runrate.sources.scratch import stage

THRESHOLD = 0.5

_TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
# Hierarchical smoothing: a token's prior comes from tokens with the same six-character prefix,
# which back off to the four-character prefix. This lets rare spellings of an insult share counts.
_STEM_LENGTHS = (4, 6)
_PRIOR_STRENGTH = 4.0
# Only log-odds above the margin contribute. Other tokens get a small penalty, which ends a passage.
_MARGIN = 2.0
_ORDINARY_SCORE = -0.05
_FOLDS = 4

_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, surprise: double>>"
)
_ARROW_PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "surprise": pa.float64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Scores keyed by short stem, long stem and full token. The most specific match is used."""

    levels: Sequence[dict[str, float]]

    def score(self, token: str) -> float:
        """Return the score of a lowercase token."""
        score = _ORDINARY_SCORE
        for entries, length in zip(self.levels, (*_STEM_LENGTHS, None)):
            score = entries.get(token[:length], score)
        return score

    def scan(self, texts: pa.StringArray) -> list[tuple[int, list[Segment]]]:
        """Return the token count and maximal segments of each text."""

        def score_words(words: list[str]) -> pa.ListArray:
            scores = [
                [self.score(token.lower()) for token in _TOKEN.findall(word)]
                for word in words
            ]
            return pa.array(scores, pa.list_(pa.float64()))

        scores_per_text = (
            row.values.to_numpy() for row in map_words(texts, score_words)
        )
        return [(len(scores), maximal_segments(scores)) for scores in scores_per_text]


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution of segment scores in non-toxic text (Karlin and Altschul, 1990).

    Among n tokens, ``density * n * exp(-decay * s)`` segments are expected to score at least s
    (the E-value), so the maximum score follows a Gumbel distribution.
    """

    log_density: float
    decay: float

    def surprise(self, score, log_tokens):
        """Return the negative log E-value. Accepts scalars or Spark columns."""
        return self.decay * score - self.log_density - log_tokens


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon with its null distribution and logistic calibration parameters."""

    lexicon: Lexicon
    law: NullDistribution
    slope: float
    intercept: float

    def passages(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's significant segments (those with an E-value below 1)."""
        passages = [
            self._locate(text, *scan)
            for text, scan in zip(texts, self.lexicon.scan(texts))
        ]
        return pa.array(passages, pa.list_(_ARROW_PASSAGE))

    def probability(self, passages: Column) -> Column:
        """Return the probability that a text with these passages is toxic."""
        return 1 / (
            1 + exp(-self.intercept - self.slope * _evidence(passages["surprise"]))
        )

    def _locate(
        self, text: pa.StringScalar, token_count: int, segments: list[Segment]
    ) -> list[tuple]:
        surprises = {
            seg: self.law.surprise(seg.score, math.log(token_count)) for seg in segments
        }
        significant = [seg for seg in segments if surprises[seg] > 0]
        boundaries = {idx for seg in significant for idx in (seg.first, seg.stop - 1)}
        indexed_matches = enumerate(_TOKEN.finditer(text.as_py())) if boundaries else ()
        matches = {idx: match for idx, match in indexed_matches if idx in boundaries}
        return [
            (
                matches[seg.first].start(),
                matches[seg.stop - 1].end(),
                seg.score,
                surprises[seg],
            )
            for seg in significant
        ]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_entries: int = 500_000,
) -> ToxicityModel:
    """Train a model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Uses the full text of up to ``max_documents`` documents, sampled by hash. Only the
    ``max_entries`` most frequent entries across all lexicons are kept. Rows are deduplicated by
    taking the maximum text and label. With no toxic examples, all texts score below the threshold.
    """
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    # Assign folds by text hash so that duplicates cannot leak counts across folds.
    sample = stage(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(sanitised_text()).alias("text"))
        .withColumn("fold", pmod(text_digest(), lit(_FOLDS)).cast("int"))
    )
    *out_of_fold_lexicons, full_lexicon = _build_lexicons(
        _token_counts(sample), max_entries
    )
    out_of_fold_scores = stage(
        union_by_name(
            *(
                _segment_scores(sample.filter(col("fold") == fold), lexicon)
                for fold, lexicon in enumerate(out_of_fold_lexicons)
            )
        )
    )
    null_dist = _fit_null_distribution(out_of_fold_scores.filter(col("toxic") == 0))
    surprises = transform(
        "scores", lambda score: null_dist.surprise(score, log("tokens"))
    )
    calibration_data = out_of_fold_scores.select(
        _evidence(surprises), "toxic"
    ).toArrow()
    return ToxicityModel(
        full_lexicon,
        null_dist,
        *_fit_logistic_curve(*map(np.asarray, calibration_data.columns)),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and toxic ``passages``.

    Each passage has ``start`` and exclusive ``end`` offsets in code points, ``log_odds`` and
    ``surprise``. Texts with no passages, including empty or null ones, get the minimum score.
    """
    doc_passages = documents.select(
        "doc_id", map_text_batches(model.passages, _PASSAGES_SCHEMA).alias("passages")
    )
    return doc_passages.select(
        "doc_id", model.probability(col("passages")).alias("score"), "passages"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows with a toxicity score below ``threshold``."""
    return documents.filter(
        model.probability(map_text_batches(model.passages, _PASSAGES_SCHEMA))
        < threshold
    )


def _token_counts(sample: DataFrame) -> DataFrame:
    """Count total (``seen``) and ``toxic`` occurrences per token and held-out fold (``without``).

    Occurrences are deduplicated by their adjacent tokens, so boilerplate and near-duplicates do
    not inflate the counts. Rows with ``without == _FOLDS`` hold the full-sample counts.
    """
    tokens = col("tokens")
    trigrams = arrays_zip(
        tokens.alias("token"),
        array_prepend(tokens, "").alias("before"),
        F.slice(tokens, 2, size(tokens)).alias("after"),
    )
    token_contexts = (
        sample.withColumn(
            "tokens", regexp_extract_all(lower("text"), lit(_TOKEN.pattern), 0)
        )
        .select("toxic", "fold", inline(trigrams))
        .filter(col("token").isNotNull())
        .groupBy("token", "toxic", F.hash("before", "after"))
        .agg(
            when(F.min("fold") == F.max("fold"), F.min("fold"))
            .otherwise(-1)
            .alias("only_in")
        )
    )
    is_toxic = col("toxic") == 1
    fold_filters = (col("only_in") != fold for fold in range(_FOLDS + 1))
    counts = (
        struct(
            count_if(in_training).alias("seen"),
            count_if(in_training & is_toxic).alias("toxic"),
        )
        for in_training in fold_filters
    )
    per_token = stage(
        token_contexts.groupBy("token").agg(array(*counts).alias("counts"))
    )
    return per_token.select(
        "token", posexplode("counts").alias("without", "count")
    ).select("token", "without", "count.*")


def _build_lexicons(counts: DataFrame, max_entries: int) -> list[Lexicon]:
    """Build one lexicon per ``without`` value, omitting entries that match their stem's score."""
    fold_rates = counts.groupBy("without").agg(
        (F.sum("toxic") + 1) / (F.sum("seen") + 2)
    )
    rate_by_fold = dict(fold_rates.collect())
    base_rate = lit([rate_by_fold.get(fold, 0.5) for fold in range(_FOLDS + 1)])[
        col("without")
    ]

    def posterior_mean(
        toxic_count: Column, total_count: Column, prior: Column
    ) -> Column:
        return (toxic_count + _PRIOR_STRENGTH * prior) / (total_count + _PRIOR_STRENGTH)

    stems = [f"stem_{length}" for length in _STEM_LENGTHS]
    for depth, (stem, length) in enumerate(zip(stems, _STEM_LENGTHS), 1):
        stem_window = Window.partitionBy("without", *stems[:depth])
        counts = counts.withColumn(stem, substring("token", 1, length)).withColumns(
            {
                f"{stem}_{name}": F.sum(name).over(stem_window)
                for name in ("toxic", "seen")
            }
        )
    levels = [(stem, col(f"{stem}_toxic"), col(f"{stem}_seen")) for stem in stems]
    levels.append(("token", col("toxic"), col("seen")))

    entries, prior, parent_score = [], base_rate, lit(_ORDINARY_SCORE)
    for level, (key, toxic_count, total_count) in enumerate(levels):
        if level:
            _, parent_toxic, parent_total = levels[level - 1]
            prior = posterior_mean(
                parent_toxic - toxic_count, parent_total - total_count, prior
            )
        excess = (
            _logit(posterior_mean(toxic_count, total_count, prior))
            - _logit(base_rate)
            - _MARGIN
        )
        score = when(excess > 0, excess).otherwise(_ORDINARY_SCORE)
        fields = {
            "level": lit(level),
            "key": col(key),
            "score": score,
            "seen": total_count,
        }
        entry = struct(*(value.alias(name) for name, value in fields.items()))
        entries.append(when(score != parent_score, entry))
        parent_score = score
    top_entries = (
        counts.select("without", inline(array_compact(array(*entries))))
        .distinct()
        .orderBy(desc("seen"), "without", "level", "key")
        .limit(max_entries)
    )
    lexicons = [Lexicon([{} for _ in levels]) for _ in range(_FOLDS + 1)]
    for held_out_fold, level, key, score, _ in top_entries.collect():
        lexicons[held_out_fold].levels[level][key] = score
    return lexicons


def _segment_scores(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each text's label, token count (``tokens``) and maximal segment ``scores``."""
    result_type = pa.struct({"tokens": pa.int64(), "scores": pa.list_(pa.float64())})

    def scan_batch(texts: pa.StringArray) -> pa.StructArray:
        results = lexicon.scan(texts)
        return pa.array(
            [(n, [seg.score for seg in segments]) for n, segments in results],
            result_type,
        )

    scan_col = map_text_batches(scan_batch, "tokens long, scores array<double>")
    return sample.select("toxic", scan_col.alias("trial")).select("toxic", "trial.*")


def _fit_null_distribution(non_toxic: DataFrame) -> NullDistribution:
    """Fit the distribution to scores above the median. A pseudo-observation keeps it finite."""
    scores = non_toxic.select(explode("scores").alias("score"))
    median = scores.agg(F.median("score")).first()[0] or 0.0
    tail_scores = scores.filter(col("score") > median)
    count, excess = tail_scores.agg(
        F.count("*"), zeroifnull(F.sum(col("score") - median))
    ).first()
    token_count = non_toxic.agg(F.sum("tokens")).first()[0] or 0
    decay = (count + 1) / (excess + 1)
    return NullDistribution(
        math.log((count + 1) / (token_count + 1)) + decay * median, decay
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, with weak L2 and one non-toxic pseudo-example."""
    inputs = np.column_stack([np.append(evidence, 0), np.ones(len(labels) + 1)])
    targets = np.append(labels, 0)
    weights = np.zeros(2)
    penalty = 0.1
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + penalty * weights
        )
    return max(float(weights[0]), 0.0), float(weights[1])


def _evidence(surprises: Column) -> Column:
    """Return ``log1p`` of the total surprise of the significant segments."""
    zero = lit(0.0)
    return log1p(aggregate(surprises, zero, lambda acc, x: acc + greatest(x, zero)))


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))

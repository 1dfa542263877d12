"""Tests for maximal-scoring segments, and for toxicity scoring on held-out and edge-case texts."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.model_files import load_toxicity_model, save_toxicity_model
from runrate.llm.queries import read_table, toxicity_scores
from runrate.llm.segments import maximal_segments
from runrate.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import row_multiset, documents, edge_case_rows, generate_text
from tests.support import get_physical_operators

LABEL_SCHEMA = "doc_id long, toxic int"

# Made-up words that stand in for insults.
INSULTS = ["grobble", "snarfwit", "blightö"]


def reference_segments(scores, start, stop):
    spans = combinations(range(start, stop + 1), 2)
    score, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if score <= 0:
        return []
    left = reference_segments(scores, start, a)
    right = reference_segments(scores, b, stop)
    return [*left, (a, b, score), *right]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores)) == reference_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = generate_text(1000 + doc_id, 80).split()
        for insult in rng.choices(INSULTS, k=3 * (doc_id % 10 == 0)):
            words.insert(rng.randrange(80), insult)
        rows.append((doc_id, " ".join(words)))
    labels = [(n, int(n % 10 == 0)) for n in range(304)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    rows += [(301, None), (302, ""), rows[0]]
    return train_toxicity_model(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = [
        "Grobble, ka snarfwit! " * 20 + "BLIGHTÖ",
        "snarfwit grobble " * 20 + "grobble",
    ]
    text = f"😀 {generate_text(1, 30_000)} {passages[0]} {generate_text(2, 9000)} {passages[1]}."
    scored_row = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in scored_row.passages] == passages
    assert scored_row.score > 0.9


def test_drop_toxic_keeps_clean_and_edge_case_rows_and_preserves_columns(spark, model):
    rows = [*edge_case_rows(), (100, "ka grobble lo snarfwit mi")]
    filtered_df = drop_toxic(documents(spark, rows), model)
    assert row_multiset(filtered_df) == row_multiset(documents(spark, edge_case_rows()))
    assert (
        get_physical_operators(score_toxicity(documents(spark, rows), model)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_saved_model_round_trips_and_rejects_overwrite(spark, model, tmp_path):
    save_toxicity_model(spark, model, tmp_path)
    with pytest.raises(FileExistsError):
        save_toxicity_model(spark, model, tmp_path)
    assert load_toxicity_model(spark, tmp_path) == model


def test_untrained_model_flags_no_documents(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        drop_toxic(
            documents(spark, [(1, "grobble"), (2, None)]), untrained_model
        ).count()
        == 2
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_held_out_precision_and_recall(spark, large_dir):
    scores_df = toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    confusion_matrix = row_multiset(labelled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0]
    )

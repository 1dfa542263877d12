"""Tests for language identification: gradients, held-out accuracy, long texts and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from runrate.llm.byte_network import ByteNetwork
from runrate.llm.language import identify_languages, train_language_model
from runrate.llm.model_files import load_language_model, save_language_model
from runrate.llm.queries import document_languages, read_table
from tests.llm.corpus import row_multiset, documents, edge_case_rows, generate_text
from tests.support import get_physical_operators

SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "zhü pfé gry wäx öst"}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 400 + ["bb"] * 8
    rows = [
        (n, generate_text(n, 50, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(900, None, "cc"), (901, "123", "dd"), (902, "unlabelled", None)]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_model(labelled_df, max_documents=30, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng, filters=4, depth=3)
    network.output[:] = rng.normal(size=network.output.shape)
    windows = rng.integers(256, size=(5, 9), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.predict(windows)[range(5), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[index], rel=0.02
        )


def test_training_includes_rare_language_and_ignores_invalid_rows(model):
    assert model.languages == ["aa", "bb"]


def test_prediction_uses_full_text_without_shuffle(spark, model):
    text = generate_text(1, 3000, SYLLABLES["aa"]) + generate_text(
        2, 9000, SYLLABLES["bb"]
    )
    predictions_df = identify_languages(
        spark.createDataFrame([(1, text)], ["doc_id", "text"]), model
    )
    assert predictions_df.first().lang_pred == "bb"
    assert get_physical_operators(predictions_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_operators(predictions_df)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (100, "12 + 3 😀"), (101, "日")]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert row_multiset(predictions_df.filter("score BETWEEN 0 AND 1")).total() == len(
        rows
    )
    undetermined = row_multiset(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert set(undetermined) == {(0, 0), (1, 0), (2, 0), (100, 0)}


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    save_language_model(spark, model, tmp_path)
    docs_df = documents(spark, edge_case_rows())
    loaded_model = load_language_model(spark, tmp_path)
    assert row_multiset(identify_languages(docs_df, loaded_model)) == row_multiset(
        identify_languages(docs_df, model)
    )


def test_empty_input(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("en"))
    untrained_model = train_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, "hello")]), untrained_model).first()[1]
        == "und"
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )

"""End-to-end pipeline tests with one injected case per stage. Insults and secrets are fake."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from runrate.llm.queries import WORD_VOCABULARY
from runrate.sources.scratch import stage
from tests.llm.corpus import (
    row_multiset,
    documents,
    write_documents,
    reference_token_ids,
    generate_text,
)

LONG_TEXT = generate_text(7, 3000)
INJECTED_DOCS = [
    (1, generate_text(1, 40) + " grobble ka snarfwit lo grobble"),
    (2, "said twice"),
    (3, "said twice"),
    (4, LONG_TEXT),
    (5, LONG_TEXT.upper() + " again"),
    (6, "my password = madeUpForTheTest"),
]
EXPECTED_RETAINED_DOCS = [
    INJECTED_DOCS[2],
    INJECTED_DOCS[3],
    (6, "my password = [REDACTED]"),
]
LABELLED_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 30) + f" grobble {doc_id} snarfwit " * (doc_id % 10 == 0),
    )
    for doc_id in range(100, 300)
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = [doc_id for doc_id, _ in LABELLED_DOCS]
    labels = pa.table(
        {"doc_id": doc_ids, "toxic": [int(doc_id % 10 == 0) for doc_id in doc_ids]}
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return write_documents(data_dir, INJECTED_DOCS + LABELLED_DOCS)


def test_pipeline_packs_exactly_the_retained_documents(spark, corpus_dir):
    rows = EXPECTED_RETAINED_DOCS + [row for row in LABELLED_DOCS if row[0] % 10]
    expected_ids = reference_token_ids((text for _, text in rows), WORD_VOCABULARY)
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    assert tokens_by_doc == {
        doc_id: [*ids, 1] for (doc_id, _), ids in zip(rows, expected_ids)
    }


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    edge_cases = [(None, "no id"), (8, ""), (9, None), (10, " "), INJECTED_DOCS[3]]
    docs_df = documents(spark, INJECTED_DOCS + edge_cases).withColumn(
        "n_chars", lit(None).cast("long")
    )
    dropped_ids = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stage(step(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in row_multiset(input_df, "doc_id")
                - row_multiset(docs_df, "doc_id")
            )
        )
    assert dropped_ids == [[1], [2, 4, 8], [5, 10], []]
    assert row_multiset(docs_df, "doc_id", "text") == Counter(
        [*EXPECTED_RETAINED_DOCS, (None, "no id"), (9, None)]
    )
    assert row_multiset(docs_df.filter("n_chars IS NOT NULL"), "doc_id", "n_chars") == {
        (6, 24): 1
    }


@pytest.mark.parametrize("step", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, step):
    assert step(spark, documents(spark, []), corpus_dir).isEmpty()

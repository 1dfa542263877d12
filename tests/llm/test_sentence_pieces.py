"""Tests for IDs, spans and decoding against sentencepiece, with and without a character map."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from runrate.llm.queries import PIECE_VOCABULARY, piece_round_trips
from runrate.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from runrate.llm.tokenizer import vocabulary_path
from tests.llm.corpus import row_multiset, documents, write_documents, edge_case_rows
from tests.support import get_physical_operators


def variant(output_dir, rules, tidy=True, prefix=True, byte_fallback=True):
    """Write a model variant with a built-in character map and the given options; return its path."""
    model = ModelProto.FromString(vocabulary_path(PIECE_VOCABULARY).read_bytes())
    normalizer_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    spec = model.normalizer_spec
    spec.precompiled_charsmap = ModelProto.FromString(
        normalizer_proto
    ).normalizer_spec.precompiled_charsmap
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = tidy, prefix
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return output_dir / "variant.model"


@pytest.mark.parametrize(
    "settings_of_model",
    [
        {"rules": "identity", "tidy": False},
        {"rules": "nmt_nfkc"},
        {"rules": "nmt_nfkc_cf", "tidy": False, "prefix": False},
        {"rules": "nfkc", "byte_fallback": False},
    ],
)
def test_ids_and_spans_match_sentencepiece(tmp_path, settings_of_model):
    path = variant(tmp_path, **settings_of_model)
    model = load_piece_model(path)
    reference = SentencePieceProcessor(model_file=str(path))
    characters = st.sampled_from(
        "   \n\t\x00\x01\xa0\u3000a,.Ae\u0329\u0301ﬁ㍿ｶﾞ¨ß▁😀𓀀각"
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.text(characters, max_size=20) | st.text(), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        columns = (
            column.to_pylist() for column in model.encode(pa.array(texts), False, False)
        )
        for text, ids, begins, ends in zip(texts, *columns):
            expected = reference.encode_as_offset_mapping(text)
            char_spans = expected["offsets"]
            byte_spans = [
                tuple(len(text[:offset].encode()) for offset in span)
                for span in char_spans
            ]
            assert (ids, list(zip(begins, ends))) == (expected["ids"], byte_spans)

    assert_matches_reference()


def test_spans_index_original_bytes_and_decoding_returns_normalized_text(
    spark, tmp_path
):
    model = load_piece_model(variant(tmp_path, "nmt_nfkc"))
    text = "  Ｔhe   ﬁrst "
    encoded_df = encode_pieces(
        documents(spark, [(1, text)]), model, add_bos=True, add_eos=True
    )
    row = encoded_df.first()
    substrings = [
        text.encode()[begin:end].decode() for begin, end in zip(row.begins, row.ends)
    ]
    assert (row.ids[0], row.ids[-1], substrings) == (1, 2, ["", "Ｔhe", "   ﬁrst", ""])
    assert decode_pieces(encoded_df, model).first().text == "The first"


def test_nulls_decode_to_empty_string_and_empty_input_yields_no_rows(spark):
    model = load_piece_model(vocabulary_path(PIECE_VOCABULARY))
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None])], "doc_id long, ids array<long>"
    )
    assert row_multiset(decode_pieces(encoded_df, model), "text") == {("",): 3}
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_report_matches_sentencepiece_in_single_udf_pass(spark, tmp_path):
    reference = SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_VOCABULARY))
    )

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), reference.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    report_df = piece_round_trips(spark, write_documents(tmp_path, edge_case_rows()))
    assert row_multiset(report_df.drop("source_bytes")) == Counter(
        build_expected_row(*row) for row in edge_case_rows()
    )
    assert get_physical_operators(report_df).count("ArrowEvalPython") == 1

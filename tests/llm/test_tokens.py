"""Tests for encoding, token files and token counts against the tokenizers library."""

import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from runrate.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    token_file_index,
    token_histogram,
)
from runrate.llm.texts import slice_by_size
from runrate.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_lengths,
    truncation_effects,
)
from runrate.llm.token_files import read_token_files, write_token_files
from runrate.llm.tokenizer import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    row_multiset,
    documents,
    write_documents,
    reference_token_ids,
    edge_case_rows,
)
from tests.support import configured

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, vocabulary_path(BYTE_VOCABULARY))


def test_slices_cover_all_rows_within_size_limit():
    slices = slice_by_size(np.array([2, 3, 0, 9, 5, 1]), limit=5)
    assert [(span.start, span.stop) for span in slices] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    path = vocabulary_path(vocabulary)
    word_encoder = TextEncoder(spark, path)
    reference = Tokenizer.from_file(str(path))
    characters = st.sampled_from(
        "   \n\t\r\x0b\x1c\x85\xa0\u180e \u3000aAΣs't1.,||é\u0301▁"
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.text(characters, max_size=30) | st.text(), max_size=6))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            word_encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist()
            == expected
        )

    assert_matches_reference()


def test_context_dependent_tokenizer_requires_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(BYTE_VOCABULARY)))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(path := tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="by_word"):
        TextEncoder(spark, path)
    encoded = TextEncoder(spark, path, by_word=False).encode(pa.array([" a b "]))
    assert encoded.to_pylist() == [tokenizer.encode(" a b ").ids]


@pytest.mark.parametrize("end_id, id_type", [(0, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_and_can_be_memory_mapped(
    spark, encoder, tmp_path, end_id, id_type
):
    rows = edge_case_rows()
    output_dir = tmp_path / "with space"
    with configured(spark, NO_COALESCE_CONFIG):
        manifest_df = write_token_files(
            documents(spark, rows), encoder, str(output_dir), end_id
        )
    # An orphan file from a failed task attempt is not in the manifest, so it must be ignored.
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"half written")
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected_bytes = (
        np.array([*ids, end_id], "<u4").tobytes()
        for ids in reference_token_ids(t for _, t in rows)
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        zip((doc_id for doc_id, _ in rows), expected_bytes)
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    all_tokens = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4")
    shards = manifest_df.collect()
    assert len(shards) > 3
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard.name}.tokens", id_type, "r")
        offsets = np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")
        assert (tokens == all_tokens[shard.token_base :][: offsets[-1]]).all()
        assert stored_rows[shard.document_base].start == shard.token_base


def test_token_files_reject_overwrite_and_detect_corruption(spark, encoder, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    write_token_files(docs_df, encoder, str(tmp_path), 0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, str(tmp_path), 0)
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="do not match the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_index_lists_start_offsets_and_checksums(spark, tmp_path):
    index_df = token_file_index(
        spark, write_documents(tmp_path, [(9, None), (4, "Hello world")])
    )
    hello_checksum = zlib.crc32(np.array([15496, 995, 0], "<u4"))
    assert set(row_multiset(index_df)) == {
        (4, 0, 3, hello_checksum),
        (9, 3, 1, zlib.crc32(bytes(4))),
    }


def test_histogram_statistics_match_raw_lengths(spark, tmp_path):
    rows = edge_case_rows()
    lengths = sorted(map(len, reference_token_ids(text for _, text in rows)))
    histogram_df = token_histogram(spark, write_documents(tmp_path, rows))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(length, count):
        suffix = lengths[lengths.index(length) :]
        quantile = (lengths.index(length) + count) / len(lengths)
        return (
            length,
            count,
            length * count,
            len(suffix),
            sum(suffix),
            count_retained_tokens(length),
            quantile,
        )

    assert row_multiset(histogram_df) == Counter(
        build_expected_row(*item) for item in Counter(lengths).items()
    )
    quantiles = (0.01, 0.5, 0.9, 1)
    limits = (0, 1, lengths[12], 2048, 10**10)
    assert set(row_multiset(length_quantiles(histogram_df, quantiles))) == {
        (q, lengths[math.ceil(q * len(lengths)) - 1]) for q in quantiles
    }
    assert set(row_multiset(truncation_effects(histogram_df, limits))) == {
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    }


def test_empty_input(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), encoder, str(tmp_path), 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert length_histogram(token_lengths(documents(spark, []), encoder)).isEmpty()

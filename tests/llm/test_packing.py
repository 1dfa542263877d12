"""Tests for bin completion against exhaustive search, and packing against source documents."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest

from runrate.llm.bin_completion import BinCompletion, best_fit
from runrate.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from runrate.llm.queries import WORD_VOCABULARY, packed_pieces
from runrate.llm.tokenizer import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    row_multiset,
    documents,
    write_documents,
    reference_token_ids,
    edge_case_rows,
)


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using bitmask DP on (bins used, load of the last bin)."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        predecessors = (
            (*best[subset ^ 1 << i], s) for i, s in enumerate(sizes) if subset >> i & 1
        )
        candidates = (
            (n, load + s) if load + s <= capacity else (n + 1, s)
            for n, load, s in predecessors
        )
        best.append(min(candidates))
    return best[-1][0]


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        assert [row.offset for row in rows] == [
            0,
            *accumulate(row.length for row in rows[:-1]),
        ]
    return [sum(row.length for row in rows) for rows in sequences.values()]


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(600):
        low, high = rng.choice([(1, 30), (4, 16), (6, 13), (3, 20)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(7, 10))]
        bins = BinCompletion(sizes, 30, steps=10**6).solve()
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 30
        assert len(bins) == optimal_bin_count(sizes, 30)
        improved_count += len(bins) < len(best_fit(sizes, 30))
    assert improved_count > 10


@pytest.mark.parametrize("steps", [0, 1, 50, 5000])
def test_packs_all_items_when_step_budget_is_exhausted(steps):
    rng = random.Random(1)
    sizes = [rng.randint(200, 520) for _ in range(900)]
    bins = BinCompletion(sizes, 1000, steps).solve()
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit(sizes, 1000))


def test_duplicate_rows_are_distributed_across_groups_with_disjoint_sequences(spark):
    lengths = [5, 4, 3, 3, 3, 2] * 100
    pieces_df = spark.createDataFrame(
        [(None, n) for n in lengths], "doc_id long, length int"
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "1 AS key"), 10, group_size=150)
    packed_lengths = sequence_lengths(packed_df)
    assert sum(packed_lengths) == sum(lengths) and max(packed_lengths) == 10
    assert len(packed_lengths) <= 204


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), 10).collect()


def test_report_packs_all_pieces_into_fewest_sequences(spark, tmp_path):
    rows = [*edge_case_rows(), (100, "a " * 4095), (101, "a " * 4096)]
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids((text for _, text in rows), WORD_VOCABULARY)
    ):
        for piece_index, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = np.array([*ids, 1], "<u4")[start : start + 4096]
            expected[
                doc_id, piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    packed_df = packed_pieces(spark, write_documents(tmp_path, rows))
    packed_lengths = sequence_lengths(packed_df)
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == expected
    assert max(packed_lengths) == 4096 and len(packed_lengths) == -(
        -sum(packed_lengths) // 4096
    )


def test_sequences_preserve_token_ids_and_empty_input_yields_no_rows(spark):
    encoder = TextEncoder(spark, vocabulary_path(WORD_VOCABULARY))
    packed_df = pack_pieces(
        chunk_documents(documents(spark, edge_case_rows()[:9]), encoder, 16, 1), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert pack_pieces(
        chunk_documents(documents(spark, []), encoder, 16, 1), 16
    ).isEmpty()

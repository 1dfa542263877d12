"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from runrate.llm.queries import near_duplicates
from runrate.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.corpus import (
    row_multiset,
    documents,
    write_documents,
    edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.mark.parametrize(
    "distance, segment_bits, tile_rows",
    [(4, 2, 2048), (4, 2, 2), (4, 8, 16), (7, 4, 30), (1, 2, 9)],
)
def test_components_match_brute_force_across_segment_and_tile_sizes(
    spark, distance, segment_bits, tile_rows
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    dense_cluster = [flip_bits(centres[2], rng.randint(1, 6)) for _ in range(200)]
    boundary_cases = [
        flip_bits(centre, distance + extra) for centre in centres for extra in (0, 1)
    ]
    values = {value - 2**63 for value in centres + dense_cluster + boundary_cases}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = build_spanning_edges(
        fingerprints_df, distance, segment_bits=segment_bits, tile_rows=tile_rows
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, brute_force_pairs(values, distance)
    )


def test_edge_count_is_linear_for_dense_cluster(spark):
    dense_cluster = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = build_spanning_edges(
        spark.createDataFrame(dense_cluster, "fingerprint long"), 4
    )
    assert len(dense_cluster) - 1 <= edges_df.count() <= 5 * len(dense_cluster)


def test_report_matches_brute_force(spark, tmp_path):
    words = generate_text(99, 600).split()
    overlapping_docs = [
        (200 - step, " ".join(words[step * 3 :][:400])) for step in range(60)
    ]
    rows = [
        *edge_case_rows()[:-1],
        *overlapping_docs,
        (300, "A\x0bB  c"),
        (301, "a b C"),
        (302, "É"),
        (303, "é"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_pairs(set(fingerprints), 4)
    )

    def get_component_id(value):
        return min(
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[value]
        )

    expected = (
        (row[0], f"{value:016x}", get_component_id(value))
        for row, value in zip(rows, fingerprints)
    )
    assert row_multiset(
        near_duplicates(spark, write_documents(tmp_path, rows))
    ) == Counter(expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(5, 2000)
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (5, ""), (4, None)]
    rows += [(None, text), (None, "has no id"), (3, "shares an id")]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert row_multiset(deduped_df) == row_multiset(
        documents(spark, [rows[1], rows[4], *rows[-2:]])
    )


def test_dedup_keeps_one_row_deterministically_for_shared_or_null_ids(spark):
    texts = {7: generate_text(5, 2000), None: generate_text(6, 2000)}
    rows = [
        (doc_id, text + suffix)
        for doc_id, text in texts.items()
        for suffix in ("", " ", " more")
    ]
    forward_df, reversed_df = (
        drop_near_duplicates(documents(spark, ordering))
        for ordering in (rows, rows[::-1])
    )
    assert row_multiset(forward_df, "doc_id") == {(7,): 1, (None,): 1}
    assert row_multiset(forward_df) == row_multiset(reversed_df)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

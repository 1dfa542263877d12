"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. A range join finds candidate pairs within the
radius, and the exact Hamming distance is computed only for those pairs.

The range join uses grid-based blocking. Probing neighbouring cells is too expensive in this many
dimensions, so the axes are assigned round-robin to groups instead. Points within distance r differ
in at most r groups, and therefore share a cell in the grid over the remaining groups. There is one
grid per combination of r excluded groups. More groups give more, finer grids with the same matches.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from runrate.llm.texts import select_documents, map_text_batches, text_digest
from runrate.operators.frames import join_skewed
from runrate.operators.linking import connected_components
from runrate.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42
_MAX_GRIDS = 256
_BUNDLE_ROWS = 8192
# Match up to 64 KiB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest`` and 64-bit SimHash ``fingerprint``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Each bit is a strict majority
    vote over the shingles' XXH64 hashes, including duplicates, so ties give 0. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in raw_texts], pa.int64()
        )

    fingerprint = map_text_batches(fingerprint_batch, "long").alias("fingerprint")
    return documents.select("doc_id", text_digest().alias("digest"), fingerprint)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all of its ids are null.
    Fingerprints are deduplicated before the search.
    """
    hashed = stage(fingerprint_documents(documents, shingle_words))
    members = stage(_cluster_fingerprints(hashed, max_distance))
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = join_skewed(members, min_ids, ["component"], "inner").select(
        "fingerprint", "component_id"
    )
    return join_skewed(hashed, labels, ["fingerprint"], "inner").select(
        *hashed.columns, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the smallest ``doc_id``, nulls last.

    Ties between different texts with equal or null ids are broken by the smallest digest.
    """
    members = _cluster_fingerprints(
        fingerprint_documents(documents, shingle_words), max_distance
    )
    return select_documents(documents, _select_representatives(members, "component"))


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    segment_bits: int = 2,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each connected component of near-duplicate fingerprints.

    Skewed cells are split into tiles of about ``tile_rows`` points. Each tile pair is searched
    independently, so no task loads a whole skewed cell and no match is missed. Tasks return
    spanning forests instead of all pairs. Narrower segments give a tighter bound and smaller cells.
    """
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < _BITS // segment_bits:
        raise ValueError(
            "segments need 2, 4 or 8 bits, and must outnumber the distance"
        )
    num_points = fingerprints.count()
    grids = _choose_grid_masks(
        num_points, max_distance, segment_bits, cell_rows=tile_rows // 2
    )
    cells = (
        fingerprints.select("fingerprint", _embedding(segment_bits).alias("point"))
        .withColumn("grid", explode(lit(grids).cast("array<long>")))
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("grid"))))
    )
    skewed_cells = stage(
        cells.groupBy("cell")
        .agg(ceil(count("*") / tile_rows).alias("tiles"))
        .filter(col("tiles") > 2)
    )
    num_tiles = coalesce("tiles", lit(1))
    tile_pair_key = xxhash64("cell", least("tile", "other"), greatest("tile", "other"))
    num_buckets = max(1, math.ceil(num_points * len(grids) / _BUNDLE_ROWS))

    def join_cells(table: pa.Table) -> pa.Table:
        return _range_join(table, max_distance, segment_bits)

    return (
        cells.join(skewed_cells, "cell", "left")
        .withColumn("tile", pmod(xxhash64("fingerprint"), num_tiles))
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .filter((col("tile") != col("other")) | (num_tiles == 1))
        .select("fingerprint", "point", tile_pair_key.alias("cell"))
        .groupBy(pmod("cell", lit(num_buckets)))
        .applyInArrow(join_cells, "a long, b long")
    )


def _cluster_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Return one representative row per ``fingerprint``, labelled with its ``component``."""
    deduped = stage(_select_representatives(df, "fingerprint"))
    labels = connected_components(build_spanning_edges(deduped, max_distance))
    labelled = deduped.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _select_representatives(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest ``(doc_id, digest)`` for each key, ordering null ids last."""
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    return df.groupBy(key).agg(first_row).select(key, "first.doc_id", "first.digest")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    votes, num_shingles = np.zeros(_BITS, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
        votes = votes + bits.sum(axis=0, dtype=np.uint32)
        num_shingles = num_shingles + len(hashes)
    return int(np.packbits(2 * votes > num_shingles).view(np.int64)[0])


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles one chunk at a time to limit memory use on long texts."""
    overlap, too_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = overlap + chunk[0].lower().split()
        yield map(b" ".join, zip(*(words[start:] for start in range(shingle_words))))
        overlap = words[max(0, len(words) - shingle_words + 1) :]
        too_short &= len(words) < shingle_words
    if too_short and overlap:
        yield [b" ".join(overlap)]


def _embedding(segment_bits: int) -> Column:
    """Embed ``fingerprint`` as a packed long by replacing each segment with its popcount."""
    lsb_mask = sum(1 << start for start in range(0, _BITS, segment_bits))
    shifted = (shiftrightunsigned("fingerprint", bit) for bit in range(segment_bits))
    # The top popcount can reach the sign bit, so sum the two halves separately to avoid overflow.
    masked = [bits.bitwiseAND(lsb_mask) for bits in shifted]
    high = sum(shiftrightunsigned(bits, 32) for bits in masked)
    return shiftleft(high, 32).bitwiseOR(
        sum(bits.bitwiseAND(0xFFFFFFFF) for bits in masked)
    )


def _choose_grid_masks(
    num_rows: int, radius: int, segment_bits: int, cell_rows: int
) -> list[int]:
    """Return axis masks for as few grids as possible, targeting ``cell_rows`` points per cell."""
    num_axes = _BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = radius + 1
    while (
        num_rows * collision_prob ** (num_axes * (num_groups - radius) / num_groups)
        > cell_rows
        and num_groups < num_axes
        and math.comb(num_groups + 1, radius) <= _MAX_GRIDS
    ):
        num_groups += 1
    group_ids = np.arange(_BITS) // segment_bits % num_groups
    masks = (
        ~np.isin(group_ids, excluded)
        for excluded in combinations(range(num_groups), radius)
    )
    return [int(np.packbits(mask).view(np.int64)[0]) for mask in masks]


def _range_join(table: pa.Table, radius: int, segment_bits: int) -> pa.Table:
    """Return a spanning forest of the fingerprint pairs within ``radius`` in each cell."""
    cells, points, hashes = (
        table[name].to_numpy().view(np.uint64)
        for name in ("cell", "point", "fingerprint")
    )
    # Unary-encode the counts so that Manhattan distance is the popcount of a single XOR.
    counts = (
        points[:, None] >> np.arange(0, _BITS, segment_bits, np.uint64)
        & 2**segment_bits - 1
    )
    unary = np.packbits(counts[:, :, None] > np.arange(segment_bits)).view(np.uint64)
    coord_sums = np.bitwise_count(unary).astype(np.int64)
    # Sort by cell and coordinate sum so that each point's candidates directly follow it.
    sort_keys = np.unique(cells, return_inverse=True)[1] * 2 * _BITS + coord_sums
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    unary = unary[order]
    hashes = hashes[order]
    left = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + radius, side="right") - left - 1
    )

    roots = left.copy()
    for offset in range(1, candidate_counts.max() + 1):
        left = left[candidate_counts[left] >= offset]
        in_range = left[np.bitwise_count(unary[left] ^ unary[left + offset]) <= radius]
        matches = in_range[
            np.bitwise_count(hashes[in_range] ^ hashes[in_range + offset]) <= radius
        ]
        if len(matches):
            roots = _merged(roots, matches, matches + offset)
    edges = np.flatnonzero(hashes != hashes[roots])
    return pa.table(
        {"a": hashes[roots[edges]].view(np.int64), "b": hashes[edges].view(np.int64)}
    )


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given row pairs using union-find and return each row's root."""
    while np.any(roots[left] != roots[right]):
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
    return roots

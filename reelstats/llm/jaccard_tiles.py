"""Compare shingle sets in bounded-size tiles: a bitmap prefilter, then exact verification.

A tile is a pair of chunks from one candidate group. Each row is an *assignment*: a set, the chunk
it is assigned to, and the connected component it is already known to belong to.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, greatest

from reelstats.llm.arrays import (
    find_sorted_indices,
    lengths_to_offsets,
    reduce_segments,
    slice_by_budget,
)

Counts = TypeVar("Counts", np.ndarray, Column)

CHUNK_SETS = 512
CHUNK_SHINGLES = 2**20

_TILE_KEYS = ("group", "low", "high")
_ASSIGNMENT_COLUMNS = (*_TILE_KEYS, "chunk", "node", "component")
_WORD_BATCH_SIZE = 2**18


def chunks_needed(n_sets: Column, n_shingles: Column) -> Column:
    """Return the number of chunks needed for ``n_sets`` sets with ``n_shingles`` total shingles."""
    return ceil(greatest(n_sets / CHUNK_SETS, n_shingles / CHUNK_SHINGLES))


def compare(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Return ``node, other, similarity`` edges between sets of different components in each tile.

    A tile is keyed by ``group`` and the chunks ``low`` and ``high``. The first pass uses bitmaps
    only, and shingles are then loaded just for the sets that remain in a candidate pair. That join
    includes ``home``, the bucket key of ``sets``, to avoid shuffling the other sets.
    Unless ``every_link`` is set, a tile skips pairs that its edges already connect.
    """
    assignments = assignments.select(*_ASSIGNMENT_COLUMNS)
    candidate_columns = [*_ASSIGNMENT_COLUMNS, "home"]

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        is_candidate = _find_candidate_pairs(tile, threshold)
        return tile.select(candidate_columns).filter(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile.sort_by("node"), threshold, every_link)

    sets = sets.select("home", "node", "n_shingles", "bitmap", "shingles")
    with_bitmaps = assignments.join(sets.drop("shingles"), "node")
    candidates = with_bitmaps.groupBy(*_TILE_KEYS).applyInArrow(
        prefilter_tile, with_bitmaps.select(candidate_columns).schema
    )
    with_shingles = candidates.join(sets, ["home", "node"])
    return with_shingles.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, other long, similarity double"
    )


def meets_jaccard_threshold(
    overlap: Counts, size_sum: Counts, threshold: Fraction
) -> Counts:
    """Check Jaccard similarity >= ``threshold`` in exact arithmetic, given overlap and summed sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _decode_uint64_arrays(tile: pa.Table, column: str) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint64) for buffer in tile[column].to_pylist()]


def _find_candidate_pairs(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a mask of the unique row pairs whose overlap upper bound meets the threshold."""
    sizes, chunks, components = (
        tile[x].to_numpy() for x in ("n_shingles", "chunk", "component")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    bitmaps = _decode_uint64_arrays(tile, "bitmap")
    width = min(map(len, bitmaps))
    folded = np.stack(
        [np.bitwise_xor.reduce(x.reshape(-1, width)) for x in bitmaps], axis=1
    )

    is_candidate = np.zeros((len(tile), len(tile)), bool)
    left_rows = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)
    for batch in slice_by_budget(
        np.full(len(left_rows), width * len(right)), _WORD_BATCH_SIZE
    ):
        left = left_rows[batch, None]
        hamming_distance = np.bitwise_count(
            folded[:, left] ^ folded[:, None, right]
        ).sum(0, np.int64)
        size_sum = sizes[left] + sizes[right]
        min_symmetric_diff = np.maximum(
            hamming_distance, np.abs(sizes[left] - sizes[right])
        )
        passes_bound = meets_jaccard_threshold(
            (size_sum - min_symmetric_diff) // 2, size_sum, threshold
        )
        is_candidate[left, right] = passes_bound & (
            components[left] != components[right]
        )
    return np.triu(is_candidate) if low == high else is_candidate


def _verify_candidate_pairs(
    tile: pa.Table, threshold: Fraction, every_link: bool
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingles = _decode_uint64_arrays(tile, "shingles")
    edges = [(nodes[:0], nodes[:0], np.zeros(0))]
    for row, is_candidate in enumerate(_find_candidate_pairs(tile, threshold)):
        candidates = np.flatnonzero(is_candidate & (components != components[row]))
        if not len(candidates):
            continue
        is_shared = (
            find_sorted_indices(
                shingles[row], np.concatenate([shingles[x] for x in candidates])
            )
            >= 0
        )
        overlap = reduce_segments(
            np.add, is_shared, lengths_to_offsets(sizes[candidates]), np.int64
        )
        size_sum = sizes[row] + sizes[candidates]
        matches = np.flatnonzero(meets_jaccard_threshold(overlap, size_sum, threshold))
        if not every_link:
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[find_sorted_indices(matched_components, components) >= 0] = (
                components[row]
            )
            matches = matches[first_indices]
        similarity = (overlap / (size_sum - overlap))[matches]
        edges.append(
            (np.full(len(matches), nodes[row]), nodes[candidates[matches]], similarity)
        )
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["node", "other", "similarity"]
    )

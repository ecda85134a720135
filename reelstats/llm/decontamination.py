"""Detect benchmark contamination in documents, including lightly edited copies of items.

Every document window with the same length as a benchmark item is a candidate. Its SimHash
fingerprint is looked up in a multi-index of the items of that length, which returns *all*
fingerprints within the Hamming radius (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Matches are then verified with the exact weighted Jaccard similarity of
the two bags of shingles. Shingles are weighted by word length to downweight short, common words.

Windows with too little weight in shingles that occur anywhere in the benchmark cannot pass
verification, so they are pruned before fingerprinting. This does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, struct, xxhash64

from reelstats.llm.arrays import (
    find_sorted_indices,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    slice_by_budget,
    to_struct_array,
    tally,
    apply_arrow_udf,
)
from reelstats.llm.tables import document_key
from reelstats.llm.words import Words, window_hashes
from reelstats.workspace import stage

_MAX_WORD_WEIGHT = 12
_SHINGLE_BATCH_SIZE = 2**16
_CANDIDATE_BATCH_SIZE = 2**19
_LEAKS_SCHEMA = (
    "array<struct<item_id long, similarity double, distance long, first_word long>>"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and index settings for leak detection.

    An unchanged item has distance 0 and is always found. The default radius gives a recall of
    about 99% for windows at similarity 0.9, 95% at 0.8 and 75% at 0.7.
    """

    shingle_words: int = 2
    min_similarity: float = 0.7
    radius: int = 14
    blocks: int = 5

    def block_probes(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each block's first bit, its width, and the XOR masks of its allowed bit flips.

        Fingerprints within the radius differ by at most ``radius // blocks`` bits in some block.
        """
        for bits in np.array_split(np.arange(64), self.blocks):
            flip_counts = range(self.radius // self.blocks + 1)
            flip_sets = (
                flips
                for count in flip_counts
                for flips in combinations(range(len(bits)), count)
            )
            yield int(bits[0]), len(bits), np.array(
                [sum(1 << bit for bit in flips) for flips in flip_sets]
            )


class HammingIndex:
    """A fingerprint index keyed by window size and each block's value and Hamming neighbours."""

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, config: LeakSearchConfig
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = config.radius
        self._tables = []
        for first_bit, width, flip_masks in config.block_probes():
            keys = (
                _block_keys(fingerprints, sizes, first_bit, width)[:, None] ^ flip_masks
            ).ravel()
            order = keys.argsort()
            self._tables.append(
                (first_bit, width, keys[order], np.int32(order // len(flip_masks)))
            )

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, entry index and distance for all same-size pairs within the radius."""
        pairs = [np.zeros(0, np.int64)]
        for first_bit, width, keys, entries in self._tables:
            query_keys = _block_keys(fingerprints, sizes, first_bit, width)
            starts = keys.searchsorted(query_keys)
            counts = keys.searchsorted(query_keys, "right") - starts
            for batch in slice_by_budget(counts, _CANDIDATE_BATCH_SIZE):
                query_idx = batch.start + lengths_to_segment_ids(counts[batch])
                entry_idx = entries[concat_ranges(starts[batch], counts[batch])]
                in_radius = (
                    self._distances(fingerprints[query_idx], entry_idx) <= self._radius
                )
                pairs.append(query_idx[in_radius] << 32 | entry_idx[in_radius])
        query_idx, entry_idx = np.divmod(tally(np.concatenate(pairs))[0], 2**32)
        return (
            query_idx,
            entry_idx,
            self._distances(fingerprints[query_idx], entry_idx).astype(np.int64),
        )

    def _distances(self, fingerprints: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.bitwise_count(fingerprints ^ self._fingerprints[entries])


@dataclass(frozen=True)
class Shingles:
    """The weighted shingles of a batch of texts, in order of occurrence."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` words, ignoring case, punctuation and spacing."""
        words = Words.normalised(texts)
        hashes, starts, counts = window_hashes(words.hashes(), words.offsets, width)
        cum_weights = lengths_to_offsets(
            np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT)
        )
        return cls(
            hashes,
            cum_weights[starts + width] - cum_weights[starts],
            lengths_to_offsets(counts),
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each window from shared prefix sums of weighted bit votes."""
        min_start = starts.min()
        span = ends.max() - starts.min() + 1
        coverage_deltas = np.bincount(starts - min_start, minlength=span) - np.bincount(
            ends - min_start
        )
        covered = min_start + np.flatnonzero(coverage_deltas.cumsum())
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            (2 * bits - 1) * np.int32(self.weights[covered, None]),
            axis=0,
            out=votes[1:],
        )
        is_set = votes[covered.searchsorted(ends)] > votes[covered.searchsorted(starts)]
        return np.packbits(is_set).view(np.uint64)


class BenchmarkIndex:
    """An in-memory index of benchmark items for leak detection inside a task."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        shingles = Shingles.of(items["text"].combine_chunks(), config.shingle_words)
        non_empty = np.flatnonzero(np.diff(shingles.offsets))
        starts = shingles.offsets[non_empty]
        ends = shingles.offsets[non_empty + 1]
        self._search = config
        self._sizes = np.unique(ends - starts)
        self._item_ids = items["item_id"].combine_chunks().take(non_empty)
        self._item_weights = reduce_segments(
            np.add, shingles.weights, shingles.offsets
        )[non_empty]

        codes, unique_hashes = pd.factorize(shingles.hashes)
        self._known = pd.Index(unique_hashes)
        self._bag_keys, self._bag_weights = _build_shingle_bags(
            lengths_to_segment_ids(ends - starts), codes, shingles.weights
        )
        fingerprints = np.zeros(len(non_empty), np.uint64)
        for batch in slice_by_budget(ends - starts, _SHINGLE_BATCH_SIZE):
            fingerprints[batch] = shingles.fingerprints(starts[batch], ends[batch])
        self._index = HammingIndex(fingerprints, ends - starts, config)

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the items found in each text with their most similar window (earliest on ties)."""
        shingles = Shingles.of(texts, self._search.shingle_words)
        codes = self._known.get_indexer(shingles.hashes)
        matches = [[np.zeros(0, np.int64)] * 4]
        for starts, ends, sizes in self._suspects(shingles, codes >= 0):
            fingerprints = shingles.fingerprints(starts, ends)
            window_idx, item_idx, distance = self._index.within_radius(
                fingerprints, sizes
            )
            starts, ends = starts[window_idx], ends[window_idx]
            for batch in slice_by_budget(ends - starts, _CANDIDATE_BATCH_SIZE):
                scores = self._similarities(
                    shingles, codes, starts[batch], ends[batch], item_idx[batch]
                )
                is_match = scores >= self._search.min_similarity
                matches.append(
                    [
                        x[is_match]
                        for x in (
                            starts[batch],
                            item_idx[batch],
                            distance[batch],
                            scores,
                        )
                    ]
                )

        start, item_idx, distance, similarity = map(np.concatenate, zip(*matches))
        text_idx = shingles.offsets.searchsorted(start, "right") - 1
        order = np.lexsort((start, -similarity))
        best = order[
            np.unique((text_idx << 32 | item_idx)[order], return_index=True)[1]
        ]
        leaks = to_struct_array(
            item_id=self._item_ids.take(item_idx[best]),
            similarity=similarity[best].astype(np.float64),
            distance=distance[best],
            first_word=start[best] - shingles.offsets[text_idx[best]],
        )
        return to_list_array(
            leaks, lengths_to_offsets(np.bincount(text_idx[best], minlength=len(texts)))
        )

    def _suspects(
        self, shingles: Shingles, in_benchmark: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the starts, ends and item sizes of candidate windows in bounded batches.

        A candidate has enough of its weight in shingles that occur in the benchmark. For items
        longer than a text, the whole text is the only window.
        """
        scaled_threshold = math.floor(self._search.min_similarity * 1024)
        cum_surplus = lengths_to_offsets(
            shingles.weights * (1024 * in_benchmark - scaled_threshold)
        )
        text_starts = shingles.offsets[:-1]
        text_ends = shingles.offsets[1:]
        is_candidate = (text_starts < text_ends) & (
            cum_surplus[text_ends] >= cum_surplus[text_starts]
        )
        pending = []
        for size in self._sizes:
            starts = np.flatnonzero(cum_surplus[size:] >= cum_surplus[:-size])
            starts = starts[
                starts + size <= text_ends[text_ends.searchsorted(starts, "right")]
            ]
            is_short = is_candidate & (text_ends - text_starts < size)
            starts, ends = np.append(starts, text_starts[is_short]), np.append(
                starts + size, text_ends[is_short]
            )
            pending.append(np.stack([starts, ends, np.full(len(starts), size)]))
            if (
                size == self._sizes[-1]
                or sum(x.shape[1] for x in pending) >= _SHINGLE_BATCH_SIZE
            ):
                windows, pending = np.hstack(pending), []
                windows = windows[:, windows[0].argsort()]
                # The batch budget counts every window, and each covered shingle only once.
                newly_covered = np.minimum(
                    np.diff(windows[0], prepend=0), self._sizes[-1]
                )
                yield from (
                    windows[:, x]
                    for x in slice_by_budget(newly_covered + 2, _SHINGLE_BATCH_SIZE)
                )

    def _similarities(
        self,
        shingles: Shingles,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        positions = concat_ranges(starts, ends - starts)
        window_idx = lengths_to_segment_ids(ends - starts)
        keys, weights = _build_shingle_bags(
            window_idx, codes[positions], shingles.weights[positions]
        )
        bag_idx = find_sorted_indices(
            self._bag_keys, item_idx[keys >> 32] << 32 | keys & 0xFFFFFFFF
        )
        shared_weights = np.where(
            bag_idx >= 0, np.minimum(weights, self._bag_weights[bag_idx]), 0
        )
        intersection = np.bincount(keys >> 32, shared_weights)
        window_weights = np.bincount(keys >> 32, weights)
        return intersection / (
            window_weights + self._item_weights[item_idx] - intersection
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    max_index_bytes: int = 2**27,
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item (``item_id, text``) found in it.

    Besides ``doc_id``, ``text_hash`` and ``item_id``, each row describes the best matching window
    (earliest on ties): ``similarity``, Hamming ``distance`` and zero-based ``first_word``. Null
    texts and texts shorter than a shingle match nothing. Null ids are preserved, duplicate rows
    produce duplicate results, and other columns are ignored.

    The index is shipped to the executors to avoid shuffling documents. If it would exceed
    ``max_index_bytes``, the benchmark is sharded, with one pass per shard and the same result.
    """
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    # A table entry takes 12 bytes. A shingle takes 24 and needs at least two bytes of text.
    entries_per_item = sum(
        len(flip_masks) for _, _, flip_masks in config.block_probes()
    )
    index_bytes = items.agg(
        F.sum(octet_length("text") + entries_per_item) * 12
    ).first()[0]
    n_shards = math.ceil((index_bytes or 1) / max_index_bytes)

    def search_shard(shard: int) -> DataFrame:
        in_shard = pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        index = BenchmarkIndex(items.where(in_shard).toArrow(), config)
        leaks = inline(apply_arrow_udf(index.leaks, _LEAKS_SCHEMA, "text"))
        key = document_key()
        return stage(docs.select("doc_id", key["text_hash"].alias("text_hash"), leaks))

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config)
    contaminated_keys = stage(
        leaks.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "anti").select("row.*")


def _block_keys(
    fingerprints: np.ndarray, sizes: np.ndarray, first_bit: int, width: int
) -> np.ndarray:
    return sizes << width | (fingerprints.view(np.int64) >> first_bit) & (2**width - 1)


def _build_shingle_bags(
    bag_ids: np.ndarray, codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``bag_id << 32 | code`` keys and the total weight of each."""
    keys, inverse = np.unique(bag_ids << 32 | codes & 0xFFFFFFFF, return_inverse=True)
    return keys, np.bincount(inverse, weights)

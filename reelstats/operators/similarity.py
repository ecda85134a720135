"""Approximate nearest-neighbour search over movie plots by cosine similarity of weighted terms.

Each movie gets a weighted MinHash signature; the more term weight two movies share, the more often
their hashes collide. Movies are sorted by every rotation of the signature, and adjacent rows become
candidate pairs (based on Lei et al., "Locality-Sensitive Hashing Scheme based on Longest Circular
Co-Substring", 2020). Movies that collide on the leading hashes are ordered by the subsequent ones,
so every movie is included in every rotation and the number of comparisons stays linear, even in a
cluster of near-duplicates.

Each row carries its movie's terms in a packed binary column, so exact cosine similarity is computed
within the partition and only matches are stored. Large catalogues are processed a few rotations per
pass, and each pass's shuffle files are deleted before the next one starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    shiftleft,
    xxhash64,
)

from reelstats.functions.columns import explode_structs, record
from reelstats.functions.numbers import uniform_hash
from reelstats.operators.ordered import add_row_numbers, get_top_n_per_group
from reelstats.operators.term_blocks import (
    get_shared_term_indices,
    partition_into_blocks,
    packed,
    apply_per_block,
    find_shared_terms,
    collect_term_sets,
    unpacked,
)
from reelstats.operators.terms import explode_terms, partition_summaries
from reelstats.workspace import (
    compute_num_partitions,
    enable_shuffle_cleanup,
    stage,
    staged,
)

# A rotation sorts by its first hash, then by a few bits of each following one, packed into 63 bits.
_BITS_PER_VALUE = 7
_FOLLOWING_VALUES = 9
# Each pass processes as many rotations as fit in this row budget, subject to the minimum below.
_ENTRIES_PER_PASS = 2**21
_MIN_ROTATIONS_PER_PASS = 4
_ENTRIES_PER_SLICE = 2**19
_ENTRIES_AT_ONCE = 2**12

_SIGNATURE_SCHEMA = (
    "movie_id long, mass double, shared double, terms binary, clocks array<double>"
)
_SORT_COLUMNS = ("first", "following", "draw")
_ENTRY_SCHEMA = (
    "first long, following long, draw long, movie_id long, mass double, terms binary"
)
_MATCH_SCHEMA = "movie_id long, other_id long, similarity double"


@dataclass(frozen=True)
class WeightedTerms:
    """Movie term sets by ``block``, and each block's terms that occur in more than one movie.

    Shared terms have a global term ID (``number``) and a document frequency (``holders``).
    """

    sets: DataFrame
    shared: DataFrame
    n_blocks: int
    n_films: int


def find_similar_movies(
    movies_df: DataFrame,
    stop_words_df: DataFrame,
    limit: int = 5,
    min_similarity: float = 0.5,
    n_rotations: int = 32,
) -> DataFrame:
    """Return up to ``limit`` similar movies for each movie, with their exact cosine similarity.

    A movie is represented by the distinct terms of all rows with its ID, each weighted by
    ln(1 + movie count / document frequency). The search can miss neighbours; raising
    ``n_rotations`` improves recall and costs up to one comparison per movie per rotation.
    """
    weighted_terms = build_weighted_terms(movies_df, stop_words_df)
    # Allow a small tolerance so rounding cannot drop a match exactly at the threshold.
    threshold = min_similarity * (1 - 1e-9)
    pairs_df = find_candidate_pairs(weighted_terms, threshold, n_rotations)
    movie_id = col("movie_id")
    other_id = col("other_id")
    symmetric_pairs = [
        record(movie_id=movie_id, similar_id=other_id),
        record(movie_id=other_id, similar_id=movie_id),
    ]
    matches_df = pairs_df.where(col("similarity") >= min_similarity)
    matches_df = matches_df.select(explode_structs(symmetric_pairs), "similarity")
    order_by = [desc("similarity"), "similar_id"]
    return get_top_n_per_group(matches_df, ["movie_id"], order_by, limit).drop("place")


def build_weighted_terms(
    movies_df: DataFrame, stop_words_df: DataFrame
) -> WeightedTerms:
    """Materialize each movie's term set and the document frequencies used for IDF weights."""
    summaries_df, n_blocks = partition_summaries(movies_df)
    with enable_shuffle_cleanup(movies_df.sparkSession):
        movie_terms_df = explode_terms(summaries_df, stop_words_df, once_per_row=True)
        term_sets_df = stage(
            partition_into_blocks(
                collect_term_sets(movie_terms_df), "movie_id", n_blocks
            )
        )
        with staged(find_shared_terms(term_sets_df)) as shared_df:
            ids_df = add_row_numbers(
                shared_df.select("term").distinct(), ["term"], "number"
            )
            return WeightedTerms(
                term_sets_df,
                stage(shared_df.join(ids_df, "term")),
                n_blocks,
                term_sets_df.count(),
            )


def find_candidate_pairs(
    weighted_terms: WeightedTerms, threshold: float, n_rotations: int
) -> DataFrame:
    """Return distinct ``movie_id, other_id, similarity`` for neighbours that meet ``threshold``."""
    spark = weighted_terms.sets.sparkSession
    pass_dfs = []
    with enable_shuffle_cleanup(spark), staged(
        _compute_signatures(weighted_terms, threshold, n_rotations)
    ) as signatures_df:
        n_signatures = max(signatures_df.count(), 1)
        rotations_per_pass = max(
            _MIN_ROTATIONS_PER_PASS, _ENTRIES_PER_PASS // n_signatures
        )
        for start in range(0, n_rotations, rotations_per_pass):
            rotations = range(n_rotations)[start : start + rotations_per_pass]
            n_partitions = compute_num_partitions(
                spark, n_signatures * len(rotations), _ENTRIES_PER_SLICE
            )
            entries_df = _explode_rotations(
                signatures_df, rotations, n_rotations
            ).repartitionByRange(n_partitions, *_SORT_COLUMNS)
            results_df = _compare(
                entries_df.sortWithinPartitions(*_SORT_COLUMNS),
                weighted_terms.n_films,
                threshold,
            )
            pass_dfs.append(stage(results_df.withColumn("pass", lit(start))))
    results_df = reduce(DataFrame.union, pass_dfs)
    return (
        results_df.where(col("border").isNull())
        .select("movie_id", "other_id", "similarity")
        .union(
            _across_slices(
                results_df.where(col("border").isNotNull()),
                weighted_terms.n_films,
                threshold,
            )
        )
        .distinct()
    )


def _compute_squared_weights(doc_freqs: np.ndarray | int, n_movies: int) -> np.ndarray:
    """Return the squared IDF weight for each document frequency."""
    return np.log1p(n_movies / doc_freqs) ** 2


def _compute_signatures(
    weighted_terms: WeightedTerms, threshold: float, n_rotations: int
) -> DataFrame:
    """Return ``movie_id, mass, terms`` and the signature of movies that could meet ``threshold``.

    ``mass`` is the squared L2 norm of the movie's term vector. ``terms`` packs the ID and document
    frequency of each shared term, ordered by term ID.
    """
    n_movies = weighted_terms.n_films

    def compute_block_signatures(
        term_sets: pa.Table, shared_terms: pa.Table
    ) -> pa.Table:
        shared_terms = shared_terms.sort_by("number")
        set_indices, term_indices = get_shared_term_indices(term_sets, shared_terms)
        row_indices, starts, lengths = np.unique(
            set_indices, return_index=True, return_counts=True
        )
        term_stats = np.column_stack(
            [shared_terms[name].cast(pa.uint32()) for name in ("number", "holders")]
        )
        shared_sq_norms = np.add.reduceat(
            _compute_squared_weights(term_stats[:, 1], n_movies)[term_indices], starts
        )
        n_unshared = (
            term_sets["terms"].combine_chunks().value_lengths().to_numpy()[row_indices]
            - lengths
        )
        samples = (
            shared_terms["clocks"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_rotations)
        )
        min_samples = [
            np.minimum.reduceat(x[term_indices], starts) for x in samples.T.copy()
        ]
        offsets = np.arange(len(row_indices) + 1, dtype=np.int32) * n_rotations
        return pa.table(
            {
                "movie_id": term_sets["movie_id"].take(row_indices).cast(pa.int64()),
                "mass": shared_sq_norms
                + n_unshared * _compute_squared_weights(1, n_movies),
                "shared": shared_sq_norms,
                "terms": packed(term_stats[term_indices], lengths),
                "clocks": pa.ListArray.from_arrays(
                    offsets, np.column_stack(min_samples).ravel()
                ),
            }
        )

    # Weighted MinHash: the minimum exponential sample selects a term with probability proportional
    # to its squared weight, and the sample's value identifies that term.
    sq_weight = log1p(n_movies / col("holders")) ** 2
    exp_samples = array(
        *(-log(uniform_hash("key", lit(i))) / col("mass") for i in range(n_rotations))
    )
    samples_df = weighted_terms.shared.repartitionById(weighted_terms.n_blocks, "block")
    samples_df = samples_df.withColumns(
        {"key": xxhash64("term"), "mass": sq_weight}
    ).withColumn("clocks", exp_samples)
    term_sets_df = weighted_terms.sets.repartitionById(weighted_terms.n_blocks, "block")
    signature_cols = [
        xxhash64(col("clocks")[i]).alias(f"value_{i}") for i in range(n_rotations)
    ]
    return (
        apply_per_block(
            term_sets_df, samples_df, compute_block_signatures, _SIGNATURE_SCHEMA
        )
        .where(col("shared") >= threshold**2 * col("mass"))
        .select("movie_id", "mass", "terms", *signature_cols)
    )


def _explode_rotations(
    signatures_df: DataFrame, rotations: range, n_rotations: int
) -> DataFrame:
    """Return one row per movie for each of ``rotations``, with that rotation's sort keys."""
    hash_indices = range(rotations.start, rotations.stop + _FOLLOWING_VALUES)
    hash_cols = [f"value_{i % n_rotations}" for i in hash_indices]
    suffix_key = lit(0).cast("long")
    for offset in range(1, _FOLLOWING_VALUES + 1):
        hash_value = get("values", col("turn") + offset)
        suffix_key = shiftleft(suffix_key, _BITS_PER_VALUE) + pmod(
            hash_value, 2**_BITS_PER_VALUE
        )
    # Vary the tie-breaker by rotation so duplicates get different neighbours.
    tie_breaker = xxhash64("movie_id", col("turn") + rotations.start)
    return (
        signatures_df.withColumn("values", array(*hash_cols))
        .select(
            "*", posexplode(F.slice("values", 1, len(rotations))).alias("turn", "first")
        )
        .withColumns({"following": suffix_key, "draw": tie_breaker})
        .select(*_SORT_COLUMNS, "movie_id", "mass", "terms")
    )


def _compare(entries_df: DataFrame, n_movies: int, threshold: float) -> DataFrame:
    """Match adjacent rows in each sorted partition; emit its first and last rows as ``border``."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_row = last_row = None
        for batch in batches:
            for start in range(0, len(batch), _ENTRIES_AT_ONCE):
                chunk = batch.slice(start, _ENTRIES_AT_ONCE)
                entries = pa.Table.from_batches(
                    [chunk] if last_row is None else [last_row, chunk]
                )
                first_row = chunk[:1] if first_row is None else first_row
                last_row = chunk[-1:]
                matches = _match_adjacent_entries(entries, n_movies, threshold)
                null_boundaries = pa.nulls(len(matches), pa.struct(batch.schema))
                yield from matches.append_column("border", null_boundaries).to_batches()
        if first_row is not None:
            boundaries = pa.concat_batches([first_row, last_row]).to_struct_array()
            null_match_cols = {
                field.name: pa.nulls(2, field.type) for field in matches.schema
            }
            yield pa.record_batch(null_match_cols | {"border": boundaries})

    return entries_df.mapInArrow(
        compare_partition, f"{_MATCH_SCHEMA}, border struct<{_ENTRY_SCHEMA}>"
    )


def _across_slices(
    boundaries_df: DataFrame, n_movies: int, threshold: float
) -> DataFrame:
    """Return matches between the last row of each partition and the first row of the next."""

    def compare_boundaries(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        pairs = (entries.slice(i, 2) for i in range(1, len(entries), 2))
        return pa.concat_tables(
            [_match_adjacent_entries(pair, n_movies, threshold) for pair in pairs]
        )

    return (
        boundaries_df.select("pass", "border.*")
        .groupBy("pass")
        .applyInArrow(compare_boundaries, _MATCH_SCHEMA)
    )


def _match_adjacent_entries(
    entries: pa.Table, n_movies: int, threshold: float
) -> pa.Table:
    """Return adjacent pairs with the same first hash and cosine similarity >= ``threshold``."""
    first_hashes, movie_ids, sq_norms = (
        entries[name].to_numpy() for name in ("first", "movie_id", "mass")
    )
    term_ids, doc_freqs = unpacked(entries["terms"], np.uint32).reshape(-1, 2).T
    row_indices = np.repeat(
        np.arange(len(movie_ids)), pc.binary_length(entries["terms"]).to_numpy() // 8
    )
    keys = row_indices << 32 | term_ids
    prev_row_keys = keys - 2**32
    common = np.flatnonzero(keys[keys.searchsorted(prev_row_keys)] == prev_row_keys)
    dot_products = np.bincount(
        row_indices[common],
        _compute_squared_weights(doc_freqs[common], n_movies),
        len(movie_ids),
    )[1:]
    similarities = np.round(dot_products / np.sqrt(sq_norms[:-1] * sq_norms[1:]), 12)
    match_indices = np.flatnonzero(
        (similarities >= threshold) & (first_hashes[:-1] == first_hashes[1:])
    )
    min_ids, max_ids = np.sort(
        [movie_ids[match_indices], movie_ids[match_indices + 1]], axis=0
    )
    return pa.table(
        {
            "movie_id": min_ids,
            "other_id": max_ids,
            "similarity": similarities[match_indices],
        }
    )

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import (
    jaccard_join,
    jaccard_tiles,
    queries,
    queries_sql,
    token_blocks,
)
from reelstats.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from reelstats.llm.shingle_sets import build_bitmap_signature, build_shingle_sets
from reelstats.llm.tables import DOCUMENTS
from reelstats.llm.words import Words
from reelstats.workspace import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_shuffle_write_bytes,
    read_stored_rows,
)


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(sets, threshold_pct):
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(sets.items()), 2):
        min_size, max_size = sorted([len(set_a), len(set_b)])
        if min_size and 100 * min_size >= threshold_pct * max_size:
            similarity = Fraction(len(set_a & set_b), len(set_a | set_b))
            if 100 * similarity >= threshold_pct:
                yield id_a, id_b, float(similarity)


def reference_components(texts, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for id_a, id_b, _ in brute_force_links(sets, threshold_pct):
        merged = components[id_a] | components[id_b]
        components |= dict.fromkeys(merged, merged)
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "CHUNK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "_TRIAL_SETS", 16)
    monkeypatch.setattr(token_blocks, "_BLOCK_BYTES", 2**14)
    monkeypatch.setattr(token_blocks, "_KEYS_PER_SHARD", 2**12)


@pytest.fixture(scope="module")
def tangled_texts():
    """Texts with a near-threshold cluster, an edit chain, growing prefixes and a shared passage."""
    texts = [
        replace_random_words(prose(1, 110), seed, 1 + seed % 3) for seed in range(90)
    ]
    for seed in range(30):
        texts.append(replace_random_words(texts[-1] if seed else prose(2, 80), seed, 1))
    texts += [prose(3, n_words) for n_words in range(1, 60, 2)]
    texts += [f"{prose(4, 60)} {prose(seed, seed % 9)}" for seed in range(40)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE two", *texts[:5]]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_brute_force(
    spread_out, small_tiles, tangled_texts, width, percent
):
    join = JaccardJoin.of(documents(spread_out, tangled_texts), width, percent / 100)
    expected = reference_components(dict(enumerate(tangled_texts)), width, percent)
    assert_rows(
        join.components().select("doc_id", "n_shingles", "component_id"), expected
    )


def test_links_and_membership_match_brute_force(spark, small_tiles, tangled_texts):
    join = JaccardJoin.of(documents(spark, tangled_texts), 3, 0.85)
    sets = [shingles(text, 3) for text in tangled_texts]
    canonical_ids = [sets.index(x) if x else i for i, x in enumerate(sets)]
    assert_rows(join.membership(), enumerate(canonical_ids))
    assert_rows(
        join.links(), brute_force_links({i: sets[i] for i in canonical_ids}, 85)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [prose(1, 12), prose(1, 11), prose(2, 11), prose(2, 10)]
    components_df = JaccardJoin.of(documents(spark, texts), 3, 0.9).components()
    assert_rows(
        components_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_bitmap_hamming_distance_never_exceeds_set_difference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        hashes = rng.integers(2**64, size=rng.integers(2, 600), dtype=np.uint64)
        n_removed = rng.integers(1, len(hashes))
        full_bitmap, subset_bitmap = (
            np.frombuffer(build_bitmap_signature(x), np.uint64)
            for x in (hashes, hashes[n_removed:])
        )
        folded_bitmap = np.bitwise_xor.reduce(
            full_bitmap.reshape(-1, len(subset_bitmap))
        )
        assert np.bitwise_count(folded_bitmap ^ subset_bitmap).sum() <= n_removed


@pytest.mark.parametrize(
    "texts, n_components, seats_each",
    [
        ([replace_random_words(prose(1, 300), seed, 2) for seed in range(1200)], 1, 4),
        ([f"{prose(1, 100)} {prose(seed, 20)}" for seed in range(2, 1202)], 1200, 0),
        # Besides its two trial tile assignments, each set is compared with the chunks that
        # matched the hub document (at most three).
        (
            [
                f"{prose(1, 100)} {prose(seed, 20 * (seed != 99))}"
                for seed in range(2, 1202)
            ],
            1,
            8,
        ),
    ],
    ids=["all linked", "all just too different", "all linked through one"],
)
def test_large_cluster_needs_few_tile_assignments_per_set(
    spark, small_tiles, monkeypatch, texts, n_components, seats_each
):
    assignment_counts = []

    def compare_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return jaccard_tiles.compare(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "compare", compare_spy)
    components_df = JaccardJoin.of(documents(spark, texts)).components()
    assert components_df.where("is_first").count() == n_components
    assert sum(assignment_counts) <= seats_each * len(texts)


def test_shingles_are_counted_without_shuffling_full_keys(spark):
    docs_df = stage(documents(spark, [prose(seed, 1000) for seed in range(100)]))
    baseline_bytes = get_shuffle_write_bytes(spark)
    build_shingle_sets(docs_df, 3, Fraction(9, 10))
    assert 0 < get_shuffle_write_bytes(spark) - baseline_bytes < 8 * 100 * 1000


def test_blocks_and_unneeded_sets_are_not_shuffled(spread_out):
    n_words = 20_000
    docs_df = stage(documents(spread_out, [prose(1, n_words)] * 3))
    baseline_bytes = get_shuffle_write_bytes(spread_out)
    join = JaccardJoin.of(docs_df, threshold=1)
    counting_bytes = get_shuffle_write_bytes(spread_out) - baseline_bytes
    assert_rows(join.components().select("component_id"), [(0,)] * 3)
    comparison_bytes = (
        get_shuffle_write_bytes(spread_out) - baseline_bytes - counting_bytes
    )
    # Counting shuffles about four bytes per shingle; shuffling the set itself costs eight.
    assert counting_bytes < 3 * n_words * 5 and comparison_bytes < n_words * 8


@pytest.mark.parametrize("direct_shards", [1, 0], ids=["direct", "through relays"])
def test_truncated_hash_collisions_do_not_link_documents(
    spark, monkeypatch, direct_shards
):
    words = [f"w{i}" for i in range(300_000)]
    keys = Words.between_spaces(pa.array(words)).hashes()
    # Keep the lower 32 bits and the two bits that select one of up to four shards.
    truncated_keys = keys & np.uint64(0xC000_0000_FFFF_FFFF)
    values, counts = np.unique(truncated_keys, return_counts=True)
    word_a, word_b = (
        words[i] for i in np.flatnonzero(truncated_keys == values[counts.argmax()])
    )

    monkeypatch.setattr(token_blocks, "_MAX_DIRECT_SHARDS", direct_shards)
    rows = [
        (1, word_a),
        (2, word_b),
        (3, "a b c d e"),
        (4, "a b c d"),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    join = JaccardJoin.of(documents(spark, [*rows, (None, "a b c d")]), shingle_words=1)
    assert_rows(join.sets.where("doc_id <= 2").select("n_shared"), [(1,), (1,)])
    expected = [(1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, 6), (6, 6), (None, 3)]
    assert_rows(join.components().select("doc_id", "component_id"), expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text, text = prose(1, 400_000), prose(2, 90)
    expected_rows = [
        (1, long_text),
        (3, text),
        (3, prose(3, 9)),
        (None, prose(4, 9)),
        (5, None),
        (6, None),
    ]
    duplicate_rows = [
        (2, replace_random_words(long_text, 0, 50)),
        (3, text),
        (None, text),
        (4, replace_random_words(text, 0, 1)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows),
        "key",
        "row",
        "node",
        "component_id",
        "kind",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(documents(spark, []), threshold=0)


def test_components_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, DOCUMENTS)
    }
    components_df = queries.near_duplicate_components(spark, sample_dir)
    assert_rows(components_df, reference_components(texts, 3, 90))
    assert_matches_sql(components_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)

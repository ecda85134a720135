import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import queries
from reelstats.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    LeakSearchConfig,
    Shingles,
    drop_contaminated_docs,
    find_leaks,
)
from reelstats.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_dataframe, read_stored_rows

BENCHMARK_ITEMS = [
    prose(100 + i, n_words) for i, n_words in enumerate([8, 15, 15, 40, 300])
]


def benchmark(spark, items):
    return make_dataframe(
        spark, ({"item_id": i, "text": x} for i, x in enumerate(items)), BENCHMARK
    )


def build_benchmark_index(items):
    return BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), LeakSearchConfig()
    )


def compute_shingle_weights(words):
    weights = Counter()
    for bigram in zip(words, words[1:]):
        weights[bigram] += sum(min(len(word.encode()), 12) for word in bigram)
    return weights


def simhash(words):
    shingles = Shingles.of(pa.array([" ".join(words)]), 2)
    bits = (shingles.hashes.view(np.int64)[:, None] >> np.arange(64)) & 1
    return shingles.weights @ (2 * bits - 1) > 0


def find_best_window(text, item):
    doc_words, item_words = (re.findall(r"\w+", x.lower()) for x in (text, item))
    matches = []
    for start in range(max(len(doc_words) - len(item_words), 0) + 1):
        window = doc_words[start : start + len(item_words)]
        similarity = (
            compute_shingle_weights(window) & compute_shingle_weights(item_words)
        ).total() / (
            compute_shingle_weights(window) | compute_shingle_weights(item_words)
        ).total()
        if (
            similarity >= 0.7
            and (distance := (simhash(window) != simhash(item_words)).sum()) <= 14
        ):
            matches.append((similarity, distance, start))
    return max(matches, key=lambda x: (x[0], -x[2]), default=None)


@pytest.mark.parametrize("radius, blocks", [(14, 5), (3, 4), (7, 4)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=60, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 19]) for i in range(6000)
    ]
    probes = np.tile(fingerprints, 100) ^ np.array(flip_masks, np.uint64)
    index = HammingIndex(
        fingerprints, np.full(60, 9), LeakSearchConfig(radius=radius, blocks=blocks)
    )
    probe_indices, entry_indices, _ = index.within_radius(probes, np.full(6000, 9))
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert list(zip(probe_indices, entry_indices)) == list(zip(*expected))


def test_single_and_multi_pass_search_match_brute_force(spark):
    texts = [
        f"{prose(seed, seed % 9)} {replace_random_words(item, seed, seed % 5)} {prose(-seed, seed % 7)}"
        for seed, item in enumerate(BENCHMARK_ITEMS[:4] * 15)
    ]
    texts += [
        BENCHMARK_ITEMS[4].rsplit(" ", 9)[0],
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}",
        prose(1, 99),
    ]
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (best_match := find_best_window(text, item))
    ]
    assert 20 < len(expected) < len(texts)
    for max_bytes in (2**27, 20_000):
        leaks_df = find_leaks(
            documents(spark, texts),
            benchmark(spark, BENCHMARK_ITEMS),
            max_index_bytes=max_bytes,
        )
        assert_rows(leaks_df.drop("text_hash"), expected)


@pytest.mark.parametrize("n_edits, recall", [(0, 1), (1, 0.98), (2, 0.9)])
def test_recall_of_edited_items(n_edits, recall):
    items = [prose(seed, 40) for seed in range(300)]
    texts = [
        f"some words {replace_random_words(x, i, n_edits)} and more"
        for i, x in enumerate(items)
    ]
    leaks = build_benchmark_index(items).leaks(pa.array(texts)).to_pylist()
    assert (
        np.mean([[x["item_id"] for x in row] == [i] for i, row in enumerate(leaks)])
        >= recall
    )


def test_highly_repetitive_text_is_searched_in_bounded_batches():
    (leaks,) = (
        build_benchmark_index(["la " * 12])
        .leaks(pa.array(["la " * 100_000]))
        .to_pylist()
    )
    assert leaks == [{"item_id": 0, "similarity": 1.0, "distance": 0, "first_word": 0}]


def test_edge_case_rows_are_kept_unless_contaminated(spread_out):
    noisy_item = BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n ")
    contaminated_rows = [
        (20, f"{prose(1, 400_000)} {BENCHMARK_ITEMS[0]}"),
        (None, noisy_item),
        (3, noisy_item),
        (3, noisy_item),
    ]
    partial_item = " ".join(BENCHMARK_ITEMS[3].split()[:20])
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(2, 50)), (3, "one")]
    clean_rows.append((21, f"{partial_item} {prose(3, 50)}"))
    docs_df = with_conflicting_columns(
        documents(spread_out, contaminated_rows + clean_rows), "item_id", "key", "row"
    )
    clean_df = drop_contaminated_docs(
        docs_df,
        benchmark(spread_out, [*BENCHMARK_ITEMS, None, "", "one", BENCHMARK_ITEMS[0]]),
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).collect()
        == []
    )


def test_leaks_query_finds_copied_items_in_sample_data(spark, sample_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"\w+", row["text"].lower()), ""])

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, BENCHMARK)
    }
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, DOCUMENTS)
    }
    exact_matches = [
        (doc, item) for doc in texts for item in items if items[item] in texts[doc]
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert_rows(
        leaks_df.where("similarity = 1").select("doc_id", "item_id"), exact_matches
    )
    assert len(exact_matches) <= leaks_df.count() <= 1.2 * len(exact_matches)

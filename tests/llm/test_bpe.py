import hashlib
import json
import os
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstats.llm import bpe, queries
from reelstats.llm.bpe import (
    DEFAULT_VOCABULARY,
    BytePairTokenizer,
    MinSegmentTree,
    BatchedMinSegmentTree,
)
from reelstats.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan, read_stored_rows

FRAGMENTS = [
    "a",
    "aa",
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "12",
    "é",
    "́",
    "漢",
    "😀",
    "=",
]
FRAGMENTS += [" ", "\x1c", "\x85", "<|endoftext|>", "<|", "²"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def ours(path):
    return BytePairTokenizer.load(path)


@pytest.fixture(scope="module")
def theirs(path):
    return Tokenizer.from_file(path)


def test_segment_trees_track_minimum_after_point_updates():
    rng = np.random.default_rng(0)
    tree_ids = np.arange(5)
    leaves = rng.integers(100, size=(16, 5))
    batched_trees = BatchedMinSegmentTree(leaves)
    single_tree = MinSegmentTree(leaves[:, 0])
    for _ in range(200):
        positions = rng.integers(16, size=5)
        values = rng.integers(100, size=5)
        leaves[positions, tree_ids] = values
        batched_trees.update(tree_ids, positions, values)
        single_tree.update(positions[0], values[0])
        assert list(batched_trees.roots(tree_ids)) == list(leaves.min(axis=0))
        assert single_tree.root() == leaves[:, 0].min()


@pytest.mark.parametrize("min_trees", [1, 10**9], ids=["trees together", "trees alone"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5))
def test_token_ids_match_tokenizers_library(ours, theirs, min_trees, texts):
    with patch.object(bpe, "_MIN_TREES_TOGETHER", min_trees):
        ids = ours.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        theirs.encode(x, add_special_tokens=False).ids for x in texts
    ]
    assert ours.decode_lists(ids).to_pylist() == texts


def test_pre_token_cache_reuses_merges_and_evicts_newest_when_full(monkeypatch):
    merge_calls = []

    def fake_merge(pre_tokens):
        merge_calls.append(pre_tokens.to_pylist())
        return pa.array(
            [list(x.encode()) for x in merge_calls[-1]], pa.list_(pa.int32())
        )

    monkeypatch.setattr(bpe, "_MEMO_BYTES", 4)
    cache = bpe.PreTokenCache(fake_merge)
    for letters in ("abab", "bca", "de", "edcba", ""):
        tokens = cache.tokens_of(pa.array(list(letters), pa.large_string()))
        assert bytes(tokens.flatten().to_pylist()).decode() == letters
    assert ["".join(batch) for batch in merge_calls] == ["ab", "c", "de", "edc", ""]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decoding_invalid_and_unknown_ids_matches_tokenizers_library(ours, theirs, ids):
    (text,) = ours.decode_lists(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == theirs.decode(ids, skip_special_tokens=False)


def test_null_lists_and_null_ids_decode_to_empty_strings(ours):
    input_ids = pa.array([None, [64, None, -5, 65]], pa.list_(pa.int32()))
    assert ours.decode_lists(input_ids).to_pylist() == ["", "ab"]


def test_edge_case_rows_round_trip(spark, ours, theirs):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 3001, prose(1, 400_000)]),
        (None, "x"),
        (3, "one"),
    ]
    encoded_df = with_conflicting_columns(documents(spark, rows), "ids").withColumn(
        "ids", ours.encode("text")
    )
    expected = [
        (doc_id, theirs.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows(encoded_df.select("doc_id", "ids", ours.decode("ids")), expected)
    assert documents(spark, []).select(ours.decode(ours.encode("text"))).collect() == []


def test_load_rejects_unsupported_tokenizer(path, tmp_path):
    unsupported_config = json.loads(Path(path).read_text()) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairTokenizer.load(str(tmp_path / "other.json"))


def test_round_trip_query_matches_reference_on_sample_data(spark, sample_dir, theirs):
    def build_expected_row(row):
        ids = theirs.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), theirs.decode(ids, skip_special_tokens=False)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in texts),
        )

    result_df = queries.token_round_trip(spark, sample_dir)
    assert_rows(
        result_df, map(build_expected_row, read_stored_rows(sample_dir, DOCUMENTS))
    )
    assert (
        get_executed_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("encode_texts")
        == 1
    )

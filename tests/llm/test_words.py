import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm.arrays import slice_by_budget
from reelstats.llm.samples import (
    bounded_sample,
    get_valid_labels,
    collect_training_table,
)
from reelstats.llm.tables import LABELS
from reelstats.llm.words import Words
from tests.llm.support import documents, labels, split_words
from tests.support import assert_rows, make_dataframe


def decode_words(words):
    return [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@given(st.lists(st.none() | st.text("aAé \t\n\x00😀", max_size=40), max_size=6))
def test_words_and_hashes_match_reference_tokenization(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()), lower_ascii=True)
    expected = [split_words(text, lower=True) for text in texts]
    assert decode_words(words) == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(decode_words(words), hashes)))
        == len(set(hashes))
        == len(set(decode_words(words)))
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(pa.array(["“ÉCOLE”, it's ¿42? 漢字。終"]))
    assert decode_words(words) == ["école", "it", "s", "42", "漢字", "終"]


def test_slices_cover_input_and_isolate_oversized_items():
    slices = slice_by_budget(np.array([3, 3, 50, 0, 4, 4]), budget=7)
    assert [(x.start, x.stop) for x in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_drops_invalid_and_conflicting_labels(spark):
    pairs = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)]
    labels_df = make_dataframe(
        spark, ({"doc_id": a, "toxic": b} for a, b in pairs), LABELS
    )
    assert_rows(get_valid_labels(labels_df, "toxic"), [(1, 1), (5, 0)])


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    labels_df = get_valid_labels(labels(spark, "toxic", [0, 1] * 400), "toxic")
    sample_df = bounded_sample(labels_df, 50)
    assert sample_df.count() == 50
    assert_rows(bounded_sample(labels_df.repartition(7), 50), sample_df)
    docs = documents(spark, [(i % 800, "ten bytes.") for i in range(1600)])
    assert collect_training_table(docs, sample_df, max_bytes=10**6).num_rows == 50
    assert collect_training_table(docs, sample_df, max_bytes=205).num_rows == 20

import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from reelstats.llm.arrays import to_list_array
from reelstats.llm.pieces import ByteLevelPreTokenizer


def pre_tokenize(texts, special_tokens=()):
    return to_list_array(
        *ByteLevelPreTokenizer(special_tokens).cut(pa.array(texts, pa.string()))
    ).to_pylist()


def theirs(text):
    pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text or "")
    return [text[start:end] for _, (start, end) in pre_tokens]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.none() | st.text("'  \n\xa0strevmldS1²é!😀", max_size=14), max_size=5)
)
def test_pre_tokens_match_tokenizers_library(texts):
    assert pre_tokenize(texts) == list(map(theirs, texts))


def test_code_point_classes_match_tokenizers_library():
    code_points = [x for x in range(sys.maxunicode + 1) if not 0xD800 <= x < 0xE000]
    # Higher Unicode planes have no letters or digits, so a single run verifies they share a class.
    texts = [
        "".join(f"a{chr(x)}1" for x in code_points if x < 0x34000),
        "".join(map(chr, code_points)),
    ]
    assert pre_tokenize(texts) == list(map(theirs, texts))


def test_pre_tokens_do_not_cross_document_boundaries():
    texts = ["we'", "ll ", "go'r", "e <|", "end|>"]
    expected = [["we", "'"], ["ll", " "], ["go", "'", "r"], ["e", " <|"], ["end", "|>"]]
    assert pre_tokenize(texts, ["<|end|>"]) == expected


def test_special_tokens_are_not_split_and_use_longest_match():
    pre_tokens = ["a", "  ", "<it's>>", "'s", " ", "<it's>", "<it's>", " b"]
    assert pre_tokenize(["".join(pre_tokens)], ["<it's>", "<it's>>"]) == [pre_tokens]

"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

A pre-token is a special token, an English contraction, a run of whitespace, or a run of letters,
digits or other symbols with its leading space. A boundary depends only on nearby characters, so
the boundaries for a whole batch of texts are found with vectorised array operations.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelstats.llm.arrays import (
    concat_utf8_bytes,
    lengths_to_offsets,
    concat_ranges,
    get_value_sizes,
)

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SIGN, _LETTER, _DIGIT, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _SPACE: r"\s"}
_SURROGATES = slice(0xD800, 0xE000)
_CLASSIFY_BATCH_SIZE = 2**14


class ByteLevelPreTokenizer:
    """Splits texts exactly like the byte-level pre-tokenizer of the ``tokenizers`` library."""

    def __init__(self, special_tokens: Iterable[str] = ()) -> None:
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._classes = _character_classes()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of ``texts`` as a ragged array; null and empty texts have none."""
        data = concat_utf8_bytes(texts)
        text_offsets = lengths_to_offsets(get_value_sizes(texts))
        byte_offsets = np.flatnonzero(
            np.append(np.frombuffer(data, np.uint8) >> 6 != 2, True)
        )
        characters = _code_points(data.decode())
        special_starts, special_ends = byte_offsets.searchsorted(
            self._special_spans(data, text_offsets)
        )

        is_hard_boundary = np.zeros(len(characters) + 1, bool)
        is_hard_boundary[
            np.concatenate(
                [byte_offsets.searchsorted(text_offsets), special_starts, special_ends]
            )
        ] = True
        is_boundary = _find_pre_token_boundaries(
            characters, self._classes.take(characters), is_hard_boundary
        )
        is_boundary[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        boundaries = byte_offsets.compress(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        pre_tokens = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return pre_tokens, boundaries.searchsorted(text_offsets)

    def _special_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of special tokens that lie within a single text."""
        text_ranges = (
            pairwise(text_offsets) if self._special_pattern.search(data) else ()
        )
        spans = [
            x.span()
            for bounds in text_ranges
            for x in self._special_pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _find_pre_token_boundaries(
    characters: np.ndarray, classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts plus the end position. No rule crosses a hard boundary."""
    is_boundary = is_hard_boundary.copy()
    is_space = classes == _SPACE
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (characters[:-1] != ord(" "))
    # Split off the last character of a whitespace run when more text follows.
    is_boundary[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]

    apostrophes = np.flatnonzero(is_boundary[:-1] & (characters == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[characters[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that ``tokenizers`` was built with.

    Tasks receive the prebuilt table, so only the process that loads a vocabulary needs the library.
    """
    from tokenizers import Regex, decoders

    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES)
    for char_class, pattern in _CLASS_PATTERNS.items():
        class_filter = decoders.Replace(Regex(f"[^{pattern}]+"), "")
        for start in range(0, len(code_points), _CLASSIFY_BATCH_SIZE):
            batch = (
                code_points[start : start + _CLASSIFY_BATCH_SIZE]
                .tobytes()
                .decode("utf-32-le")
            )
            classes[_code_points(class_filter.decode([batch]))] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

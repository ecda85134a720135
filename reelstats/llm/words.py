"""Vectorised word tokenisation and hashing over UTF-8 bytes.

Words and word sequences are compared by 64-bit hashes throughout. The collision probability for
any given pair is about 1 in 10^19.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    get_value_sizes,
)

SPACE = ord(" ")

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_SPAN_BATCH_SIZE = 2**15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)

CAPITALS = string.ascii_uppercase.encode()
# UTF-8 leading bytes: every code point except ASCII whitespace contains exactly one of these.
CHARACTER_STARTS = bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def extend(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + next_values)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` elements within each segment.

    Return the window hashes, their start indices, and the number of windows per segment.
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    windows = hashes
    for shift in range(1, width):
        windows = extend(windows[:-1], hashes[shift:])
    return windows[starts], starts, counts


def pack_short_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack spans of up to 8 bytes into integers. Every start offset needs 8 readable bytes."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[lengths]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of ``data``. Spans can be of any length."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        lengths = ends[batch] - starts[batch]
        chunk_counts = (lengths + 7) // 8
        byte_offsets = 8 * concat_ranges(0, chunk_counts)
        sizes = np.minimum(np.repeat(lengths, chunk_counts) - byte_offsets, 8)
        chunks = pack_short_spans(
            data, np.repeat(starts[batch], chunk_counts) + byte_offsets, sizes
        )
        chunk_hashes = extend((byte_offsets + sizes).view(np.uint64), chunks)
        hashes[batch] = reduce_segments(
            np.add, chunk_hashes, lengths_to_offsets(chunk_counts)
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Texts concatenated into one buffer, with word offsets. Null texts are treated as empty."""

    raw: bytes
    data: bytes
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower_ascii: bool = False) -> "Words":
        """Tokenise ``texts`` on ASCII whitespace."""
        raw, text_offsets = _concat_texts(texts)
        table = _WHITESPACE_TO_SPACE.lower() if lower_ascii else _WHITESPACE_TO_SPACE
        return cls._locate(raw, raw.translate(table), text_offsets)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenise ``texts``.

        ASCII, Latin-1, typographic and ideographic punctuation is treated as whitespace.
        """
        raw, text_offsets = _concat_texts(pc.utf8_lower(texts))
        data = np.frombuffer(raw.translate(_NON_ALNUM_TO_SPACE), np.uint8).copy()
        latin_idx = np.flatnonzero(data == 0xC2)
        punct_idx = np.flatnonzero((data == 0xE2) | (data == 0xE3))
        punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
        data[
            np.concatenate(
                [latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = SPACE
        return cls._locate(raw, data.tobytes(), text_offsets)

    @classmethod
    def _locate(cls, raw: bytes, data: bytes, text_offsets: np.ndarray) -> "Words":
        in_word = np.frombuffer(data, np.uint8) != SPACE
        starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        ends = np.flatnonzero(in_word[1:] < in_word[:-1]) + 1
        return cls(
            raw, data, text_offsets, starts, ends, starts.searchsorted(text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return span_hashes(self.data, self.starts, self.ends)

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``, including one appended newline."""
        mask = self.raw.translate(bytes(byte in byte_set for byte in range(256)))
        return reduce_segments(
            np.add, np.frombuffer(mask, np.uint8), self.borders, np.int64
        )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a newline-delimited buffer, padded for :func:`pack_short_spans`, and text offsets."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return (
        b"\n".join([b"", *encoded, b" " * 8]),
        lengths_to_offsets(get_value_sizes(texts) + 1) + 1,
    )

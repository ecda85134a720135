"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each text is split into pre-tokens. Each pre-token gets a segment tree whose leaves hold the merge
rank and position of each adjacent token pair. The root is therefore the leftmost lowest-rank merge,
and applying it updates three leaves in logarithmic time. Encoded pre-tokens are cached per task,
and pre-tokens of similar length are merged in vectorized batches, with one array column per tree.
"""

import json
import os
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelstats.llm.arrays import (
    concat_utf8_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_value_sizes,
    apply_arrow_udf,
)
from reelstats.llm.pieces import ByteLevelPreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_NO_TOKEN = -1
_NO_MERGE = 2**62
# Below this batch size, a vectorized step is slower than updating each tree with Python lists.
_MIN_TREES_TOGETHER = 16
_MEMO_BYTES = 2**20


def _build_tree_nodes(leaves: np.ndarray) -> np.ndarray:
    """Build the node array: node 1 is the root, n has children 2n and 2n + 1, and 0 is unused."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])


class MinSegmentTree:
    """A min segment tree over ``leaves``, whose length must be a power of two."""

    def __init__(self, leaves: np.ndarray) -> None:
        self._nodes = _build_tree_nodes(leaves).tolist()

    def root(self) -> int:
        """Return the minimum leaf value."""
        return self._nodes[1]

    def update(self, leaf_index: int, value: int) -> None:
        """Set one leaf and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = len(self._nodes) // 2 + leaf_index
        while node and nodes[node] != value:
            nodes[node] = value
            node, value = node // 2, min(value, nodes[node ^ 1])


class BatchedMinSegmentTree:
    """A vectorized :class:`MinSegmentTree` with one tree per column of ``leaves``."""

    def __init__(self, leaves: np.ndarray) -> None:
        self._width = len(leaves)
        self._levels = np.arange(self._width.bit_length())[:, None]
        self._nodes = _build_tree_nodes(leaves)

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each selected tree."""
        return self._nodes[1, tree_indices]

    def update(
        self,
        tree_indices: np.ndarray,
        leaf_indices: np.ndarray,
        values: np.ndarray | int,
    ) -> None:
        """Set one leaf in each selected tree and update its ancestors."""
        path = (leaf_indices + self._width) >> self._levels
        minima = np.empty(path.shape, np.int64)
        minima[0] = values
        minima[1:] = self._nodes[path[:-1] ^ 1, tree_indices]
        self._nodes[path, tree_indices] = np.minimum.accumulate(minima)


class PreTokenCache:
    """A cache of token ids by pre-token, limited to ``_MEMO_BYTES`` of text plus one batch."""

    def __init__(self, merge_fn: Callable[[pa.Array], pa.ListArray]) -> None:
        self._merge = merge_fn
        self._pieces = pa.array([], pa.large_string())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def tokens_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, encoding each distinct cache miss once."""
        self._make_room()
        dict_encoded = pre_tokens.dictionary_encode()
        # Build the hash table on the input and probe it with the cache, to keep the table small.
        input_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._tokens = pa.concat_arrays([self._tokens, self._merge(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return self._tokens.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent pre-tokens tend to appear first."""
        sizes = get_value_sizes(self._pieces)
        if sizes.sum() > _MEMO_BYTES:
            older_half = slice((sizes.cumsum() <= _MEMO_BYTES // 2).sum())
            self._pieces, self._tokens = (
                self._pieces[older_half],
                self._tokens[older_half],
            )


class BytePairTokenizer:
    """A byte-level BPE tokenizer. Merges are given in rank order; special tokens are never split."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ) -> None:
        self.special_tokens = dict(special_tokens)
        id_to_bytes = {token_id: token for token, token_id in vocabulary.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._spellings = pa.array([*tokens, b""], pa.binary())
        self._token_lengths = np.array([len(token) for token in tokens])
        self._byte_ids = np.array([vocabulary[bytes([byte])] for byte in range(256)])

        ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._rank_of = ranks
        self._pairs = pd.Index(list(ranks), np.int64)
        self._ranks = np.array([*ranks.values(), -1])
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._cutter, self._memo = ByteLevelPreTokenizer(special_tokens), PreTokenCache(
            self._encode_pieces
        )

    @classmethod
    def load(
        cls, path: str | None = None, extra_special_tokens: Sequence[str] = ()
    ) -> "BytePairTokenizer":
        """Load a Hugging Face ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``.

        Truncation and padding settings are ignored. Extra special tokens get the next free ids.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unicode_to_byte = _unicode_to_byte_map()

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            to_bytes(x): token_id
            for x, token_id in model["vocab"].items()
            if x not in special_tokens
        }
        for token in extra_special_tokens:
            special_tokens.setdefault(
                token, max(*vocabulary.values(), *special_tokens.values()) + 1
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            vocabulary, [(to_bytes(a), to_bytes(b)) for a, b in pairs], special_tokens
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids, without a shuffle. Null and empty texts give no ids.

        Special tokens that appear in the text map to their ids. None are added automatically.
        """
        return apply_arrow_udf(self.encode_texts, "array<int>", text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each list of ids, including special tokens. A null list gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return apply_arrow_udf(self.decode_lists, "string", token_ids)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array inside a task; see :meth:`encode`."""
        pre_tokens, pre_token_offsets = self._cutter.cut(texts)
        tokens = self._memo.tokens_of(pre_tokens)
        return to_list_array(
            tokens.flatten(),
            lengths_to_offsets(get_value_sizes(tokens))[pre_token_offsets],
        )

    def encode_with_offsets(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids and each token's byte offset in the concatenated ``texts``."""
        token_ids = self.encode_texts(texts)
        return token_ids, lengths_to_offsets(
            self._token_lengths[token_ids.flatten().to_numpy()]
        )

    def decode_lists(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode an Arrow list array inside a task; see :meth:`decode`."""
        flat_ids = token_ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        joined = pc.binary_join(
            to_list_array(token_bytes, lengths_to_offsets(get_value_sizes(token_ids))),
            b"",
        )
        return pa.array(
            [x.decode(errors="replace") for x in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. The input must not contain duplicates."""
        lengths = get_value_sizes(pre_tokens)
        offsets = lengths_to_offsets(lengths)
        tokens = self._byte_ids[np.frombuffer(concat_utf8_bytes(pre_tokens), np.uint8)]
        # Allocate more leaves than bytes, so that padding acts as a sentinel at both ends.
        widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
        for special_token, token_id in self.special_tokens.items():
            if (special_index := pc.index(pre_tokens, special_token).as_py()) >= 0:
                tokens[offsets[special_index] : offsets[special_index + 1]] = _NO_TOKEN
                tokens[offsets[special_index]] = token_id
        for width in np.unique(widths):
            batch_indices = np.flatnonzero(widths == width)
            positions = concat_ranges(offsets[batch_indices], lengths[batch_indices])
            valid_mask = np.arange(width) < lengths[batch_indices, None]
            batch = np.full(valid_mask.shape, _NO_TOKEN)
            batch[valid_mask] = tokens[positions]
            if len(batch_indices) >= _MIN_TREES_TOGETHER:
                batch = self._merge_together(batch.T.copy()).T
            else:
                batch = np.array([self._merge_alone(row) for row in batch.tolist()])
            tokens[positions] = batch[valid_mask]
        is_token = tokens != _NO_TOKEN
        return to_list_array(
            tokens[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Apply merges to one pre-token until none remain, leaving ``_NO_TOKEN`` in freed slots."""
        width = len(tokens)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def get_merge_key(position: int) -> int:
            rank = self._rank_of.get(
                tokens[position] << 32 | tokens[next_pos[position]]
            )
            return _NO_MERGE if rank is None else rank * width + position

        tree = MinSegmentTree(
            np.array([get_merge_key(position) for position in range(width)])
        )
        while tree.root() < _NO_MERGE:
            rank, left = divmod(tree.root(), width)
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            tokens[left], tokens[right] = int(self._merged_ids[rank]), _NO_TOKEN
            next_pos[left], prev_pos[after] = after, left
            for position in (before, right, left):
                tree.update(position, get_merge_key(position))
        return tokens

    def _merge_together(self, tokens: np.ndarray) -> np.ndarray:
        """Run a vectorized :meth:`_merge_alone`, applying one merge per column in each step."""
        width, batch_size = tokens.shape
        positions = np.arange(width)[:, None]
        next_pos = np.tile((positions + 1) % width, batch_size)
        prev_pos = np.tile((positions - 1) % width, batch_size)

        def get_merge_keys(
            position: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
        ) -> np.ndarray:
            pairs = left_ids << 32 | right_ids
            rank = self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            return np.where(rank < 0, _NO_MERGE, rank * width + position)

        trees = BatchedMinSegmentTree(
            get_merge_keys(positions, tokens, np.roll(tokens, -1, axis=0))
        )
        active = np.arange(batch_size)
        while len(active := active[trees.roots(active) < _NO_MERGE]):
            rank, left = np.divmod(trees.roots(active), width)
            right = next_pos[left, active]
            before = prev_pos[left, active]
            after = next_pos[right, active]
            merged_ids = self._merged_ids[rank]
            tokens[left, active], tokens[right, active] = merged_ids, _NO_TOKEN
            next_pos[left, active], prev_pos[after, active] = after, left
            trees.update(active, right, _NO_MERGE)
            trees.update(
                active, left, get_merge_keys(left, merged_ids, tokens[after, active])
            )
            trees.update(
                active,
                before,
                get_merge_keys(before, tokens[before, active], merged_ids),
            )
        return tokens


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, unsupported_options))
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary placeholders (U+0100 onwards) back to space and non-printable Latin-1 bytes."""
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, start=0x100))

"""Corpus-wide n-gram counts, mapped back to every n-gram occurrence in the corpus.

With one row per token, this would need an aggregation and a join over many times the corpus size.
Instead, documents are stored in blocks of token ids. A block sends each of its *distinct* keys
once, with its local count, to the shard that owns the key's range. Shards sum the counts and
respond with only the totals, in request order. A key arrives at most once per block however common
it is, and the shard count scales with the corpus, so no group grows with data volume or skew.

With very many shards, a block would have only a key or two for each. Its keys then go to far fewer
*relays*, each of which pre-aggregates a key range from many blocks and forwards it to the shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from reelstats.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_value_sizes,
    slice_by_budget,
    tally,
)
from reelstats.llm.words import Words, extend

_BLOCK_BYTES = 2**22
_KEYS_PER_SHARD = 2**20
_MAX_DIRECT_SHARDS = 2**15
_BEFORE_TEXT = np.uint64(1)
_END_OF_TEXT = np.uint64(2)
# Most totals are small and encoded as one byte; this value means "read the next large total".
_LARGE_TOTAL_SENTINEL = 255
_ROUTING_SCHEMA = "shard long, block long, kind long"
_KEY_TYPES = {"long": np.int64, "int": np.int32}
_REQUEST_SCHEMA = _ROUTING_SCHEMA + ", keys array<{}>, counts array<int>"
_AGGREGATED_REQUEST_SCHEMA = _ROUTING_SCHEMA + ", keys array<{}>, counts array<long>"
_RESPONSE_SCHEMA = (
    f"{_ROUTING_SCHEMA}, totals binary, large_totals array<long>, n_counted long"
)


@dataclass(frozen=True)
class Block:
    """A batch of documents and their token hashes: each text's words, then an end-of-text token."""

    documents: pa.StructArray
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def unpack(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> "Block":
        """Decode a block from one row of :func:`build_token_blocks` output."""
        offsets = lengths_to_offsets(table["lengths"][row].values.to_numpy())
        token_ids = pa.decompress(
            table["numbers"][row].as_buffer(), 4 * offsets[-1], "zstd"
        )
        vocabulary = np.frombuffer(table["vocabulary"][row].as_py(), np.uint64)
        tokens = vocabulary[np.frombuffer(token_ids, np.int32)]
        return cls(table["documents"][row].values, offsets, tokens)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram of ``order`` tokens ending at each token, left-padding each document."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = extend(self.previous(keys, _BEFORE_TEXT), self.tokens)
        return keys


def build_token_blocks(docs: DataFrame, document: Column, kind: Column) -> DataFrame:
    """Split texts into ASCII-lowercased words and pack them into blocks of one integer ``kind`` each.

    The ``document`` struct is retained for each text. Block ids are non-deterministic, so
    materialise the result before using it more than once.
    """
    rows = docs.select(document.alias("document"), kind.alias("kind"), "text")
    schema = (
        f"kind long, n_tokens long, documents array<{rows.dtypes[0][1]}>, lengths array<long>,"
        " vocabulary binary, numbers binary"
    )
    return rows.mapInArrow(_pack_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def compute_corpus_totals(
    blocks: DataFrame,
    count: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    n_tokens: int,
    short_keys: bool = False,
) -> DataFrame:
    """Sum key counts across all ``blocks`` and return the totals for each block's keys.

    ``count`` returns a block's distinct keys in ascending order and a count for each, which may be
    zero. ``n_tokens``, the token count of all blocks, sets the number of shards. Pass a block's
    result rows to :func:`decode_sorted_totals`. The ``n_counted`` column sums to the number of keys
    with a positive total.

    A key's upper 32 bits select its shard. With ``short_keys``, only the lower 32 bits are sent, and
    about one key in 4,000 collides with another, regardless of corpus size. Collisions can only
    overestimate a total, and every block gets the same total for the same key.
    """
    n_shards = max(math.ceil(n_tokens / _KEYS_PER_SHARD), 1)
    is_direct = n_shards <= _MAX_DIRECT_SHARDS
    n_ranges = n_shards if is_direct else math.isqrt(n_shards) + 1
    shard_key_type = "int" if short_keys else "long"
    key_type = shard_key_type if is_direct else "long"

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sender in enumerate(batch.select(["block", "kind"]).to_pylist()):
                keys, counts = count(Block.unpack(batch, row))
                block_requests = _build_shard_requests(
                    keys, np.int32(counts), n_ranges, key_type, **sender
                )
                yield from block_requests.to_batches()

    requests = blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA.format(key_type))
    if is_direct:
        return _resolve_requests(requests)
    return _resolve_requests_two_stage(requests, n_ranges, shard_key_type)


def decode_sorted_totals(responses: pa.Table) -> np.ndarray:
    """Decode one block's responses into totals, in ascending key order."""
    responses = responses.sort_by("shard")
    totals = np.frombuffer(b"".join(responses["totals"].to_pylist()), np.uint8).astype(
        np.int64
    )
    totals[totals == _LARGE_TOTAL_SENTINEL] = (
        responses["large_totals"].combine_chunks().flatten()
    )
    return totals


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        sizes = get_value_sizes(batch["text"])
        for kind in np.unique(kinds).tolist():
            row_indices = np.flatnonzero(kinds == kind)
            for chunk in slice_by_budget(sizes[row_indices], _BLOCK_BYTES):
                yield _build_block(kind, batch.take(row_indices[chunk]))


def _build_block(kind: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.between_spaces(rows["text"], lower_ascii=True)
    token_ids, vocabulary = pd.factorize(
        np.insert(words.hashes(), words.offsets[1:], _END_OF_TEXT)
    )
    return pa.record_batch(
        {
            "kind": [kind],
            "n_tokens": [len(token_ids)],
            "documents": to_list_array(rows["document"], [0, len(rows)]),
            "lengths": [words.counts + 1],
            "vocabulary": [vocabulary.tobytes()],
            "numbers": [pa.compress(token_ids.astype(np.int32), "zstd", asbytes=True)],
        }
    )


def _build_shard_requests(
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
    key_type: str,
    block: int,
    kind: int,
) -> pa.Table:
    """Range-partition ascending keys and their counts into one request row per non-empty shard."""
    shards, sizes = tally(((keys >> 32) * n_shards >> 32).view(np.int64))
    request_keys = keys.view(np.int64).astype(_KEY_TYPES[key_type], copy=False)
    return pa.table(
        {
            "shard": shards,
            "block": np.full(len(shards), block),
            "kind": np.full(len(shards), kind),
            "keys": to_list_array(request_keys, lengths_to_offsets(sizes)),
            "counts": to_list_array(counts, lengths_to_offsets(sizes)),
        }
    )


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each requested key's index into them."""
    keys, counts = (
        requests[x].combine_chunks().flatten().to_numpy() for x in ("keys", "counts")
    )
    distinct_keys, key_indices = np.unique(
        keys.view(f"uint{8 * keys.itemsize}"), return_inverse=True
    )
    return distinct_keys, np.bincount(key_indices, counts).astype(np.int64), key_indices


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_counted: int
) -> pa.Table:
    offsets = lengths_to_offsets(get_value_sizes(requests["keys"]))
    is_large = totals >= _LARGE_TOTAL_SENTINEL
    buffers = map(
        pa.py_buffer,
        (
            offsets.astype(np.int32),
            totals.clip(0, _LARGE_TOTAL_SENTINEL).astype(np.uint8),
        ),
    )
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "kind")},
            "totals": pa.Array.from_buffers(
                pa.binary(), len(requests), [None, *buffers]
            ),
            "large_totals": to_list_array(
                totals[is_large], lengths_to_offsets(is_large)[offsets]
            ),
            "n_counted": (np.arange(len(requests)) == 0) * n_counted,
        }
    )


def _resolve_requests(requests: DataFrame) -> DataFrame:
    def resolve_shard(shard_requests: pa.Table) -> pa.Table:
        _, totals, key_indices = _aggregate_requests(shard_requests)
        return _build_responses(
            shard_requests, totals[key_indices], np.count_nonzero(totals)
        )

    return requests.groupBy("shard").applyInArrow(resolve_shard, _RESPONSE_SCHEMA)


def _resolve_requests_two_stage(
    requests: DataFrame, n_ranges: int, key_type: str
) -> DataFrame:
    """Resolve requests in two stages, with ``n_ranges`` relays and as many shards per key range."""

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _aggregate_requests(relay_requests)
        relay_id = relay_requests["relay"][0].as_py()
        return _build_shard_requests(
            keys, counts, n_ranges**2, key_type, block=relay_id, kind=0
        )

    def fan_out_responses(
        relay_requests: pa.Table, relay_responses: pa.Table
    ) -> pa.Table:
        totals = decode_sorted_totals(relay_responses)[
            _aggregate_requests(relay_requests)[2]
        ]
        return _build_responses(
            relay_requests, totals, relay_responses["n_counted"].to_numpy().sum()
        )

    relay_key = col("shard") * n_ranges + pmod(xxhash64("block"), lit(n_ranges))
    relays = requests.withColumn("relay", relay_key).groupBy("relay")
    responses = _resolve_requests(
        relays.applyInArrow(
            forward_requests, _AGGREGATED_REQUEST_SCHEMA.format(key_type)
        )
    )
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        fan_out_responses, _RESPONSE_SCHEMA
    )

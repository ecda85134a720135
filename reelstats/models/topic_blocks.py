"""Document blocks with topic memberships, and term count aggregation across blocks.

Each block sends the counts for each distinct term to the shard that owns the term. Shards sum the
counts and respond in request order. A term is sent at most once per block regardless of frequency,
and there are as many shards as blocks, so task size does not grow with the catalogue or vocabulary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from reelstats.operators.term_blocks import (
    get_shared_term_indices,
    packed,
    apply_per_block,
    unpacked,
)

BLOCK_SCHEMA = (
    "block int, texts binary, lengths binary, keys binary, places binary, members binary,"
    " sizes array<double>"
)


@dataclass(frozen=True)
class Block:
    """Documents (``texts``) of ``lengths`` terms each, stored in ``places`` as indices into ``keys``.

    ``members`` is the topic membership matrix, with a row per topic and a column per document.
    """

    number: int
    texts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    members: np.ndarray

    @classmethod
    def unpack(cls, row: pa.Table) -> "Block":
        """Deserialise a block from a stored row."""
        doc_ids, lengths, keys = (
            unpacked(row[x], np.int64) for x in ("texts", "lengths", "keys")
        )
        term_indices = unpacked(row["places"], np.int32).astype(np.intp)
        memberships = unpacked(row["members"], np.float64).reshape(-1, len(doc_ids))
        return cls(
            row["block"][0].as_py(), doc_ids, lengths, keys, term_indices, memberships
        )

    def pack(self) -> pa.Table:
        """Serialise the block to one ``BLOCK_SCHEMA`` row, or no rows if it has no documents."""
        row = {
            "block": np.int32([self.number]),
            "texts": [self.texts.tobytes()],
            "lengths": [self.lengths.tobytes()],
            "keys": [self.keys.tobytes()],
            "places": [self.places.astype(np.int32).tobytes()],
            "members": [self.members.tobytes()],
            "sizes": [(self.members * self.lengths).sum(axis=1)],
        }
        return pa.table(row)[: len(self.texts)]

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once for each of its terms."""
        return np.repeat(values, self.lengths)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-term values within each document."""
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)

    def counts(self) -> np.ndarray:
        """Sum, per term key and topic, the memberships of this block's documents with that term."""
        return np.column_stack(
            [np.bincount(self.places, self.per_term(x)) for x in self.members]
        )


def compute_memberships(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds (one row per topic) to each document's topic memberships with a softmax."""
    odds = np.exp(log_odds - log_odds.max(axis=0)) + 1e-9
    return odds / odds.sum(axis=0)


def build_initial_blocks(
    docs: DataFrame, shared_terms: DataFrame, n_blocks: int
) -> DataFrame:
    """Build ``BLOCK_SCHEMA`` rows from ``block, text, terms, log_odds`` and ``block, term, key``.

    Keeps only the terms in ``shared_terms`` and the documents that contain at least one of them.
    """

    def build_block(block_docs: pa.Table, terms: pa.Table) -> pa.Table:
        keys = terms["key"].to_numpy()
        shard_order = np.lexsort((keys, keys % n_blocks))
        block_docs = block_docs.sort_by("text")
        doc_indices, term_indices = get_shared_term_indices(
            block_docs, terms.take(shard_order)
        )
        row_indices, lengths = np.unique(doc_indices, return_counts=True)
        log_odds = (
            block_docs["log_odds"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block_docs), -1)
        )
        block_id = block_docs["block"][0].as_py()
        doc_ids = block_docs["text"].to_numpy()[row_indices]
        memberships = compute_memberships(log_odds[row_indices].T)
        return Block(
            block_id, doc_ids, lengths, keys[shard_order], term_indices, memberships
        ).pack()

    return apply_per_block(
        docs, shared_terms.repartitionById(n_blocks, "block"), build_block, BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class Blocks:
    """A materialised DataFrame of ``BLOCK_SCHEMA`` rows."""

    rows: DataFrame
    n_blocks: int
    n_topics: int

    def sizes(self) -> np.ndarray:
        """Return each topic's membership-weighted term count across all documents."""
        sums = (f"sum(sizes[{topic}])" for topic in range(self.n_topics))
        return np.array(self.rows.selectExpr(*sums).first())

    def with_counts(
        self, func: Callable[[Block, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the global per-topic counts of its term keys."""

        def build_responses(requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            _, totals, key_indices = _aggregate_requests(requests)
            counts = packed(totals[key_indices], requests["n_keys"].to_numpy())
            return requests.select(["shard", "block"]).append_column("counts", counts)

        def apply_to_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.unpack(row)
            counts = unpacked(responses.sort_by("shard")["counts"], np.float64)
            return func(block, counts.reshape(len(block.keys), -1))

        shard_responses = self._shards().applyInArrow(
            build_responses, "shard int, block int, counts binary"
        )
        copartitioned = (
            df.repartitionById(self.n_blocks, "block")
            for df in (self.rows, shard_responses)
        )
        return apply_per_block(*copartitioned, apply_to_block, schema)

    def highest_counts(self, limit: int) -> DataFrame:
        """Return ``key, topic, count`` for the top ``limit`` terms per topic and shard, with ties."""

        def select_top_counts(requests: pa.Table) -> pa.Table:
            keys, totals, _ = _aggregate_requests(requests.sort_by("block"))
            rows, topics = np.nonzero(
                totals >= np.sort(totals, axis=0)[-min(limit, len(keys))]
            )
            columns = {
                "key": keys[rows],
                "topic": np.int32(topics),
                "count": totals[rows, topics],
            }
            return pa.table(columns)

        return self._shards().applyInArrow(
            select_top_counts, "key long, topic int, count double"
        )

    def _shards(self) -> GroupedData:
        n_shards = self.n_blocks

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield _build_shard_requests(
                        Block.unpack(pa.table(batch.slice(index, 1))), n_shards
                    )

        schema = "shard int, block int, n_keys long, keys binary, counts binary"
        requests = self.rows.mapInArrow(emit_requests, schema)
        return requests.repartitionById(n_shards, "shard").groupBy("shard")


def _build_shard_requests(block: Block, n_shards: int) -> pa.RecordBatch:
    """Build a request for each shard that owns any block keys. Keys must be sorted by shard."""
    shards, n_keys = np.unique(block.keys % n_shards, return_counts=True)
    return pa.record_batch(
        {
            "shard": np.int32(shards),
            "block": np.full(len(shards), block.number, np.int32),
            "n_keys": n_keys,
            "keys": packed(block.keys, n_keys),
            "counts": packed(block.counts(), n_keys),
        }
    )


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each requested key's index into them."""
    keys, key_indices = np.unique(
        unpacked(requests["keys"], np.int64), return_inverse=True
    )
    counts = unpacked(requests["counts"], np.float64).reshape(len(key_indices), -1)
    return (
        keys,
        np.column_stack([np.bincount(key_indices, x) for x in counts.T]),
        key_indices,
    )

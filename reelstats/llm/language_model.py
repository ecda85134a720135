"""Score documents with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), each order interpolates its maximum-likelihood estimate with
the next lower order, down to a uniform distribution over the vocabulary plus one unknown token::

    P_n(token | context) = w * count(context token) / count(context) + (1 - w) * P_(n-1)

The weight ``w`` depends on the order and on the context's *bucket*, the bit length of its count.
Weights are fitted by expectation-maximisation (EM) on the n-grams of the *deleted* split, a fixed
fraction of the training documents excluded from the counts during fitting. Scoring uses the counts
of all training documents. No n-gram is pruned, and no count table is collected or broadcast.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelstats.functions.columns import array_literal
from reelstats.llm.arrays import reduce_segments, tally
from reelstats.llm.token_blocks import (
    Block,
    compute_corpus_totals,
    build_token_blocks,
    decode_sorted_totals,
)
from reelstats.workspace import enable_shuffle_cleanup, stage, staged

_UNSEEN, _RETAINED, _DELETED = range(3)
_NUM_BUCKETS = 64
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the fitted weights, indexed as ``weights[order - 1, bucket]``."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _CorpusSize:
    documents: int = 0
    tokens: int = 0


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted_share: float = 1 / 16,
    tolerance: float = 1e-4,
) -> ScoredCorpus:
    """Train on the documents that are not ``held_out``, then score every document.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Each row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the
    add-one unigram ``base_score`` and the model's ``score``, both log10 probabilities. EM stops
    once an iteration improves the per-token log-likelihood by less than ``tolerance``.

    Null text is treated as empty and has only the end token. Duplicate rows are each counted and
    scored, null ids pass through, and other columns are ignored. Buckets with no n-grams in the
    deleted split keep the weight 1/2. With no training text, both scores are 0.
    """
    held_out = coalesce(held_out, lit(False))
    is_deleted = pmod(xxhash64("doc_id"), lit(2**20)) < deleted_share * 2**20
    split = when(held_out, _UNSEEN).when(is_deleted, _DELETED).otherwise(_RETAINED)
    doc_metadata = struct(
        col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out")
    )
    orders = range(1, order + 1)

    with enable_shuffle_cleanup(docs.sparkSession), ExitStack() as stack:
        blocks = stack.enter_context(
            staged(build_token_blocks(docs, doc_metadata, split))
        )
        split_stats = blocks.groupBy("kind").agg(
            F.sum(F.size("lengths")), F.sum("n_tokens")
        )
        sizes = {row[0]: _CorpusSize(*row[1:]) for row in split_stats.collect()}
        retained, deleted = (
            sizes.get(split_id, _CorpusSize()) for split_id in (_RETAINED, _DELETED)
        )
        train_size = _CorpusSize(
            retained.documents + deleted.documents, retained.tokens + deleted.tokens
        )

        # Count one order at a time, highest first, to keep peak disk usage low.
        n_tokens = sum(size.tokens for size in sizes.values())
        totals_by_order = {
            n: stack.enter_context(staged(_count_ngrams(blocks, n, n_tokens)))
            for n in reversed(orders)
        }
        vocab_size = 1 + (totals_by_order[1].agg(F.sum("n_counted")).first()[0] or 0)
        ngram_totals = reduce(DataFrame.union, totals_by_order.values())

        events = _count_deleted_events(blocks, ngram_totals, orders, retained, deleted)
        weights = _fit_interpolation_weights(
            stack.enter_context(staged(events)), orders, vocab_size, tolerance
        )

        def score_cogroup(packed_block: pa.Table, block_totals: pa.Table) -> pa.Table:
            block = Block.unpack(packed_block)
            counts = [
                _get_ngram_totals(block_totals, n)[_get_ngram_indices(block, n)]
                for n in orders
            ]
            return _score_block(block, counts, train_size, vocab_size, weights)

        cogrouped = blocks.groupBy("block").cogroup(ngram_totals.groupBy("block"))
        return ScoredCorpus(
            stage(cogrouped.applyInArrow(score_cogroup, _SCORES_SCHEMA)), weights
        )


def _training_counts(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = tally(block.ngrams(order))
    return keys, counts * (not block.documents.field("held_out")[0].as_py())


def _count_ngrams(
    blocks: DataFrame, order: int, n_tokens: int, is_deleted: bool = False
) -> DataFrame:
    totals = compute_corpus_totals(blocks, partial(_training_counts, order), n_tokens)
    return totals.withColumns({"order": lit(order), "is_deleted": lit(is_deleted)})


def _get_ngram_totals(
    block_totals: pa.Table, order: int, is_deleted: bool = False
) -> np.ndarray:
    mask = pc.and_(
        pc.equal(block_totals["order"], order),
        pc.equal(block_totals["is_deleted"], is_deleted),
    )
    return decode_sorted_totals(block_totals.filter(mask))


def _get_ngram_indices(block: Block, order: int) -> np.ndarray:
    """Map the n-gram ending at each token to its index in the block's sorted distinct n-grams."""
    return np.unique(block.ngrams(order), return_inverse=True)[1]


def _compute_ml_estimates(
    block: Block, counts: Sequence[np.ndarray], corpus_size: _CorpusSize
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each token's context bucket and maximum-likelihood estimate, per order."""
    context_counts = [np.full(len(block.tokens), corpus_size.tokens)]
    context_counts += [
        block.previous(lower_counts, corpus_size.documents)
        for lower_counts in counts[:-1]
    ]
    return [
        (np.frexp(total)[1], count / total.clip(1))
        for count, total in zip(counts, context_counts)
    ]


def _count_deleted_events(
    blocks: DataFrame,
    ngram_totals: DataFrame,
    orders: range,
    retained: _CorpusSize,
    deleted: _CorpusSize,
) -> DataFrame:
    """Count deleted-split ``tokens`` by their buckets and estimates under the retained split."""

    def count_block_events(packed_block: pa.Table, block_totals: pa.Table) -> pa.Table:
        block, columns = Block.unpack(packed_block), {}
        retained_totals = [
            _get_ngram_totals(block_totals, n)
            - _get_ngram_totals(block_totals, n, is_deleted=True)
            for n in orders
        ]
        counts = [
            totals[_get_ngram_indices(block, n)]
            for n, totals in zip(orders, retained_totals)
        ]
        for n, (bucket, estimate) in zip(
            orders, _compute_ml_estimates(block, counts, retained)
        ):
            columns |= {f"bucket_{n}": bucket, f"estimate_{n}": estimate}
        grouped = pa.table(columns).group_by(list(columns), use_threads=False)
        return grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "tokens"}
        )

    blocks, ngram_totals = (
        df.where(col("kind") == _DELETED) for df in (blocks, ngram_totals)
    )
    deleted_totals = (
        _count_ngrams(blocks, n, deleted.tokens, is_deleted=True) for n in orders
    )
    all_totals = reduce(DataFrame.union, deleted_totals, ngram_totals)
    schema = (
        "".join(f"bucket_{n} int, estimate_{n} double, " for n in orders)
        + "tokens long"
    )
    return (
        blocks.groupBy("block")
        .cogroup(all_totals.groupBy("block"))
        .applyInArrow(count_block_events, schema)
    )


def _fit_interpolation_weights(
    events: DataFrame, orders: range, vocab_size: int, tolerance: float
) -> np.ndarray:
    """Fit the weights by EM; each iteration is one aggregation with a row per bucket combination."""
    weights = np.full((len(orders), _NUM_BUCKETS), 0.5)
    weights[:, 0] = 0
    log_likelihood = -np.inf
    while rows := _compute_expected_counts(events, weights, vocab_size).collect():
        buckets = np.array([row[: len(orders)] for row in rows]).T
        expected_counts = np.array([row["choices"] for row in rows]).T
        # An order's denominator counts the tokens attributed to that order or a lower one.
        cumulative_counts = expected_counts.cumsum(axis=0)
        for n, bucket in zip(orders, buckets):
            numerator, denominator = (
                np.bincount(bucket, x[n], _NUM_BUCKETS)
                for x in (expected_counts, cumulative_counts)
            )
            weights[n - 1, 1:] = ((numerator + 0.5) / (denominator + 1))[1:]
        previous = log_likelihood
        log_likelihood = sum(row["likelihood"] for row in rows) / expected_counts.sum()
        if log_likelihood - previous < tolerance:
            break
    return weights


def _compute_expected_counts(
    events: DataFrame, weights: np.ndarray, vocab_size: int
) -> DataFrame:
    """Run the E-step: expected token counts per order (uniform first) for each bucket combination."""
    terms = [lit(1 / vocab_size)]
    for n, bucket_weights in enumerate(weights, start=1):
        weight = get(array_literal(bucket_weights.tolist(), "double"), f"bucket_{n}")
        terms = [
            *((1 - weight) * term for term in terms),
            weight * col(f"estimate_{n}"),
        ]
    probability = sum(terms[1:], terms[0])
    tokens = col("tokens")
    return events.groupBy(*(f"bucket_{n + 1}" for n in range(len(weights)))).agg(
        array(*(F.sum(tokens * term / probability) for term in terms)).alias("choices"),
        F.sum(tokens * log(probability)).alias("likelihood"),
    )


def _score_block(
    block: Block,
    counts: Sequence[np.ndarray],
    train_size: _CorpusSize,
    vocab_size: int,
    weights: np.ndarray,
) -> pa.Table:
    probability = 1 / vocab_size
    for bucket_weights, (bucket, estimate) in zip(
        weights, _compute_ml_estimates(block, counts, train_size)
    ):
        probability += bucket_weights[bucket] * (estimate - probability)
    add_one_probability = (counts[0] + 1) / (train_size.tokens + vocab_size)
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "held_out": block.documents.field("held_out"),
            "n_tokens": np.diff(block.offsets),
            "n_known": reduce_segments(np.add, counts[0] > 0, block.offsets, np.int64),
            "train_tokens": np.full(len(block.documents), train_size.tokens),
            "base_score": reduce_segments(
                np.add, np.log10(add_one_probability), block.offsets
            ),
            "score": reduce_segments(np.add, np.log10(probability), block.offsets),
        }
    )

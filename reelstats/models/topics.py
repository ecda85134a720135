"""Topic modelling for plot summaries, using a mixture model fitted on distributed document blocks.

Summaries are too short for latent Dirichlet allocation to detect several topics in one document.
Instead, each document has soft topic memberships, updated at every step from those of the *other*
documents that share its terms (collapsed variational inference; Asuncion et al., 2009). The
term-topic matrix stays distributed, so the vocabulary size is not limited. Only topic sizes and top
terms are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    first,
    get,
    length,
    lit,
    log,
    lower,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelstats.functions.columns import array_literal
from reelstats.functions.numbers import uniform_hash
from reelstats.functions.text import text_units
from reelstats.models.topic_blocks import (
    BLOCK_SCHEMA,
    Block,
    Blocks,
    build_initial_blocks,
    compute_memberships,
)
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import get_top_n_per_group
from reelstats.operators.term_blocks import (
    partition_into_blocks,
    find_shared_terms,
    collect_term_sets,
)
from reelstats.operators.terms import partition_summaries
from reelstats.sources.tables import create_empty_df
from reelstats.workspace import RollingStage, enable_shuffle_cleanup, stage, staged

_TERMS_SCHEMA = "topic int, place int, term string, weight double"
_MIXTURES_SCHEMA = "movie_id bigint, topic int, share double, leading_terms string"

# Smooth each term's counts with this many average documents, so rare terms carry little weight.
_PRIOR_TEXTS = 24
# Terms in a document are not independent, so n terms have an effective count of this times sqrt(n).
_EVIDENCE = 3


@dataclass(frozen=True)
class Topics:
    """Each topic's top terms with their weights, and each movie's topic mixture."""

    terms: DataFrame
    mixes: DataFrame


def fit_summary_topics(
    movies: DataFrame,
    stop_words: DataFrame,
    count: int = 24,
    n_top_terms: int = 8,
    steps: int = 10,
    seed: int = 1,
) -> Topics:
    """Fit ``count`` topics, numbered largest first, and compute each movie's topic mixture.

    A movie's document is the set of terms in all rows with its ID. Every term shared by at least
    two movies is used; a movie with no shared terms gets the overall topic distribution.
    """
    spark = movies.sparkSession
    rolling_stage = RollingStage()
    summaries, n_blocks = partition_summaries(movies)
    term_sets = collect_term_sets(_extract_movie_terms(summaries, stop_words))
    doc_hash = aggregate(
        "terms", lit(0).cast("long"), lambda acc, term: acc.bitwiseXOR(xxhash64(term))
    )
    noise = [
        4 * log(uniform_hash("text", lit(seed), lit(topic))) for topic in range(count)
    ]
    with enable_shuffle_cleanup(spark):
        with staged(term_sets.withColumn("text", doc_hash)) as term_sets, staged(
            _deduplicate_term_sets(term_sets, n_blocks)
        ) as docs:
            shared_terms = find_shared_terms(docs, col("copies"))
            shared_terms = stage(shared_terms.withColumn("key", xxhash64("term")))
            if shared_terms.isEmpty():
                schemas = map(StructType.fromDDL, (_TERMS_SCHEMA, _MIXTURES_SCHEMA))
                return Topics(*(create_empty_df(spark, schema) for schema in schemas))
            movie_docs = stage(term_sets.select("movie_id", "text"))
            initial_docs = docs.repartitionById(n_blocks, "block").withColumn(
                "log_odds", array(*noise)
            )
            blocks = Blocks(
                rolling_stage.advance(
                    build_initial_blocks(initial_docs, shared_terms, n_blocks)
                ),
                n_blocks,
                count,
            )
        for _ in range(steps):
            blocks = replace(
                blocks, rows=rolling_stage.advance(_update_memberships(blocks))
            )
        topic_sizes = blocks.sizes()
        top_terms = stage(
            _get_top_terms(blocks, shared_terms, topic_sizes, n_top_terms)
        )
    top_term_rows = top_terms.orderBy("place").collect()
    labels = [
        " ".join(row.term for row in top_term_rows if row.topic == topic)
        for topic in range(count)
    ]

    overall_shares = array_literal(
        (topic_sizes[_order_by_size_desc(topic_sizes)] / topic_sizes.sum()).tolist(),
        "double",
    )
    mixtures = join_lookup(
        movie_docs, _compute_topic_mixtures(blocks, topic_sizes), ["text"], "left"
    ).select(
        "movie_id",
        posexplode(coalesce("shares", overall_shares)).alias("topic", "share"),
    )
    return Topics(
        top_terms, mixtures.withColumn("leading_terms", get(lit(labels), "topic"))
    )


def _extract_movie_terms(summaries: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each summary's distinct terms, excluding stop words and Han bigrams containing one."""
    tokens = array_distinct(text_units("summary"))
    movie_terms = summaries.select("movie_id", explode(tokens).alias("term"))
    term = col("term")
    stop_terms = stop_words.select(lower("word").alias("stop"))
    is_han_bigram = (length(term) == 2) & term.rlike(r"\A\p{IsHan}")
    for part in (
        term,
        when(is_han_bigram, term.substr(1, 1)),
        when(is_han_bigram, term.substr(2, 1)),
    ):
        movie_terms = movie_terms.join(
            stop_terms, coalesce(part, term) == col("stop"), "left_anti"
        )
    return movie_terms


def _deduplicate_term_sets(term_sets: DataFrame, n_blocks: int) -> DataFrame:
    """Deduplicate term sets so that a document repeated across movies cannot form its own topic."""
    distinct_sets = term_sets.groupBy("text").agg(
        first("terms").alias("terms"), F.count("*").alias("copies")
    )
    return partition_into_blocks(distinct_sets, "text", n_blocks)


def _order_by_size_desc(topic_sizes: np.ndarray) -> np.ndarray:
    return np.argsort(-topic_sizes, kind="stable")


def _leave_one_out_likelihoods(
    block: Block, counts: np.ndarray, topic_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield unnormalised term likelihoods per topic, excluding each term's own document."""
    for memberships, topic_counts, topic_size in zip(
        block.members, counts.T, topic_sizes
    ):
        likelihoods = topic_counts.copy()[block.places]
        likelihoods -= block.per_term(memberships)
        np.maximum(likelihoods, 0, out=likelihoods)
        likelihoods *= topic_sizes.sum() / topic_size
        likelihoods += _PRIOR_TEXTS
        yield likelihoods


def _update_memberships(blocks: Blocks) -> DataFrame:
    """Recompute each block's topic memberships from the current term counts."""
    topic_sizes = blocks.sizes()

    def update_block(block: Block, counts: np.ndarray) -> pa.Table:
        log_likelihoods = np.array(
            [
                block.per_text(np.log(x, out=x))
                for x in _leave_one_out_likelihoods(block, counts, topic_sizes)
            ]
        )
        return replace(
            block,
            members=compute_memberships(
                log_likelihoods * _EVIDENCE / np.sqrt(block.lengths)
            ),
        ).pack()

    return blocks.with_counts(update_block, BLOCK_SCHEMA)


def _get_top_terms(
    blocks: Blocks, shared_terms: DataFrame, topic_sizes: np.ndarray, limit: int
) -> DataFrame:
    ranks = array_literal(_order_by_size_desc(topic_sizes).argsort().tolist(), "int")
    weight = col("count") / get(array_literal(topic_sizes.tolist(), "double"), "topic")
    weighted_terms = (
        shared_terms.join(blocks.highest_counts(limit), "key")
        .select("term", get(ranks, "topic").alias("topic"), weight.alias("weight"))
        .distinct()
    )
    top_terms = get_top_n_per_group(
        weighted_terms, ["topic"], [desc("weight"), "term"], limit
    )
    return top_terms.select("topic", "place", "term", "weight")


def _compute_topic_mixtures(blocks: Blocks, topic_sizes: np.ndarray) -> DataFrame:
    """Allocate each document's terms to topics; the prior averages its own and overall shares."""

    def compute_block_mixtures(block: Block, counts: np.ndarray) -> pa.Table:
        priors = block.members + topic_sizes[:, None] / topic_sizes.sum()

        def iter_posterior_weights() -> Iterator[np.ndarray]:
            for likelihoods, prior in zip(
                _leave_one_out_likelihoods(block, counts, topic_sizes), priors
            ):
                yield likelihoods * block.per_term(prior)

        total = sum(iter_posterior_weights())
        shares = (
            np.array(
                [
                    block.per_text(weights / total)
                    for weights in iter_posterior_weights()
                ]
            )
            / block.lengths
        )
        offsets = np.arange(len(block.texts) + 1, dtype=np.int32) * len(topic_sizes)
        ordered_shares = pa.ListArray.from_arrays(
            offsets, shares[_order_by_size_desc(topic_sizes)].T.ravel()
        )
        return pa.table({"text": block.texts, "shares": ordered_shares})

    return blocks.with_counts(compute_block_mixtures, "text long, shares array<double>")

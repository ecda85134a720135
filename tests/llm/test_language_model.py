import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelstats.llm import queries, token_blocks
from reelstats.llm.language_model import score_corpus
from reelstats.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    get_fold,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, read_stored_rows

BEFORE, END = 0, 1


class ReferenceTrigramModel:
    """Pure-Python reference implementation of the interpolated trigram model."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            for trigram in self.trigrams(text):
                self.counts.update(trigram[-n:] for n in (1, 2, 3))
                self.contexts.update(trigram[-n:-1] for n in (1, 2, 3))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.n_choices = len(self.vocabulary) + 1

    @staticmethod
    def trigrams(text):
        tokens = [BEFORE, BEFORE, *split_words(text, lower=True), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, trigram, weights):
        probability = 1 / self.n_choices
        for n in (1, 2, 3):
            if context_count := self.contexts[trigram[-n:-1]]:
                weight = weights[n - 1][context_count.bit_length()]
                probability = (
                    weight * self.counts[trigram[-n:]] / context_count
                    + (1 - weight) * probability
                )
        return probability

    def score(self, text, weights):
        return sum(
            math.log10(self.probability(x, weights)) for x in self.trigrams(text)
        )

    def base(self, text):
        counts = [self.counts[x[-1:]] for x in self.trigrams(text)]
        total = self.contexts[()]
        laplace_score = sum(
            math.log10((count + 1) / (total + self.n_choices)) for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), total, laplace_score


def make_markov_text(seed, n_words):
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    word_ids = [seed % 30, seed % 7]
    for _ in range(n_words):
        next_id = (word_ids[-1] + 7 * word_ids[-2]) % 30
        word_ids.append(next_id if rng.random() < 0.7 else rng.randrange(90))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(token_blocks, "_BLOCK_BYTES", 2**13)
    monkeypatch.setattr(token_blocks, "_KEYS_PER_SHARD", 2**12)


@pytest.mark.parametrize("direct_shards", [1000, 2], ids=["direct", "through relays"])
def test_edge_case_scores_match_reference(
    spread_out, small_blocks, monkeypatch, direct_shards
):
    monkeypatch.setattr(token_blocks, "_MAX_DIRECT_SHARDS", direct_shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 50_000),
        *(make_markov_text(i, 40) for i in range(150)),
    ]
    rows = [*enumerate(texts), (None, "one two"), (3, "one"), (3, "one")]
    docs = with_conflicting_columns(
        documents(spread_out, rows), "score", "held_out", "kind", "document"
    )
    scored = score_corpus(docs, col("doc_id") % 3 == 1)
    held_out_ids = {doc_id for doc_id in range(len(texts)) if doc_id % 3 == 1}
    model = ReferenceTrigramModel(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    weights = scored.weights.tolist()
    expected = [
        (doc_id, doc_id in held_out_ids, *model.base(text), model.score(text, weights))
        for doc_id, text in rows
    ]
    assert_rows(scored.scores, expected)
    for context in [(BEFORE, BEFORE), tuple(VOCABULARY[:2]), ("never", "seen")]:
        next_tokens = [*model.vocabulary, "unknown"]
        assert sum(
            model.probability((*context, x), weights) for x in next_tokens
        ) == pytest.approx(1)


def test_weights_maximise_deleted_interpolation_likelihood(spark, small_blocks):
    texts = [make_markov_text(i, 60) for i in range(400)]
    docs = documents(spark, texts)
    scored = score_corpus(
        docs, col("doc_id") >= 360, deleted_share=0.25, tolerance=1e-5
    )
    buckets_df = docs.where("doc_id < 360").select(
        "text", pmod(xxhash64("doc_id"), lit(2**20))
    )
    validation_texts = {text for text, bucket in buckets_df.collect() if bucket < 2**18}
    model = ReferenceTrigramModel(set(texts[:360]) - validation_texts)

    def log_likelihood(weights):
        return sum(model.score(text, weights.tolist()) for text in validation_texts)

    for order in range(3):
        for delta in (-0.1, 0.1):
            perturbed = scored.weights + delta * (np.arange(3) == order)[:, None]
            assert (
                log_likelihood(perturbed.clip(1e-4, 1 - 1e-4))
                < log_likelihood(scored.weights) + 1
            )
    score, base_score = (
        scored.scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > 0.8 * base_score


def test_handles_empty_corpus_and_empty_training_set(spark):
    assert score_corpus(documents(spark, []), lit(False)).scores.collect() == []
    scores_df = score_corpus(documents(spark, ["a b"]), lit(True), order=2).scores
    assert_rows(scores_df, [(0, True, 3, 0, 0, 0.0, 0.0)])


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, DOCUMENTS)
    }
    model = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if get_fold(doc_id, 7) != 2
    )
    expected = [
        (x, get_fold(x, 7) == 2, *model.base(text)) for x, text in texts.items()
    ]
    assert_rows(
        queries.language_model_scores(spark, sample_dir).drop("score"), expected
    )

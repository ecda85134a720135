"""Toxicity scoring with a recurrent network applied to sliding windows over each text.

Each word is represented by its embedding concatenated with its max-pooled character n-gram
embeddings, so unseen forms of a known stem are recognised. A text's score is its maximum window
score. Labels are per text rather than per window (multiple-instance learning), so training
alternates between selecting each text's highest-scoring window and fitting on those windows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelstats.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    sigmoid,
    slice_by_budget,
    tally,
    apply_arrow_udf,
)
from reelstats.llm.recurrent import Adam, AttentiveGru
from reelstats.llm.samples import (
    bounded_sample,
    get_valid_labels,
    collect_training_table,
)
from reelstats.llm.words import Words, mix64, pack_short_spans

# Every phrase of up to WINDOW - STRIDE + 1 words is fully contained in at least one window.
WINDOW = 32
STRIDE = 24
# Character n-gram lengths in UTF-8 bytes, including a boundary space at each end of the word.
GRAM_LENGTHS = (4, 6, 8)

_EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_MIN_DOC_FREQUENCY = 3
_SCORING_BATCH_SIZE = 512
_NGRAM_BATCH_SIZE = 2**16
_TRAINING_BATCH_SIZE = 64
_EPOCHS = 3
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class Windows:
    """Texts encoded as word ids and split into overlapping windows."""

    word_keys: np.ndarray
    gram_keys: np.ndarray
    gram_offsets: np.ndarray
    tokens: np.ndarray
    tokens_per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Tokenise ``texts`` and build sliding windows that cover every word."""
        words = Words.normalised(texts)
        tokens, word_keys = pd.factorize(words.hashes())
        token_idx = np.zeros(len(word_keys), np.int64)
        token_idx[tokens] = np.arange(len(tokens))
        ngrams = _extract_char_ngrams(
            words.data, words.starts[token_idx] - 1, words.ends[token_idx] + 1
        )
        extra_windows = np.maximum(words.counts - WINDOW + STRIDE - 1, 0) // STRIDE
        window_counts = (words.counts > 0) + extra_windows
        text_ids = lengths_to_segment_ids(window_counts)
        starts = words.offsets[text_ids] + STRIDE * concat_ranges(0, window_counts)
        ends = np.minimum(starts + WINDOW, words.offsets[text_ids + 1])
        return cls(
            word_keys, *ngrams, tokens, words.counts, starts, ends, window_counts
        )

    def grid(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids indexed by ``[step, window]`` and a mask that is false for padding."""
        positions = self.starts[window_ids] + np.arange(WINDOW)[:, None]
        ends = self.ends[window_ids]
        return self.tokens[np.minimum(positions, ends - 1)], positions < ends

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, skipping texts without words."""
        last_indices = lengths_to_offsets(self.per_text)[1:][self.per_text > 0] - 1
        return np.lexsort((scores, lengths_to_segment_ids(self.per_text)))[last_indices]


class Embeddings:
    """Embedding table for frequent keys; out-of-vocabulary keys share the last row."""

    def __init__(
        self,
        keys: np.ndarray,
        toxic: np.ndarray,
        clean: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        codes, unique_keys = pd.factorize(keys)
        toxic = np.bincount(codes, toxic)
        clean = np.bincount(codes, clean)
        toxic_prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        in_vocab = toxic + clean >= _MIN_DOC_FREQUENCY
        self._index = pd.Index(unique_keys[in_vocab])
        self.vectors = rng.normal(0, 0.01, (in_vocab.sum() + 1, _EMBEDDING_DIM)).astype(
            np.float32
        )
        # Initialise one dimension with smoothed log-odds so a few toxic words stand out in a long
        # text. Subtract one occurrence so a text's own label does not leak into its features.
        odds = (np.maximum(toxic - 1, 0) / toxic_prior + 12) / (
            clean / (1 - toxic_prior) + 12
        )
        self.vectors[:-1, 0] = np.maximum(np.log(odds[in_vocab]), 0)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(keys)

    def descend(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a gradient descent step to ``rows``, accumulating updates for repeated indices."""
        for column, gradient in zip(self.vectors.T, gradients.T):
            np.subtract.at(column, rows, learning_rate * gradient)


class WindowNetwork:
    """A recurrent window classifier over word and character n-gram embeddings."""

    def __init__(self, windows: Windows, labels: np.ndarray) -> None:
        rng = np.random.default_rng(0)
        text_word_pairs, _ = tally(
            lengths_to_segment_ids(windows.tokens_per_text) << 32 | windows.tokens
        )
        word_ids = text_word_pairs & 0xFFFFFFFF
        is_toxic = labels[text_word_pairs >> 32]
        toxic = np.bincount(word_ids, is_toxic)
        clean = np.bincount(word_ids, 1 - is_toxic)
        gram_to_word = lengths_to_segment_ids(np.diff(windows.gram_offsets))
        self.words = Embeddings(windows.word_keys, toxic, clean, rng)
        self.grams = Embeddings(
            windows.gram_keys, toxic[gram_to_word], clean[gram_to_word], rng
        )
        self.recurrent = AttentiveGru(2 * _EMBEDDING_DIM, _HIDDEN_DIM, rng)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum window toxicity probability, or 0 if it has no words."""
        windows = Windows.of(texts)
        scores = sigmoid(self._logits(_Lookup(self, windows)).astype(np.float64))
        return pa.array(
            reduce_segments(np.maximum, scores, lengths_to_offsets(windows.per_text))
        )

    def fit(self, windows: Windows, labels: np.ndarray, steps: int) -> None:
        """Train on each text's highest-scoring window and on random windows from clean texts."""
        rng = np.random.default_rng(1)
        optimiser = Adam(self.recurrent.weights)
        lookup = _Lookup(self, windows)
        window_labels = np.repeat(labels, windows.per_text)
        all_negatives = np.flatnonzero(window_labels == 0)
        word_log_odds = lookup.all_vectors()[:, ::_EMBEDDING_DIM].sum(axis=1)
        initial_scores = word_log_odds[windows.grid(slice(None))[0]].max(axis=0)
        for epoch, lr_scales in enumerate(
            np.array_split(np.linspace(1, 0.05, steps), _EPOCHS)
        ):
            top_ids = windows.worst(self._logits(lookup) if epoch else initial_scores)
            positives, hard_negatives = (
                top_ids[window_labels[top_ids] == label] for label in (1, 0)
            )
            pools = (positives, hard_negatives, hard_negatives, all_negatives)
            for lr_scale in lr_scales.tolist():
                batch = np.concatenate(
                    [
                        rng.choice(pool, _TRAINING_BATCH_SIZE // len(pools))
                        for pool in pools
                    ]
                )
                gradients = self._descend(lookup, batch, window_labels[batch], lr_scale)
                optimiser.descend(gradients, lr_scale * _NETWORK_LEARNING_RATE)

    def _logits(self, lookup: "_Lookup") -> np.ndarray:
        vectors = lookup.all_vectors()
        windows = lookup.windows
        logits = np.empty(len(windows.starts), np.float32)
        for batch_start in range(0, len(logits), _SCORING_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
            tokens, mask = windows.grid(batch)
            logits[batch] = self.recurrent.logits(vectors.take(tokens, axis=0), mask)
        return logits

    def _descend(
        self, lookup: "_Lookup", batch: np.ndarray, labels: np.ndarray, lr: float
    ) -> dict[str, np.ndarray]:
        """Update the embeddings for one batch, and return the recurrent network's gradients."""
        tokens, mask = lookup.windows.grid(batch)
        codes, word_ids = pd.factorize(tokens.ravel())
        vectors = lookup.vectors(word_ids)
        inputs = vectors[codes.reshape(tokens.shape)]
        gradients, input_grads = self.recurrent.gradients(inputs, mask, labels)
        feature_grads = input_grads.reshape(len(codes), -1).T
        vector_grads = np.float32(
            [np.bincount(codes, grad) for grad in feature_grads]
        ).T

        gram_rows, counts = lookup.grams_of(word_ids)
        gram_to_word = lengths_to_segment_ids(counts)
        max_pool_mask = (
            self.grams.vectors[gram_rows] == vectors[gram_to_word, _EMBEDDING_DIM:]
        )
        lr *= _EMBEDDING_LEARNING_RATE
        self.grams.descend(
            gram_rows, max_pool_mask * vector_grads[gram_to_word, _EMBEDDING_DIM:], lr
        )
        self.words.descend(
            lookup.word_rows[word_ids], vector_grads[:, :_EMBEDDING_DIM], lr
        )
        return gradients


class _Lookup:
    """Lookup of the current input embeddings for the distinct words in a set of windows."""

    def __init__(self, network: WindowNetwork, windows: Windows) -> None:
        self._network, self.windows = network, windows
        self.word_rows = network.words.rows(windows.word_keys)
        self._gram_rows = network.grams.rows(windows.gram_keys)
        self._gram_counts = np.diff(windows.gram_offsets)

    def grams_of(self, word_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        counts = self._gram_counts[word_ids]
        return (
            self._gram_rows[concat_ranges(self.windows.gram_offsets[word_ids], counts)],
            counts,
        )

    def vectors(self, word_ids: np.ndarray | slice) -> np.ndarray:
        gram_rows, counts = self.grams_of(word_ids)
        gram_vectors = self._network.grams.vectors.take(gram_rows, axis=0)
        pooled = reduce_segments(np.maximum, gram_vectors, lengths_to_offsets(counts))
        return np.hstack(
            [self._network.words.vectors[self.word_rows[word_ids]], pooled]
        )

    def all_vectors(self) -> np.ndarray:
        vectors = np.empty((len(self.word_rows), 2 * _EMBEDDING_DIM), np.float32)
        for batch in slice_by_budget(self._gram_counts, _NGRAM_BATCH_SIZE):
            vectors[batch] = self.vectors(batch)
        return vectors


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted network, or a constant score if the training data has fewer than two classes."""

    network: WindowNetwork | float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_bytes: int = 2**24,
        steps: int = 450,
    ) -> "ToxicityClassifier":
        """Fit to ``labels.toxic`` on a sample capped at ``max_examples`` and ``max_bytes`` of text.

        Each class supplies up to half of ``max_examples``. Null or conflicting labels and texts
        without words are excluded, and ids are deduplicated. Without toxic examples every text
        scores 0, and with only toxic examples every text scores 1.
        """
        valid_labels = get_valid_labels(labels, "toxic")
        clean_sample, toxic_sample = (
            bounded_sample(valid_labels.where(col("label") == label), max_examples // 2)
            for label in (0, 1)
        )
        examples = collect_training_table(
            docs, clean_sample.union(toxic_sample), max_bytes
        )
        windows = Windows.of(examples["text"].combine_chunks())
        is_toxic = examples["label"].to_numpy()
        classes = set(is_toxic[windows.per_text > 0])
        if len(classes) < 2:
            return cls(float(1 in classes))
        network = WindowNetwork(windows, is_toxic)
        network.fit(windows, is_toxic, steps)
        return cls(network)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, computed per row without a shuffle.

        Case and punctuation are ignored. The network returns 0 for nulls and texts without words.
        """
        if isinstance(self.network, float):
            return lit(self.network)
        return apply_arrow_udf(self.network.probabilities, "double", text)


def _extract_char_ngrams(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's n-gram hashes as a ragged array; a short span counts as one n-gram."""
    lengths = (ends - starts)[:, None]
    counts = np.maximum(lengths - np.array(GRAM_LENGTHS) + 1, 0)
    counts[:, 0] = np.maximum(counts[:, 0], 1)
    offsets = lengths_to_offsets(counts.sum(axis=1))
    keys = np.empty(offsets[-1], np.uint64)
    for batch in slice_by_budget(np.diff(offsets), _NGRAM_BATCH_SIZE):
        positions = concat_ranges(
            np.repeat(starts[batch], len(GRAM_LENGTHS)), counts[batch].ravel()
        )
        sizes = np.repeat(
            np.minimum(lengths[batch], GRAM_LENGTHS).ravel(), counts[batch].ravel()
        )
        keys[offsets[batch.start] : offsets[batch.stop]] = mix64(
            pack_short_spans(data, positions, sizes)
        )
    return keys, offsets

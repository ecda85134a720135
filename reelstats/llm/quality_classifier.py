"""A factorisation machine that scores document quality.

Every feature has a weight ``w`` and a latent vector ``v``, and two features interact through the
dot product of their vectors. The sum over all pairs equals ``(|sum x v|^2 - sum |x v|^2) / 2``, so
scoring is linear in the number of features. See Rendle, "Factorization Machines" (2010).
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, xxhash64

from reelstats.llm.arrays import (
    SLICE_SIZE,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    sigmoid,
    get_value_sizes,
    slice_by_budget,
    tally,
    apply_arrow_udf,
)
from reelstats.llm.samples import bounded_sample, get_valid_labels, sample_training_rows
from reelstats.llm.words import CAPITALS, CHARACTER_STARTS, Words

# Character classes whose ratios are used as structural features.
_CHARACTER_CLASSES = (
    CAPITALS,
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>^~=_\\{}[]",
    b"\n",
)
_BATCH_SIZE = 32
_LEARNING_RATE = 0.2
_DECAY = 1e-3
# Collecting a row copies it several times, so the model is serialised in small chunks.
_SLOTS_PER_CHUNK = 2**13
_PACKED_MODEL_SCHEMA = "first_slot long, bias double, weights binary, factors binary"


@dataclass(frozen=True)
class Features:
    """Sparse features for a batch of documents; each document has at least one."""

    counts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tags: pa.ListArray, n_slots: int) -> "Features":
        """Put structural features in the first slots and hash metadata tags and words into the rest."""
        words = Words.between_spaces(texts, lower_ascii=True)
        word_keys = (words.hashes() >> np.uint64(32)).view(np.int64)
        doc_word_keys, term_counts = tally(
            lengths_to_segment_ids(words.counts) << 32 | word_keys
        )
        word_rows = doc_word_keys >> 32
        statistics = _extract_structural_features(words, word_rows, term_counts)
        n_stats = statistics.shape[1]
        hashes = np.concatenate([tags.flatten().to_numpy(), doc_word_keys & 0xFFFFFFFF])
        tag_rows = lengths_to_segment_ids(get_value_sizes(tags))

        rows = np.concatenate(
            [np.arange(statistics.size) // n_stats, tag_rows, word_rows]
        )
        slots = np.append(
            np.arange(statistics.size) % n_stats, n_stats + hashes % (n_slots - n_stats)
        )
        frequencies = np.sqrt(term_counts / words.counts[word_rows])
        values = np.concatenate(
            [statistics.ravel(), np.full(len(tag_rows), 0.5), frequencies]
        )
        order = rows.argsort(kind="stable")
        return cls(
            np.bincount(rows), slots[order].astype(np.int32), np.float32(values[order])
        )

    @classmethod
    def joined(cls, batches: Sequence["Features"]) -> "Features":
        """Concatenate feature batches."""
        return cls(
            *map(np.concatenate, zip(*((x.counts, x.slots, x.values) for x in batches)))
        )

    def take(self, rows: np.ndarray) -> "Features":
        """Return the features of the documents at ``rows``."""
        entries = concat_ranges(
            lengths_to_offsets(self.counts)[rows], self.counts[rows]
        )
        return Features(self.counts[rows], self.slots[entries], self.values[entries])


class FactorisationMachine:
    """Logistic regression with low-rank interactions between all pairs of features."""

    def __init__(self, n_slots: int, rank: int) -> None:
        self.bias = 0.0
        self.weights = np.zeros(n_slots, np.float32)
        self.factors = (
            np.random.default_rng(0).normal(0, 0.02, (n_slots, rank)).astype(np.float32)
        )

    @classmethod
    def unpacked(cls, chunks: Sequence[tuple]) -> "FactorisationMachine":
        """Deserialise a model for scoring from the rows produced by :meth:`packed`, in any order."""
        _, biases, *parameters = zip(*sorted(chunks))
        weights, factors = (
            np.frombuffer(b"".join(buffers), np.float32) for buffers in parameters
        )
        model = cls(0, 0)
        model.bias, model.weights = biases[0], weights
        model.factors = factors.reshape(len(weights), -1)
        return model

    def packed(self) -> Iterator[pa.RecordBatch]:
        """Serialise all parameters, yielding one row per chunk of slots."""
        for start in range(0, len(self.weights), _SLOTS_PER_CHUNK):
            slots = slice(start, start + _SLOTS_PER_CHUNK)
            row = (
                start,
                self.bias,
                self.weights[slots].tobytes(),
                self.factors[slots].tobytes(),
            )
            yield pa.record_batch(
                [[x] for x in row], ["first_slot", "bias", "weights", "factors"]
            )

    def logits(self, features: Features) -> np.ndarray:
        """Return the log-odds of label 1 for each document."""
        return self._forward(features)[0]

    def probabilities(self, texts: pa.Array, tags: pa.ListArray) -> pa.Array:
        """Return the probability of label 1 for each text and its hashed metadata."""
        features = Features.of(texts, tags, len(self.weights))
        return pa.array(sigmoid(self.logits(features).astype(np.float64)))

    def fit(self, features: Features, labels: np.ndarray, steps: int) -> None:
        """Minimise the logistic loss by mini-batch SGD with linear learning rate decay."""
        rng = np.random.default_rng(1)
        self.bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        for step in range(steps):
            rows = rng.integers(len(labels), size=_BATCH_SIZE)
            self._descend(
                features.take(rows), labels[rows], _LEARNING_RATE * (1 - step / steps)
            )

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(features.counts)
        vectors = self.factors.take(features.slots, axis=0) * features.values[:, None]
        sums = reduce_segments(np.add, vectors, offsets)
        feature_terms = self.weights[features.slots] * features.values
        feature_terms -= np.einsum("ij,ij->i", vectors, vectors) / 2
        logits = (
            self.bias
            + reduce_segments(np.add, feature_terms, offsets)
            + (sums**2).sum(axis=1) / 2
        )
        return logits, vectors, sums

    def _descend(
        self, batch: Features, labels: np.ndarray, learning_rate: float
    ) -> None:
        logits, vectors, sums = self._forward(batch)
        scaled_errors = np.float32(
            (sigmoid(logits) - labels) * learning_rate / len(labels)
        )
        rows = lengths_to_segment_ids(batch.counts)
        weight_updates = scaled_errors[rows] * batch.values
        self.bias -= float(scaled_errors.sum())
        self.factors[batch.slots] *= 1 - learning_rate * _DECAY
        np.subtract.at(self.weights, batch.slots, weight_updates)
        for factor, cross_terms in zip(self.factors.T, (sums[rows] - vectors).T):
            np.subtract.at(factor, batch.slots, weight_updates * cross_terms)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the metadata features it uses alongside the ``text`` column."""

    machine: FactorisationMachine | None
    tags: Column

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_examples: int = 8000,
        max_bytes: int = 2**26,
        n_slots: int = 2**18,
        rank: int = 8,
        steps: int = 1500,
    ) -> "QualityClassifier":
        """Fit ``labels.quality`` on a sample capped at ``max_examples`` and ``max_bytes`` of text.

        ``metadata`` lists categorical columns or expressions over ``docs``; null is its own category.
        Unlabelled documents and null or conflicting labels are excluded, and ids are deduplicated.
        The sample stays on an executor, and only the fitted model is collected to the driver.
        """
        metadata_hashes = (
            xxhash64(lit(i), column) for i, column in enumerate(metadata)
        )
        tags = array(*metadata_hashes).cast("array<long>")
        sampled_labels = bounded_sample(
            get_valid_labels(labels, "quality"), max_examples
        )
        examples = sample_training_rows(
            docs, sampled_labels, max_bytes, tags.alias("tags")
        )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if labelled_batches := list(_labelled_features(batches, n_slots)):
                feature_batches, label_batches = zip(*labelled_batches)
                model = FactorisationMachine(n_slots, rank)
                model.fit(
                    Features.joined(feature_batches),
                    np.concatenate(label_batches),
                    steps,
                )
                yield from model.packed()

        n_chunks = math.ceil(n_slots / _SLOTS_PER_CHUNK)
        chunks = (
            examples.mapInArrow(train, _PACKED_MODEL_SCHEMA)
            .repartition(n_chunks)
            .collect()
        )
        return cls(FactorisationMachine.unpacked(chunks) if chunks else None, tags)

    def score(self) -> Column:
        """Return the probability that a row is high quality, based on its full text and metadata.

        Rows are scored independently, with no shuffle. Null text is treated as empty, and empty
        text is scored normally. With no training data, every row scores 1, so none is rejected.
        """
        if self.machine is None:
            return lit(1.0)
        # Broadcast the model; capturing it in the UDF closure would keep a second, pickled copy.
        broadcast_model = SparkSession.active().sparkContext.broadcast(self.machine)

        def predict_proba(texts: pa.Array, tags: pa.ListArray) -> pa.Array:
            return broadcast_model.value.probabilities(texts, tags)

        return apply_arrow_udf(predict_proba, "double", "text", self.tags)


def _labelled_features(
    examples: Iterator[pa.RecordBatch], n_slots: int
) -> Iterator[tuple[Features, np.ndarray]]:
    for batch in examples:
        for rows in slice_by_budget(get_value_sizes(batch["text"]), SLICE_SIZE):
            chunk = batch[rows]
            # Copy the labels; a view would keep the batch's texts in memory.
            yield Features.of(chunk["text"], chunk["tags"], n_slots), chunk[
                "label"
            ].to_numpy().copy()


def _extract_structural_features(
    words: Words, word_rows: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Return one row of structural features per text, each scaled to a range of a few units."""
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(words.count_bytes(CHARACTER_STARTS), 1)
    n_distinct = np.bincount(word_rows, minlength=len(n_words))
    max_term_count = reduce_segments(
        np.maximum, term_counts, lengths_to_offsets(n_distinct)
    )
    # The added constants smooth the ratios of very short texts, which are noisy.
    ratios = [
        words.count_bytes(char_class) / (n_characters + 50)
        for char_class in _CHARACTER_CLASSES
    ]
    ratios += [
        (words.counts - n_distinct) / (n_words + 5),
        max_term_count / (n_words + 20),
    ]
    log_lengths = [np.log1p(words.counts) / 8, np.log(n_characters / n_words) / 2]
    return np.column_stack(
        [*(3 * np.sqrt(np.minimum(ratios, 1)) - 1), *np.minimum(log_lengths, 2)]
    )

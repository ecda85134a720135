import random

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import queries
from reelstats.llm.recurrent import AttentiveGru
from reelstats.llm.tables import LABELS
from reelstats.llm.toxicity import STRIDE, WINDOW, ToxicityClassifier, Windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_fold,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["zorglub", "zorglat", "zorglim", "zorgless", "quxwit"]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [(insulting if i % 2 else prose)(i, 5 + i % 150) for i in range(400)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "label", "example", "toxic"
    )
    return ToxicityClassifier.fit(docs, labels(spark, "toxic", [0, 1] * 201), steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(3, 2, rng)
    network.weights = {
        name: rng.normal(size=x.shape) for name, x in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    targets = np.array([1, 0, 1])
    mask = np.arange(5)[:, None] < [5, 3, 1]

    def compute_loss():
        return np.logaddexp(0, network.logits(inputs, mask) * (1 - 2 * targets)).mean()

    weight_grads, input_grads = network.gradients(inputs, mask, targets)
    pairs = [
        (inputs, input_grads),
        *((network.weights[name], x) for name, x in weight_grads.items()),
    ]
    for array, gradient in pairs:
        for index in np.ndindex(array.shape):
            base_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
    assert not input_grads[~mask].any()


def test_every_short_phrase_fits_in_one_window():
    for n_words in range(100):
        windows = Windows.of(pa.array([prose(0, n_words)]))
        for start in range(n_words):
            end = min(start + WINDOW - STRIDE + 1, n_words)
            assert ((windows.starts <= start) & (end <= windows.ends)).any()


def test_detects_insults_across_positions_casing_and_unseen_variants(spark, classifier):
    long_text = prose(7, 400_000)
    texts = [
        long_text,
        f"{long_text} zorglub quxwit",
        f"“ZORGLAT”, Quxwit! {prose(8, 50)}",
    ]
    texts.append(f"{prose(9, 40)} zorglubs zorglimy {prose(10, 40)}")
    scores = dict(
        documents(spark, texts).select("doc_id", classifier.score()).collect()
    )
    assert [scores[i] >= 0.5 for i in range(4)] == [False, True, True, True]


def test_edge_cases_get_valid_scores(spark, classifier):
    docs = documents(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, "x" * 300_000]), (3, "one"), (None, "one")],
    )
    rows = (
        with_conflicting_columns(docs, "score")
        .select("doc_id", classifier.score())
        .collect()
    )
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score < 0.5 for _, score in rows
    )
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[3] == pytest.approx(scores[None], abs=1e-6)
    assert documents(spark, []).select(classifier.score()).collect() == []


@pytest.mark.parametrize(
    "texts, toxic, score", [([], [1], 0), (["a"], [0], 0), (["a"], [1], 1)]
)
def test_single_class_labels_give_constant_score(spark, texts, toxic, score):
    constant_model = ToxicityClassifier.fit(
        documents(spark, texts), labels(spark, "toxic", toxic)
    )
    assert documents(spark, ["b"]).select(constant_model.score()).first()[0] == score


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(sample_dir, LABELS)
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(x.held_out == (get_fold(x.doc_id, 5) == 0) for x in rows)
    assert all(x.predicted == (x.score >= 0.5) for x in rows)
    for label in (0, 1):
        correct = [
            x.predicted == label
            for x in rows
            if x.held_out and true_labels.get(x.doc_id) == label
        ]
        assert np.mean(correct) >= 0.8

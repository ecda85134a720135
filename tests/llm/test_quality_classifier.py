from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstats.llm import queries
from reelstats.llm.quality_classifier import (
    FactorisationMachine,
    Features,
    QualityClassifier,
)
from reelstats.llm.tables import LABELS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_fold,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_stored_rows


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(50, 4)
    model.bias, model.weights = 0.3, rng.normal(size=50)
    model.factors = rng.normal(size=(50, 4))
    indices = rng.integers(50, size=9)
    values = rng.normal(size=9)
    vectors = model.factors[indices] * values[:, None]
    pairwise = sum(a @ b for a, b in combinations(vectors, 2))
    (logit,) = model.logits(Features(np.array([9]), indices, values))
    assert logit == pytest.approx(0.3 + model.weights[indices] @ values + pairwise)


def test_learns_nonlinear_word_metadata_interaction(spark):
    docs = documents(spark, ["cold", "warm"] * 100).withColumn(
        "shelf", col("doc_id") % 4 < 2
    )
    targets = [int(i % 4 in (0, 3)) for i in range(200)]
    classifier = QualityClassifier.fit(
        docs, labels(spark, "quality", targets), ["shelf"]
    )
    for doc_id, score in docs.select("doc_id", classifier.score()).collect():
        assert abs(score - targets[doc_id]) < 0.1


def test_scores_edge_cases_on_full_text_without_shuffle(spark):
    def make_noisy_text(seed, n_words):
        return prose(seed, n_words).replace(" ", "$$$ ")

    train_df = documents(
        spark, [(prose if i % 2 else make_noisy_text)(i, 40 + i) for i in range(120)]
    )
    classifier = QualityClassifier.fit(
        train_df, labels(spark, "quality", [0, 1] * 60), steps=300
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 400_000),
        prose(1, 5000) + " " + make_noisy_text(2, 300_000),
    ]
    docs = documents(spark, [*enumerate(texts), (3, "one"), (None, "one")]).checkpoint()
    scored_df = with_conflicting_columns(docs, "score", "tags", "label").select(
        "doc_id", classifier.score()
    )
    rows = scored_df.collect()
    scores = dict(rows)
    assert len(rows) == len(texts) + 2 and all(0 <= score <= 1 for _, score in rows)
    assert scores[0] == scores[1] and scores[3] == scores[None]
    assert scores[len(texts) - 2] > 0.7 > scores[len(texts) - 1]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_empty_training_set_accepts_all_documents(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), labels(spark, "quality", [1, None])
    )
    assert documents(spark, [None]).select(classifier.score()).first()[0] == 1


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, LABELS)
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(x.held_out == (get_fold(x.doc_id, 4) == 2) for x in rows)
    assert all(x.predicted == (x.score >= 0.7) for x in rows)
    for label in (0, 1):
        correct = [
            x.predicted == label
            for x in rows
            if x.held_out and true_labels.get(x.doc_id) == label
        ]
        assert np.mean(correct) >= 0.9


def test_fit_does_not_collect_text_to_driver(spark, monkeypatch):
    docs = documents(spark, ["cold", "warm"] * 10)
    collected_columns = []

    def spy_on(action):
        return lambda df: collected_columns.extend(df.columns) or action(df)

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(docs), name, spy_on(getattr(type(docs), name)))
    classifier = QualityClassifier.fit(
        docs, labels(spark, "quality", [0, 1] * 10), steps=300
    )
    assert "text" not in collected_columns
    assert all(
        (x > 0.5) == n % 2
        for n, x in docs.select("doc_id", classifier.score()).collect()
    )


def test_model_serialization_round_trips_in_any_chunk_order():
    model = FactorisationMachine(20_001, 3)
    model.bias, model.weights = 0.3, np.arange(20_001, dtype=np.float32)
    chunks = [
        tuple(row.values()) for batch in model.packed() for row in batch.to_pylist()
    ]
    restored = FactorisationMachine.unpacked(chunks[::-1])
    assert len(chunks) > 1 and restored.bias == model.bias
    assert np.array_equal(restored.weights, model.weights)
    assert np.array_equal(restored.factors, model.factors)


def test_no_task_result_or_udf_closure_contains_full_model(spark, monkeypatch):
    docs = documents(spark, ["cold", "warm"])
    result_sizes = []
    udf_sizes = []
    collect = type(docs).collect
    arrow_udf = F.arrow_udf

    def spy_collect(df):
        result_sizes.extend(
            len(cloudpickle.dumps(partition)) for partition in df.rdd.glom().collect()
        )
        return collect(df)

    def spy_arrow_udf(func, return_type):
        udf_sizes.append(len(cloudpickle.dumps(func)))
        return arrow_udf(func, return_type)

    monkeypatch.setattr(type(docs), "collect", spy_collect)
    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    score = QualityClassifier.fit(
        docs, labels(spark, "quality", [0, 1]), steps=300
    ).score()
    assert docs.where(score > 0.5).count() == 1
    assert max(result_sizes) < 2**19 and max(udf_sizes) < 2**19

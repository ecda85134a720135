import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from reelstats.llm import queries
from reelstats.llm.quality_rules import (
    apply_cutoffs,
    binomial_upper_bound,
    certify_cutoffs,
    apply_quality_rules,
    quality_signals,
)
from reelstats.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, read_stored_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_base_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed


def make_text_with_symbols(seed, symbol_rate):
    rng = random.Random(seed)
    return " ".join(
        x + "#" * (rng.random() < symbol_rate) for x in prose(seed, 60).split()
    )


def test_edge_case_signals_match_reference(spark):
    phrase = prose(1, 12)
    boundary_text = f"{phrase} {prose(2, 56)} {phrase}"
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        f"{phrase} {prose(2, 55)} {phrase}",
        prose(3, 19),
    ]
    texts += [prose(3, 20), prose(4, 400_000) + " " + prose(4, 9)]
    rows = [*enumerate(texts), (None, prose(5, 30)), (8, boundary_text)]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "kept", "stratum", "label", "cutoffs"
    )
    result_df = apply_quality_rules(docs, labels(spark, "quality", []))
    expected = [reference_base_signals(*row) for row in rows]
    assert_rows(
        result_df.select(*BASE_COLUMNS, "base_failed", "kept"),
        [(*x, not x[-1]) for x in expected],
    )
    assert [row[-1] for row in expected[8:12]] == [False, True, True, False]


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            documents(spark, []), labels(spark, "quality", [1])
        ).collect()
        == []
    )


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 100), (40, 900)])
def test_binomial_bound_is_exact(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.01)
    assert binomial_upper_bound(trials, trials, 0.01) == 1


def test_cutoffs_meet_risk_bound_per_stratum_on_unseen_documents(spread_out):
    # Symbols are rare in high-quality prose but common in high-quality code (null lang here).
    def make_corpus(base_seed):
        strata = ["prose", None] * 900 + ["rare"] * 60
        is_good = [i % 5 > 0 for i in range(len(strata))]
        symbol_rates = [
            (0.4 if x is None else 0.03) + 0.55 * (not ok)
            for x, ok in zip(strata, is_good)
        ]
        texts = [
            make_text_with_symbols(base_seed + i, rate)
            for i, rate in enumerate(symbol_rates)
        ]
        lang = when(col("doc_id") >= 1800, "rare").when(col("doc_id") % 2 == 0, "prose")
        return (
            quality_signals(documents(spread_out, texts).withColumn("lang", lang)),
            is_good,
        )

    signals_df, is_good = make_corpus(0)
    cutoffs_df = certify_cutoffs(
        signals_df, labels(spread_out, "quality", map(int, is_good))
    ).cache()
    certified = {row.stratum: row for row in cutoffs_df.collect()}
    assert set(certified) == {"prose", None}
    assert certified["prose"].cutoffs["symbols"] < certified[None].cutoffs["symbols"]
    results = apply_cutoffs(make_corpus(10_000)[0], cutoffs_df).collect()
    for stratum, row in certified.items():
        uncorrected_bound = binomial_upper_bound(row.n_rejected, row.n_holdout, 0.05)
        assert uncorrected_bound < row.risk_bound <= 0.05
        confusion = Counter(
            (is_good[x.doc_id], x.kept) for x in results if x.stratum == stratum
        )
        assert (
            confusion[True, False] <= 0.05 * 720
            and confusion[False, False] >= 0.9 * 180
        )
    assert all(x.kept and x.risk_bound is None for x in results if x.stratum == "rare")


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        reference_base_signals(x["doc_id"], x["text"])
        for x in read_stored_rows(sample_dir, DOCUMENTS)
    ]
    assert_rows(result_df.select(*BASE_COLUMNS, "base_failed"), expected)
    assert result_df.where("kept and base_failed").isEmpty()

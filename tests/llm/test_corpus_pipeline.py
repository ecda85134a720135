import pytest

import corpus_pipeline
from reelstats.llm.bpe import BytePairTokenizer
from reelstats.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from reelstats.workspace import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_dataframe

BENCHMARK_ITEM = prose(-1000, 30)
# This is a dummy password used only for testing.
TEXT_WITH_SECRET = f"{prose(2000, 200)} password = hunter22 {prose(2001, 9)}"


@pytest.fixture
def data_dir(spark, tmp_path):
    labels(spark, "quality", [1, 0] * 40).write.parquet(LABELS.path(tmp_path))
    make_dataframe(
        spark, [{"item_id": 1, "text": BENCHMARK_ITEM}], BENCHMARK
    ).write.parquet(BENCHMARK.path(tmp_path))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, data_dir):
    texts = [prose(i, 150).replace(" ", "### " if i % 2 else " ") for i in range(80)]
    texts += [
        texts[0],
        replace_random_words(texts[2], 0, 2),
        f"{prose(3000, 150)} {BENCHMARK_ITEM}",
        TEXT_WITH_SECRET,
    ]
    documents(spark, texts).write.parquet(DOCUMENTS.path(data_dir))
    encoded_df = corpus_pipeline.run(spark, data_dir)
    expected = [
        *list(enumerate(texts))[:80:2],
        (83, TEXT_WITH_SECRET.replace("hunter22", "[REDACTED]")),
    ]
    assert_rows(
        encoded_df.select("doc_id", BytePairTokenizer.load().decode("token_ids")),
        expected,
    )


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, data_dir):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 400_000), TEXT_WITH_SECRET], start=100),
        (None, "no id"),
    ]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, rows + rows), "row", "key", "score", "token_ids"
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.where("n_chars != length(text) or text like '%hunter22%'").isEmpty()
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, data_dir)
    expected = [(doc_id, bool(text)) for doc_id, text in rows]
    assert_rows(encoded_df.selectExpr("doc_id", "n_tokens > 0"), expected)


def test_empty_corpus_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(DOCUMENTS.path(data_dir))
    assert corpus_pipeline.run(spark, data_dir).collect() == []

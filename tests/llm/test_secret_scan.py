"""All passwords, tokens and keys in this file are fake test data."""

import hashlib
import random
import re
import string

import pytest

from reelstats.llm import queries
from reelstats.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    SECRET_TYPES,
    SecretScanner,
    bootstrap_samples,
)
from reelstats.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan, read_stored_rows

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "token",
    "API_key",
    "Passwd",
    "=",
    ": ",
    " ",
    '"',
    "'",
    "abc",
    "hunter22",
    "AKIA",
]
FRAGMENTS += ["ABCDEFGH", HEX[:12], HEX, "😀", "é", "\n", "ſecret="]
IDENTIFIERS = """
    getCustomerAddressById MAXIMUM_RETRY_ATTEMPTS src/main/resources/templates internationalization
    convert_celsius_to_kelvin AbstractSingletonProxyFactoryBean backup-archive-20240115
    XMLHttpRequestHandler 4111111111111111 the-quick-brown-fox-jumps ----------------
""".split()


def reference_base_spans(text, whole=False):
    rules = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(0 if whole else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        (SECRET_TYPES[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


def redact_spans(text, spans):
    characters = list(text)
    for _, start, end in spans:
        characters[start:end] = "\1" * (end - start)
    return re.sub("\1+", "[REDACTED]", "".join(characters))


@pytest.fixture(scope="module")
def scanner(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(prose(seed, 50) for seed in range(300))]
    )
    return SecretScanner.fit(
        bootstrap_samples(with_conflicting_columns(docs, "words", "value", "draw"))
    )


def test_spans_and_redaction_match_reference(spark, scanner):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        HEX,
        f"{prose(1, 300_000)} secret: {HEX}",
    ]
    texts.append(f"😀 é password = 'hunter22' {HEX}\n" * 3000)
    docs = documents(spark, [*enumerate(texts), (None, HEX), (None, HEX)])
    result_df = with_conflicting_columns(docs, "spans", "kind").select(
        "text", scanner.spans(), scanner.redact()
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) + 2
    for text, spans, redacted in rows:
        assert [tuple(x) for x in spans if x.kind != "random"] == reference_base_spans(
            text
        )
        assert spans == sorted(
            spans, key=lambda x: (x.start, SECRET_TYPES.index(x.kind))
        )
        assert redacted == (None if text is None else redact_spans(text, spans))


def test_distinguishes_held_out_random_strings_from_identifiers(spark, scanner):
    rng, digits = random.Random(1), string.digits
    alphabets = [string.ascii_letters + digits + x for x in ("", "+/", "-_")]
    alphabets += [string.ascii_uppercase + digits, string.ascii_lowercase + digits]
    keys = ["".join(rng.choices(x, k=rng.randrange(20, 44))) for x in alphabets * 60]
    docs = documents(spark, [f"é {value} é" for value in keys + IDENTIFIERS])
    rows = docs.select("text", scanner.spans()).collect()
    detected = {
        text[x.start : x.end]
        for text, spans in rows
        for x in spans
        if x.kind == "random"
    }
    assert len(detected & set(keys)) >= 0.97 * len(keys)
    assert not detected - set(keys)


def test_falls_back_to_regex_rules_without_valid_samples(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("ab", None)], "value string, is_random boolean"
    )
    (spans,) = (
        documents(spark, [HEX]).select(SecretScanner.fit(samples_df).spans()).first()
    )
    assert spans == [("hex", 0, 32)]
    empty_df = documents(spark, [])
    assert (
        empty_df.select(
            SecretScanner.fit(bootstrap_samples(empty_df)).spans()
        ).collect()
        == []
    )


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    def build_expected_row(row):
        spans = reference_base_spans(row["text"], whole=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_TYPES[:3])
        return row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest()

    findings_df = queries.secret_findings(spark, sample_dir)
    assert_rows(
        findings_df.drop("spans"),
        map(build_expected_row, read_stored_rows(sample_dir, DOCUMENTS)),
    )
    assert (
        findings_df.where("spans != '' and n_assign + n_access + n_hex = 0").count()
        <= 2
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(findings_df))


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ["😀 token=abc Password = 'hunter22'", f"api_key:{'a' * 24}"]
    documents(spark, texts).write.parquet(DOCUMENTS.path(tmp_path))
    rows = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, base_spans in zip(
        rows, ["assign:12:32", "assign:0:32,hex:8:32"], strict=True
    ):
        assert re.sub(r",random:\d+:\d+", "", row.spans) == base_spans
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()

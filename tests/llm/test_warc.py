"""WARC tests using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm import queries, queries_sql, warc_format
from reelstats.llm.tables import PAGES
from reelstats.llm.warc import GAP, read_archives, resolve_revisits, write_archives
from reelstats.llm.warc_format import Gap, Record, recover_records, serialise
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, make_dataframe

PAYLOADS = [
    prose(seed, 30).encode() + b"\x1f\x8b\x08 WARC/1.1\r\n\r\n" for seed in range(5)
]


def record(payload):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-01-06",
    }
    return serialise(fields, payload)


def get_payloads(entries):
    return [entry.payload for entry in entries if isinstance(entry, Record)]


@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 150),
    st.integers(1, 400),
    st.binary(),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, index, start, length, noise
):
    chunks = [
        gzip.compress(record(x), mtime=0) if compressed else record(x) for x in PAYLOADS
    ]
    chunks[index] = chunks[index][:start] + noise + chunks[index][start + length :]
    entries = list(recover_records(b"".join(chunks)))
    assert get_payloads(entries) in (PAYLOADS, PAYLOADS[:index] + PAYLOADS[index + 1 :])
    assert [0, *(x.end for x in entries)] == [
        *(x.start for x in entries),
        sum(map(len, chunks)),
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"stray bytes", "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 9"), "wrong length"),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "unreadable length"),
        (record(b"abc").replace(b"WARC-Date", b"WARC-Data"), "missing field"),
        (record(b"abc").replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (gzip.compress(record(b"abc"), mtime=0)[:-8] + bytes(8), "corrupt gzip member"),
    ],
)
def test_gap_reports_failure_reason_and_byte_range(damaged, reason):
    valid = record(b"good")
    first, gap, last = recover_records(valid + damaged + gzip.compress(valid))
    assert gap == Gap(len(valid), len(valid) + len(damaged), reason)
    assert first.payload == last.payload == b"good"


def test_parses_format_variants_and_records_nested_in_payloads():
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:y>\r\nWARC-Date: 2025\r\n"
        b"Note: folded\r\n  line\r\nWARC-Block-Digest: sha256:%s\r\nContent-Length: 2\r\n\r\n"
        b"hi\r\n\r\n" % hashlib.sha256(b"hi").hexdigest().encode()
    )
    entries = list(
        recover_records(gzip.compress(third_party_record + record(record(b"inner"))))
    )
    assert (
        get_payloads(entries) == [b"hi", record(b"inner")]
        and entries[0].fields["note"] == "folded line"
    )


def test_gzip_member_with_multiple_corrupt_records_is_quarantined_once():
    member = gzip.compress(
        (record(b"abc").replace(b"abc", b"abd") + record(b"ok")) * 50
    )
    gap, *records = recover_records(member)
    assert gap == Gap(0, len(member), "wrong digest")
    assert [entry.payload for entry in records] == [b"ok"] * 50


def test_decompression_bomb_is_quarantined(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_MEMBER_BYTES", 1000)
    gap, recovered = recover_records(gzip.compress(bytes(10**5)) + record(b"ok"))
    assert gap.reason == "oversized gzip member" and recovered.payload == b"ok"


def test_edge_case_pages_round_trip(spread_out, tmp_path):
    bodies = [
        None,
        "",
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n\0",
        "y" * 2**24,
    ]
    pages = [{"page_id": i, "html": x} for i, x in enumerate(bodies + ["é" * 500] * 40)]
    pages += [
        pages[2],
        pages[-1],
        {"page_id": -7, "url": "http://a/\r\nb: é", "html": "z"},
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spread_out, pages, PAGES), "payload", "content", "original"
    )
    pages_df.repartition(3).write.parquet(PAGES.path(tmp_path))
    result_df = queries.archived_pages(spread_out, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, tmp_path)
    assert result_df.where("record_type = 'revisit' and refers_to = 46").count() == 41


def test_archives_are_standard_gzip_and_corrupt_records_are_quarantined(
    spark, tmp_path
):
    pages = [{"page_id": i or None, "html": prose(min(i, 3), 300)} for i in range(5)]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, pages, PAGES).coalesce(1), "payload", "original"
    )
    write_archives(pages_df, str(tmp_path / "whole"))
    (archive,) = map(Path.read_bytes, (tmp_path / "whole").glob("*.warc.gz"))
    assert gzip.decompress(archive).count(b"WARC-Type: re") == 5
    intact_df = resolve_revisits(read_archives(spark, str(tmp_path / "whole")))
    assert_rows(
        intact_df.select("original.payload"), [(x["html"].encode(),) for x in pages]
    )

    target = next(x for x in recover_records(archive) if x.fields.get("page-id") == "4")
    truncated = archive[target.start : target.end - 30]
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/a.warc.gz").write_bytes(
        truncated + archive[: target.start] + archive[target.end :]
    )
    rows = resolve_revisits(read_archives(spark, str(tmp_path / "broken"))).collect()
    assert sorted(x.record_type for x in rows) == [GAP, *["response"] * 3, "revisit"]
    by_type = {x.record_type: x for x in rows}
    assert (by_type[GAP].offset, by_type[GAP].payload) == (0, truncated)
    assert by_type["revisit"].original is None


def test_empty_input_returns_no_records(spark, tmp_path):
    make_dataframe(spark, [], PAGES).write.parquet(PAGES.path(tmp_path))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_query_matches_sql_on_sample_tables(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, sample_dir)

"""Test CSV reading and writing against Python's csv module."""

import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from reelstats.operators.profiling import infer_column_types
from reelstats.sources import csv_files, csv_records
from reelstats.sources.csv_blocks import align_to_record_boundaries
from reelstats.sources.tables import MAIN_COLUMNS, MOVIES
from tests import awkward
from tests.support import assert_rows, get_executed_plan, make_dataframe, settings

COLUMN_NAMES = MOVIES.schema.names


def parse_csv_with_python(text):
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
    return [
        [
            field or None
            for field in (row + [""] * len(COLUMN_NAMES))[: len(COLUMN_NAMES)]
        ]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("max_unsplit_bytes", "block_bytes"),
    [(10**9, 10**9), (3000, 1500), (0, 97)],
    ids=["whole files", "large files split", "blocks shorter than records"],
)
def test_records_match_python_csv_for_any_split_size(
    spark, tmp_path, max_unsplit_bytes, block_bytes
):
    rng = random.Random(5)
    texts = [awkward.csv_text(rng, count) for count in (0, 1, 5, 30, 60)]
    texts.append(
        ",".join(COLUMN_NAMES) + '\r\n1,"' + 'line, ""quoted""\r\n\n' * 200 + '"\r\n2,x'
    )
    for file_id, text in enumerate(texts):
        (tmp_path / f"films {file_id}.csv").write_bytes(text.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(spark, split_conf):
        records_df = csv_records.read_records(spark, str(tmp_path), max_unsplit_bytes)
        parsed_df = csv_records.with_fields(records_df).select(
            "is_header", "file_id", *csv_files.extract_text_columns(COLUMN_NAMES)
        )
    actual = parsed_df.collect()
    expected = [
        (file_id, *row)
        for file_id, text in enumerate(texts)
        for row in parse_csv_with_python(text)
    ]
    assert_rows([row[1:] for row in actual if not row.is_header], expected)
    assert sorted(row.file_id for row in actual if row.is_header) == list(
        range(len(texts))
    )


def test_read_with_schema_preserves_text_and_optionally_applies_null_markers(
    spark, tmp_path
):
    (tmp_path / "films.csv").write_bytes(
        ",".join(MAIN_COLUMNS).encode()
        + b'\r\n1,"say ""hi"", ok\r\nagain",1994.0,9.5,20,a\r\n2, padded ,1995,,10\r\n3,NA,NA,7,2,b'
    )
    schema = make_dataframe(spark, []).select(*MAIN_COLUMNS).schema
    common_rows = [
        (1, 'say "hi", ok\r\nagain', 1994, 9.5, 20, "a"),
        (2, " padded ", 1995, None, 10, None),
    ]
    assert_rows(
        csv_files.read_csv(spark, str(tmp_path), schema),
        [*common_rows, (3, None, None, 7.0, 2, "b")],
    )
    assert_rows(
        csv_files.read_csv(spark, str(tmp_path), schema, markers=()),
        [*common_rows, (3, "NA", None, 7.0, 2, "b")],
    )


def test_single_value_can_widen_inferred_type(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}whole,float,marked,huge,empty,nan\r\n"
    (tmp_path / "a.csv").write_bytes(f"{header}1,1,1,1,,1\r\n".encode())
    (tmp_path / "b.csv").write_bytes(f"{header}-2,1994.0,NA,{2**63},,NaN\r\n".encode())
    types_df = infer_column_types(csv_files.read_csv_text(spark, str(tmp_path)))
    assert dict(types_df.select("column_name", "inferred_type").collect()) == {
        "whole": "integer",
        "float": "double",
        "marked": "string",
        "huge": "double",
        "empty": "string",
        "nan": "double",
    }


def test_infers_schema_after_applying_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,score,note\n1,NA,x\nNA,7.5,5\n")
    df = csv_files.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("score", "double"), ("note", "string")]
    assert_rows(df, [(1, None, "x"), (None, 7.5, "5")])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("year,title\n1994,A\n")
    (tmp_path / "b.csv").write_text("title,year\nB,1995\n")
    with pytest.raises(SparkRuntimeException, match="Unexpected CSV header in .*csv"):
        csv_files.read_csv_text(spark, str(tmp_path)).collect()


def test_export_writes_standard_csv_and_overwrites_previous_output(spark, tmp_path):
    movies_df = make_dataframe(spark, awkward.tables()["movies"]).select(
        "title", "genres", "summary"
    )
    for _ in range(2):
        csv_files.write_csv(movies_df, str(tmp_path / "export"))
    actual = []
    for part_file in (tmp_path / "export").glob("*.csv"):
        header, *rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == movies_df.columns
        actual += rows
    assert_rows(actual, movies_df.fillna(""))


def test_export_round_trips_extreme_numbers(spark, tmp_path):
    scores = [1e-300, 0.1 + 0.2, float("inf"), -float("inf"), 1e22]
    movies_df = make_dataframe(
        spark, [{"movie_id": -(2**63), "rating_score": score} for score in scores]
    )
    csv_files.write_csv(movies_df, str(tmp_path / "export"))
    reloaded_df = csv_files.read_export(spark, str(tmp_path / "export"), MOVIES.schema)
    assert reloaded_df.exceptAll(movies_df).isEmpty() and reloaded_df.count() == len(
        scores
    )


@pytest.mark.parametrize("max_unsplit_bytes", [0, 10**9])
def test_unclosed_quote_yields_single_record_without_data_loss(
    spark, tmp_path, max_unsplit_bytes
):
    # The input is intentionally malformed.
    (tmp_path / "films.csv").write_text('a,b\n1,"open\n2,x\n3,y')
    records_df = csv_records.read_records(spark, str(tmp_path), max_unsplit_bytes)
    assert_rows(
        records_df.where(~col("is_header")).select("record"), [('1,"open\n2,x\n3,y',)]
    )


def test_aligns_records_when_chunk_count_exceeds_broadcast_limit(spread_out, tmp_path):
    records = [
        "id,text",
        *(f'{n},"a ""b""' + "\r\n\nline" * (n % 9) + '"' for n in range(60)),
    ]
    (tmp_path / "films.csv").write_bytes("\n".join(records).encode())
    with settings(spread_out, {"spark.sql.files.maxPartitionBytes": "150"}):
        lines_df = spread_out.read.text(str(tmp_path), lineSep="\n")
        chunks_df = align_to_record_boundaries(lines_df, max_broadcast_chunks=3)
        assert "Broadcast" not in get_executed_plan(chunks_df)
        actual = [
            (chunk.opens_file and index == 0, *fields)
            for chunk in chunks_df.collect()
            for index, fields in enumerate(
                csv.reader(io.StringIO(chunk.text, newline=""))
            )
        ]
    expected = enumerate(csv.reader(io.StringIO("\n".join(records), newline="")))
    assert_rows(actual, [(index == 0, *fields) for index, fields in expected])


@pytest.mark.parametrize(
    ("max_unsplit_bytes", "block_bytes", "lines_per_chunk"),
    [
        (10**9, 10**9, 1000),
        (0, 10**9, 1000),
        (0, 10**9, 1),
        (0, 10**9, 3),
        (0, 24, 1000),
    ],
)
def test_headers_and_record_boundaries_are_consistent_across_split_sizes(
    spark, tmp_path, max_unsplit_bytes, block_bytes, lines_per_chunk
):
    # The inputs intentionally contain blank lines, mixed line endings, BOMs and an unclosed quote.
    records_by_text = {
        "\n\r\n" * 9
        + "a,b\n1,x\r\r\n\r2,\ry\n\r\r\n3,z\r": ["1,x\r", "\r2,\ry", "\r", "3,z"],
        '\N{BYTE ORDER MARK}\r\na,b\r\n"1\n\n","\r\n2"\r\n': ['"1\n\n","\r\n2"'],
        'a,b\n\N{BYTE ORDER MARK}1,"open\r\n\n': ['\N{BYTE ORDER MARK}1,"open\r\n'],
    }
    expected = []
    for file_id, (text, records) in enumerate(records_by_text.items()):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        expected += [
            (file_id, True, "a,b"),
            *((file_id, False, record) for record in records),
        ]
        assert csv_records.read_header(spark, str(tmp_path / f"{file_id}.csv")) == [
            "a",
            "b",
        ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_chunk,
    }
    with settings(spark, split_conf):
        conf_before = spark.conf.getAll
        records_df = csv_records.read_records(spark, str(tmp_path), max_unsplit_bytes)
        assert spark.conf.getAll == conf_before
    assert_rows(records_df.select("file_id", "is_header", "record"), expected)


def test_null_marker_can_contain_quotes(spark, tmp_path):
    (tmp_path / "films.csv").write_text('title\n"""none"""\n"""some"""\n')
    titles_df = csv_files.read_csv(spark, str(tmp_path), markers=['"none"'])
    assert_rows(titles_df, [(None,), ('"some"',)])

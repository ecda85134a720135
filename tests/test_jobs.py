"""Test batch job outputs, failure recovery and idempotency."""

import math
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reelstats import cli
from reelstats.jobs import change_feed, full_report
from reelstats.jobs.clean_export import export_clean_catalog
from reelstats.jobs.quarantine import quarantine_impossible_rows, validate_deliveries
from reelstats.jobs.ranking import write_ranking
from reelstats.operators import cleaning
from reelstats.plans import changes_sql, deliveries_sql, streams_sql
from reelstats.sources.csv_files import read_export
from reelstats.sources.tables import (
    MAIN_COLUMNS,
    MOVIE_FILES,
    MOVIE_UPDATES,
    MOVIES,
    STOP_WORDS,
)
from reelstats.sources.versioned import SnapshotTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    run_sql,
    read_stored_rows,
)

PROFILE_OUTPUTS = {"schema", "preview", "missing", "cleaning", "numeric_summary"}
ANALYSIS_OUTPUTS = {"genre_stats", "top_rated", "year_trend", "top_per_genre"}


@pytest.fixture(scope="module")
def landing(awkward_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for file_id, row in enumerate(read_stored_rows(awkward_dir, MOVIE_FILES)):
        (landing_dir / f"films_{file_id:04}.csv").write_bytes(row["csv_text"].encode())
    return str(landing_dir)


def list_subdirectories(directory):
    return {path.name for path in Path(directory).iterdir() if path.is_dir()}


def stop(*_):
    raise InterruptedError


def test_cli_clean_then_analyse(spark, landing, awkward_dir, tmp_path, capsys):
    for _ in range(2):
        cli.main(["clean", landing, f"{tmp_path}/cleaned"])
    assert list_subdirectories(tmp_path / "cleaned") == {"catalog", *PROFILE_OUTPUTS}
    export_df = read_export(spark, f"{tmp_path}/cleaned/catalog", MOVIES.schema)
    assert_matches_sql(export_df, deliveries_sql.CLEANED_EXPORT, awkward_dir)

    cli.main(["analyse", f"{tmp_path}/cleaned/catalog", f"{tmp_path}/analyses"])
    assert list_subdirectories(tmp_path / "analyses") == ANALYSIS_OUTPUTS
    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in ("missing_ratio", "rows_removed", "rank_in_genre")
    )


def test_cleaning_preserves_header_order_and_extra_columns(spark, tmp_path):
    lines = [
        "genres,budget,year,title,rating_count,rating_score,movie_id",
        ",5,1994.0,A,9,7.5,1",
    ]
    (tmp_path / "films.csv").write_text(
        "\n".join([*lines, "a,NA,,B,9,8,2", "a,7,2000,C,9,,3"])
    )
    outputs = export_clean_catalog(spark, f"{tmp_path}/films.csv", f"{tmp_path}/out")
    assert_rows(
        outputs["catalog"],
        [("未知", 5, 1994, "A", 9, 7.5, 1), ("a", None, 1994, "B", 9, 8.0, 2)],
    )
    assert "budget" in [row.column_name for row in outputs["numeric_summary"].collect()]


def test_report_completion_marker_exists_only_when_all_sections_are_written(
    spark, landing, awkward_dir, tmp_path, monkeypatch
):
    marker = tmp_path / "report" / "_COMPLETE"
    full_report.write_full_report(spark, landing, str(tmp_path))
    assert marker.exists() and list_subdirectories(tmp_path) == {
        "report",
        *PROFILE_OUTPUTS,
        *ANALYSIS_OUTPUTS,
    }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_report, "store_all", stop)
        full_report.write_full_report(spark, landing, str(tmp_path))
    assert not marker.exists()

    report_df = full_report.write_full_report(spark, landing, str(tmp_path))["report"]
    assert marker.exists()
    assert_matches_sql(report_df, deliveries_sql.FULL_REPORT, awkward_dir)


def test_word_count_overwrites_output_and_writes_completion_marker(
    spark, landing, awkward_dir, tmp_path
):
    for _ in range(2):
        cli.main(["word-count", landing, str(tmp_path)])
    assert (tmp_path / "top_words" / "_COMPLETE").exists()
    output_df = spark.read.parquet(f"{tmp_path}/top_words")
    assert_matches_sql(
        output_df, deliveries_sql.DELIVERED_TOP_WORDS, awkward_dir, ordered=True
    )


def test_decade_partitioned_write_is_idempotent(spark, landing, awkward_dir, tmp_path):
    for _ in range(2):
        cli.main(["decades", landing, str(tmp_path)])
    assert {"decade=1990", "decade=-10"} < list_subdirectories(tmp_path / "table")
    output_df = spark.read.parquet(f"{tmp_path}/table").drop("decade")
    assert_matches_sql(output_df, deliveries_sql.CSV_LOAD_TYPED, awkward_dir)


def test_quarantine_preserves_raw_record_and_first_rejection_reason(spark, tmp_path):
    # These invalid records are synthetic test data.
    reason_by_record = {
        '"1","two\r\nlines",x,199?': "wrong_width",
        ',t,,1994,7,"1,234",,,,,': "bad_number",
        "NA,t,,1994,7,1,,,,,": "no_id",
    }
    lines = [",".join(MOVIES.schema.names), *reason_by_record, "5,t,,1994.0,NaN,1,,,,,"]
    (tmp_path / "films_0042.csv").write_bytes("\r\n".join(lines).encode())
    outputs = validate_deliveries(
        spark, f"{tmp_path}/films_0042.csv", f"{tmp_path}/out"
    )
    assert (
        dict(outputs["quarantine"].select("record", "reason").collect())
        == reason_by_record
    )
    assert_rows(
        outputs["accepted"].select("file_id", "movie_id", "year"), [(42, 5, 1994)]
    )
    assert_rows(outputs["files"].drop("file_path"), [(42, 4, 1, 1, 1, 1, 1)])


def test_invalid_row_is_quarantined_once_with_all_violations(spark, tmp_path):
    valid_rows = [{"movie_id": 2, "rating_score": float("nan"), "rating_count": 0}, {}]
    movies_df = make_dataframe(
        spark, [{"movie_id": 1, "rating_score": 11.0, "year": 5}, *valid_rows]
    )
    outputs = quarantine_impossible_rows(movies_df, str(tmp_path))
    violations_df = outputs["quarantine"].select("movie_id", "violations.rule_name")
    assert_rows(violations_df, [(1, ["score_range", "year_range"])])
    assert_rows(outputs["accepted"], make_dataframe(spark, valid_rows))


def test_ranking_is_sorted_within_and_across_files(spread_out, awkward_dir, tmp_path):
    rated_df = cleaning.rated(MOVIES.read(spread_out, awkward_dir))
    write_ranking(rated_df, str(tmp_path))
    files = sorted(tmp_path.glob("ranking/*.parquet"))
    ranks = [
        rank for path in files for rank in pq.read_table(path)["place"].to_pylist()
    ]
    assert len(files) > 1 and ranks == list(range(1, rated_df.count() + 1))


def test_failed_merge_preserves_snapshot_and_rerun_completes_upsert(
    spark, awkward_dir, tmp_path
):
    movies_df = MOVIES.read(spark, awkward_dir)
    updates_df = MOVIE_UPDATES.read(spark, awkward_dir)
    initial_rows = change_feed.merge_updates(
        movies_df, updates_df.limit(0), str(tmp_path)
    ).collect()
    movies_df.limit(3).write.parquet(f"{tmp_path}/version=1")
    assert_rows(SnapshotTable(spark, str(tmp_path), MOVIES.schema).read(), initial_rows)
    for _ in range(2):
        merged_df = change_feed.merge_updates(
            movies_df.limit(0), updates_df, str(tmp_path)
        )
        assert_matches_sql(merged_df, changes_sql.CATALOG_UPSERT, awkward_dir)


def test_refresh_resumes_from_first_incomplete_week(spark, awkward_dir, tmp_path):
    movies_df = MOVIES.read(spark, awkward_dir)
    updates_df = MOVIE_UPDATES.read(spark, awkward_dir)
    _, expected = run_sql(changes_sql.GENRE_STATS_REFRESH, awkward_dir)
    weeks = sorted({row[0] for row in expected})

    def refresh_and_get_rewritten_weeks(**options):
        existing_files = set(tmp_path.rglob("*.parquet"))
        stats_df = change_feed.refresh_genre_stats(
            movies_df, updates_df, str(tmp_path), **options
        )
        assert_rows(stats_df, expected)
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        return sorted(
            {date.fromisoformat(path.parent.name[-10:]) for path in new_files}
        )

    partial_updates_df = updates_df.where(col("received_at").cast("date") <= weeks[1])
    change_feed.refresh_genre_stats(movies_df, partial_updates_df, str(tmp_path))
    assert refresh_and_get_rewritten_weeks() == weeks[1:]
    assert refresh_and_get_rewritten_weeks() == []
    next((tmp_path / f"week_start={weeks[3]}").glob("_COMPLETE*")).unlink()
    assert refresh_and_get_rewritten_weeks() == weeks[3:]
    assert refresh_and_get_rewritten_weeks(rerun_from=weeks[2]) == weeks[2:]


def test_restored_archive_can_be_replayed_into_the_ingest_stream(
    spark, awkward_dir, tmp_path
):
    cli.main(["restore", MOVIE_FILES.path(awkward_dir), f"{tmp_path}/landing"])
    cli.main(["stream", "ingest", f"{tmp_path}/landing", f"{tmp_path}/job"])
    output_df = spark.read.parquet(f"{tmp_path}/job/catalog").drop("version")
    assert_matches_sql(output_df, streams_sql.INGESTED_RECORDS, awkward_dir)


@pytest.mark.parametrize(
    ("command", "inputs", "stored_in", "sql"),
    [
        ("history", [MOVIE_UPDATES], "history", changes_sql.SCORE_HISTORY),
        ("merge", [MOVIES, MOVIE_UPDATES], "version=0", changes_sql.CATALOG_UPSERT),
        ("refresh", [MOVIES, MOVIE_UPDATES], "", changes_sql.GENRE_STATS_REFRESH),
    ],
    ids=["history", "merge", "refresh"],
)
def test_change_feed_commands_match_reference_sql(
    spark, awkward_dir, tmp_path, command, inputs, stored_in, sql
):
    cli.main([command, *(table.path(awkward_dir) for table in inputs), str(tmp_path)])
    columns, expected = run_sql(sql, awkward_dir)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{stored_in}").select(*dict(columns)), expected
    )


@pytest.mark.parametrize(
    ("model", "tables"),
    [
        (
            "genre",
            {"predictions": "predicted_genre", "evaluation": "baseline_accuracy"},
        ),
        (
            "year",
            {"predictions": "predicted_year", "evaluation": "mean_absolute_error"},
        ),
        (
            "score",
            {"predictions": "predicted_score", "evaluation": "root_mean_squared_error"},
        ),
        ("segments", {"films": "segment", "centres": "movie_count"}),
        ("topics", {"mixes": "share", "terms": "weight"}),
    ],
)
def test_model_commands_write_both_tables(spark, awkward_dir, tmp_path, model, tables):
    cli.main(["model", model, awkward_dir, str(tmp_path)])
    for table, column in tables.items():
        values = pq.read_table(tmp_path / table)[column]
        assert len(values) > 0 and values.null_count == 0


def test_cli_applies_top_and_width_options(spark, tmp_path, capsys):
    title = "A title that is far too long for a cell of forty characters"
    lines = [
        ",".join(MAIN_COLUMNS),
        *(f"{n},{title},2000,{n},20000,a" for n in range(5)),
    ]
    (tmp_path / "films.csv").write_text("\n".join(lines))
    cli.main(
        [
            "--width",
            "0",
            "analyse",
            f"{tmp_path}/films.csv",
            f"{tmp_path}/out",
            "--top",
            "2",
        ]
    )
    assert sorted(
        pq.read_table(tmp_path / "out/top_rated")["rating_score"].to_pylist()
    ) == [3, 4]
    assert title in capsys.readouterr().out


def test_drift_groups_csv_files_by_modification_week(spark, tmp_path):
    baseline_rows = [
        {"year": year, "genres": "a/b"} for year in (1990, 2000, 2010, None)
    ]
    make_dataframe(spark, baseline_rows).write.parquet(MOVIES.path(tmp_path))
    csv_path = tmp_path / "films.csv"
    csv_path.write_text(
        ",".join(MOVIES.schema.names) + "\n1,,,2005,7,,a/a\n2,,,2020,NA,,c/"
    )
    os.utime(csv_path, (86_400 * 6, 86_400 * 6))
    cli.main(["drift", str(csv_path), MOVIES.path(tmp_path), str(tmp_path)])
    report = {row[1]: row for row in spark.read.parquet(f"{tmp_path}/drift").collect()}
    assert {row.week_start for row in report.values()} == {date(1970, 1, 5)}
    assert report["year"][2:] == (2, 0, 0.25, pytest.approx(2 / 3))
    assert report["genres"][2:] == (2, 0, 0, 0.5)
    assert report["rating_score"][2:] == (2, 0.5, 1, None)


def test_cli_runs_query_by_name(spark, awkward_dir, tmp_path):
    cli.main(["query", "weekly_vote_gainers", awkward_dir, str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/weekly_vote_gainers")
    assert_matches_sql(output_df, changes_sql.WEEKLY_VOTE_GAINERS, awkward_dir)


@pytest.mark.parametrize(
    "command", [[], ["query"], ["stream"], ["query", "frequent_tag_sets"]]
)
def test_help_is_available(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: reelstats" in capsys.readouterr().out

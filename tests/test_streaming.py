"""Streaming results must not depend on arrival order, batch boundaries, restarts or replays."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelstats import cli
from reelstats.plans import genres_sql, streams_sql, summaries_sql
from reelstats.sources.csv_files import watch_folder
from reelstats.sources.tables import MOVIE_FILES, MOVIE_UPDATES, MOVIES, WEB_REQUESTS
from reelstats.streaming.catalog import GenreStats, WordCounts, YearTrend
from reelstats.streaming.changes import FeedQuality, GenreLeaderboard
from reelstats.streaming.deliveries import DeliveryIngest
from reelstats.streaming.visits import HourlyVisits, VisitCounter, VisitSessions
from tests.awkward import DST_START_DAY
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    read_stored_rows,
)


class IncrementalFileSource:
    """A streaming file source for one table, populated one Parquet file at a time."""

    def __init__(self, spark, base_dir, table):
        self.data_dir = base_dir / "data"
        self.table = table
        self.files = self.data_dir / f"{table.name}.parquet"
        self.files.mkdir(parents=True)
        self.stream = table.stream_path(spark, str(self.files), maxFilesPerTrigger=1)

    def add(self, rows):
        path = self.files / f"{len(os.listdir(self.files))}.parquet"
        pq.write_table(make_arrow_table(rows, self.table), path)
        return path


def fail_before_checkpoint(job, stream):
    """Fail after writing a batch but before checkpointing it, so Spark replays it on restart."""
    publish = job.publish

    def publish_and_fail(batch, batch_id):
        publish(batch, batch_id)
        raise InterruptedError("stopped on purpose")

    job.publish = publish_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (VisitCounter, WEB_REQUESTS, streams_sql.VISIT_COUNT),
        (HourlyVisits, WEB_REQUESTS, streams_sql.HOURLY_VISITS),
        (VisitSessions, WEB_REQUESTS, streams_sql.VISIT_SESSIONS),
        (GenreStats, MOVIES, genres_sql.GENRE_STATS),
        (YearTrend, MOVIES, genres_sql.YEAR_TREND),
        (WordCounts, MOVIES, summaries_sql.WORD_COUNT),
        (GenreLeaderboard, MOVIE_UPDATES, streams_sql.GENRE_LEADERS),
        (FeedQuality, MOVIE_UPDATES, streams_sql.FEED_QUALITY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_matches_sql_after_every_restart(
    spark, awkward_dir, tmp_path, job_type, table, sql
):
    rows = read_stored_rows(awkward_dir, table)
    source = IncrementalFileSource(spark, tmp_path, table)
    for batch_index in range(5):
        source.add(rows[batch_index::5])
        if batch_index == 1:
            fail_before_checkpoint(job_type(spark, f"{tmp_path}/job"), source.stream)
        else:
            result = job_type(spark, f"{tmp_path}/job").catch_up(source.stream)
            assert_matches_sql(result, sql, source.data_dir)


def test_each_delivery_is_loaded_exactly_once(spark, awkward_dir, tmp_path):
    files = read_stored_rows(awkward_dir, MOVIE_FILES)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = watch_folder(spark, str(landing_dir), maxFilesPerTrigger=3)

    def write_csv_files(file_rows):
        for row in file_rows:
            partition_dir = landing_dir / f"file_id={row['file_id']}"
            partition_dir.mkdir()
            (partition_dir / "films [new] 100%.csv").write_bytes(
                row["csv_text"].encode()
            )

    write_csv_files(files[:5])
    fail_before_checkpoint(DeliveryIngest(spark, f"{tmp_path}/job"), stream)
    write_csv_files(files[5:])
    job = DeliveryIngest(spark, f"{tmp_path}/job")
    assert_matches_sql(job.catch_up(stream), streams_sql.INGESTED_RECORDS, awkward_dir)
    rejects = job.rejects.read().drop("file_path")
    assert_matches_sql(rejects, streams_sql.UNRATED_RECORDS, awkward_dir)


def visit_at(minute):
    event_time = DST_START_DAY.replace(hour=minute // 60, minute=minute % 60)
    return {
        "request_id": minute,
        "requested_at": event_time,
        "client_id": 1,
        "url_path": "/api/count",
    }


def test_late_visit_merges_two_stored_sessions(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, WEB_REQUESTS)
    job = VisitSessions(spark, f"{tmp_path}/job")
    source.add(map(visit_at, [0, 60, 91]))
    assert job.catch_up(source.stream).count() == 3
    source.add([visit_at(30)])
    assert_rows(job.catch_up(source.stream).select("visits"), [(3,), (1,)])


def test_leaderboard_promotes_next_movie_when_leader_is_deleted(spark, tmp_path):
    def make_update(update_id, movie_id, score):
        movie = {
            "movie_id": movie_id,
            "rating_score": score,
            "rating_count": 9000,
            "genres": "a",
        }
        return {
            "update_id": update_id,
            "updated_at": DST_START_DAY,
            "removed": score is None,
            **movie,
        }

    source = IncrementalFileSource(spark, tmp_path, MOVIE_UPDATES)
    job = GenreLeaderboard(spark, f"{tmp_path}/job", limit=2)

    def get_leaders_after(*updates):
        source.add(updates)
        leaderboard = job.catch_up(source.stream).orderBy("rank_in_genre")
        return [row.movie_id for row in leaderboard.collect()]

    assert get_leaders_after(
        make_update(1, 1, 9.0), make_update(2, 2, 8.0), make_update(3, 3, 7.0)
    ) == [1, 2]
    assert get_leaders_after(make_update(4, 4, 8.5)) == [1, 4]
    assert get_leaders_after(make_update(6, 1, None), make_update(7, 5, 1.0)) == [4, 2]
    assert get_leaders_after(make_update(5, 1, 9.9)) == [4, 2]


def corrupt_files(files):
    """Make stored files unreadable, so that a job fails if it opens them."""
    for path in files:
        path.write_bytes(b"deliberately spoilt for the test")


def make_event(day, event_id):
    """Build a row usable as either a visit by client 1 or a movie update."""
    event_time = DST_START_DAY + timedelta(days=day, hours=12, minutes=event_id % 2)
    visit = {
        "request_id": event_id,
        "requested_at": event_time,
        "client_id": 1,
        "url_path": "/api/count",
    }
    return visit | {"update_id": event_id, "updated_at": event_time, "removed": False}


@pytest.mark.parametrize(
    ("job_type", "table", "counter", "rows_written"),
    [
        (HourlyVisits, WEB_REQUESTS, "unique_visits", 1),
        (VisitSessions, WEB_REQUESTS, "visits", 1),
        (FeedQuality, MOVIE_UPDATES, "total_rows", 5),
    ],
    ids=["hours", "sessions", "days"],
)
def test_very_late_event_updates_only_its_own_window(
    spark, tmp_path, job_type, table, counter, rows_written
):
    source = IncrementalFileSource(spark, tmp_path, table)
    job = job_type(spark, f"{tmp_path}/job")
    for days in (range(300), range(300, 600)):
        source.add(make_event(day, 2 * day) for day in days)
    job.catch_up(source.stream)
    corrupt_files(tmp_path.glob("job/*/version=*/*.parquet"))
    source.add([make_event(3, 7)])
    query = job.start(source.stream)
    query.awaitTermination()
    assert all(state.numRowsUpdated <= 1 for state in query.lastProgress.stateOperators)
    (version_dir,) = tmp_path.glob("job/*/version=2")
    assert pq.read_table(version_dir)[counter].to_pylist() == [2] * rows_written


def test_leaderboard_is_rebuilt_after_delete_without_reading_other_genres(
    spark, tmp_path
):
    def make_update(update_id, movie_id, removed=False):
        movie = {
            "rating_score": movie_id / 50,
            "rating_count": 9000,
            "genres": "abc"[movie_id % 3],
        }
        change = {
            "update_id": update_id,
            "updated_at": DST_START_DAY,
            "removed": removed,
        }
        return {"movie_id": movie_id, **movie, **change}

    source = IncrementalFileSource(spark, tmp_path, MOVIE_UPDATES)
    job = GenreLeaderboard(spark, f"{tmp_path}/job")
    for movie_ids in (range(150), range(150, 300)):
        source.add(make_update(movie_id, movie_id) for movie_id in movie_ids)
    job.catch_up(source.stream)
    entry_files = tmp_path.glob("job/entries/*/*/*.parquet")
    other_genre_files = [
        x
        for x in entry_files
        if "a" not in pq.read_table(x)["genre_single"].to_pylist()
    ]
    corrupt_files(other_genre_files)
    source.add([make_update(1000, 297, removed=True)])
    leaders = job.catch_up(source.stream).where("genre_single = 'a'")
    assert (
        len({path.parent.name for path in other_genre_files}) == 2
        and job.result().count() == 9
    )
    assert_rows(
        leaders.select("rank_in_genre", "movie_id"), [(1, 294), (2, 291), (3, 288)]
    )


def test_session_extends_across_day_boundaries_in_both_directions(spark, tmp_path):
    def make_visit(step):
        event_time = DST_START_DAY + timedelta(minutes=30 * step)
        return visit_at(0) | {"request_id": step, "requested_at": event_time}

    source = IncrementalFileSource(spark, tmp_path, WEB_REQUESTS)
    job = VisitSessions(spark, f"{tmp_path}/job")
    for steps in (range(0, 120), range(121, 200), [120], [-1, 60], [200, 202]):
        source.add(map(make_visit, steps))
    assert_matches_sql(
        job.catch_up(source.stream), streams_sql.VISIT_SESSIONS, source.data_dir
    )


def make_client_visit(client_id, **offset):
    return visit_at(0) | {
        "client_id": client_id,
        "requested_at": DST_START_DAY + timedelta(**offset),
    }


def test_session_state_is_written_once_per_client_and_not_per_day(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, WEB_REQUESTS)
    job = VisitSessions(spark, f"{tmp_path}/job")
    daily_visits = [make_client_visit(1, days=day) for day in range(10)]
    continuous_visits = [
        make_client_visit(2, minutes=30 * step) for step in range(48 * 100)
    ]
    source.add(daily_visits[:-1] + continuous_visits[:-1])
    source.add([daily_visits[-1], continuous_visits[-1]])
    query = job.start(source.stream)
    query.awaitTermination()
    assert [
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    ] == [2, 2]
    assert_matches_sql(job.result(), streams_sql.VISIT_SESSIONS, source.data_dir)


def test_long_session_histories_handle_nulls_duplicates_and_out_of_order_visits(
    spark, tmp_path
):
    source = IncrementalFileSource(spark, tmp_path, WEB_REQUESTS)
    job = VisitSessions(spark, f"{tmp_path}/job")
    rng = random.Random(0)
    with_nulls = [
        make_client_visit(None),
        *(make_client_visit(5) | {name: None} for name in ("url_path", "requested_at")),
    ]
    for batch_index, first_step in enumerate([0, 2, 1, 3]):
        random_visits = [
            make_client_visit(1, minutes=rng.randrange(20_000))
            for _ in range(300 // 4**batch_index)
        ]
        gap_filling_visits = [
            make_client_visit(2, minutes=30 * step)
            for step in range(first_step, 400, 4)
        ]
        late_visits = [
            make_client_visit(3, days=-8000 * batch_index, hours=hour)
            for hour in range(20)
        ]
        duplicate_visits = 2 * [make_client_visit(4, hours=-batch_index)]
        source.add(
            random_visits
            + gap_filling_visits
            + late_visits
            + duplicate_visits
            + with_nulls
        )
        result = job.catch_up(source.stream)
        reference_sql = streams_sql.VISIT_SESSIONS
        assert_matches_sql(
            result, f"FROM ({reference_sql}) WHERE first_visit NOTNULL", source.data_dir
        )
    source.add([])
    assert_rows(job.catch_up(source.stream), result)


def test_counter_starts_at_zero_and_ingests_files_of_any_age(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, WEB_REQUESTS)
    job = VisitCounter(spark, f"{tmp_path}/job")
    assert_rows(job.catch_up(source.stream), [(0,)])
    source.add([visit_at(0)])
    assert_rows(job.catch_up(source.stream), [(1,)])
    os.utime(source.add([visit_at(0)]), (10**9, 10**9))
    cli.main(["stream", "visit-count", str(source.files), job.folder])
    assert_rows(job.result(), [(2,)])

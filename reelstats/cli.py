"""Load, clean and analyse a rated film catalogue and its visit log with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs import modelling
from reelstats.jobs.analysis import analyse_export
from reelstats.jobs.change_feed import (
    merge_updates,
    refresh_genre_stats,
    write_score_history,
)
from reelstats.jobs.clean_export import export_clean_catalog
from reelstats.jobs.decade_table import build_decade_table
from reelstats.jobs.drift import write_drift_report
from reelstats.jobs.full_report import write_full_report
from reelstats.jobs.quarantine import quarantine_impossible_rows, validate_deliveries
from reelstats.jobs.ranking import write_ranking
from reelstats.jobs.search import build_index, search
from reelstats.jobs.word_count import write_top_words
from reelstats.plans import all_queries
from reelstats.session import build_session
from reelstats.sources.archive import restore_deliveries
from reelstats.sources.csv_files import watch_folder
from reelstats.sources.results import store_all
from reelstats.sources.tables import MOVIE_FILES, MOVIE_UPDATES, MOVIES, WEB_REQUESTS
from reelstats.streaming.catalog import GenreStats, WordCounts, YearTrend
from reelstats.streaming.changes import FeedQuality, GenreLeaderboard
from reelstats.streaming.deliveries import DeliveryIngest
from reelstats.streaming.visits import HourlyVisits, VisitCounter, VisitSessions
from reelstats.workspace import release_staged

Results = dict[str, DataFrame]

CSV_JOBS = {
    "clean": export_clean_catalog,
    "analyse": analyse_export,
    "report": write_full_report,
    "word-count": write_top_words,
    "validate": validate_deliveries,
    "decades": build_decade_table,
}
# Maps each command to its job and input Parquet table definition.
TABLE_JOBS = {
    "check-ranges": (quarantine_impossible_rows, MOVIES),
    "rank": (write_ranking, MOVIES),
    "history": (write_score_history, MOVIE_UPDATES),
}
MODEL_JOBS = {
    "genre": modelling.write_genres,
    "year": modelling.write_years,
    "score": modelling.write_scores,
    "visits": modelling.write_forecast,
    "segments": modelling.write_segments,
    "topics": modelling.write_topics,
}
# Maps each command to its streaming job class and source reader.
STREAMS = {
    "visit-count": (VisitCounter, WEB_REQUESTS.stream_path),
    "hourly-visits": (HourlyVisits, WEB_REQUESTS.stream_path),
    "sessions": (VisitSessions, WEB_REQUESTS.stream_path),
    "genre-stats": (GenreStats, MOVIES.stream_path),
    "year-trend": (YearTrend, MOVIES.stream_path),
    "word-counts": (WordCounts, MOVIES.stream_path),
    "genre-leaders": (GenreLeaderboard, MOVIE_UPDATES.stream_path),
    "feed-quality": (FeedQuality, MOVIE_UPDATES.stream_path),
    "ingest": (DeliveryIngest, watch_folder),
}


def _run_csv_job(spark: SparkSession, args: argparse.Namespace) -> Results:
    options = {"top": args.top} if "top" in args else {}
    return CSV_JOBS[args.command](spark, args.source, args.output, **options)


def _run_drift_report(spark: SparkSession, args: argparse.Namespace) -> Results:
    return write_drift_report(spark, args.source, args.movies, args.output)


def _index(spark: SparkSession, args: argparse.Namespace) -> Results:
    return build_index(spark, args.data_dir, args.index)


def _search(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {"films": search(spark, args.index, args.searches, args.top)}


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> Results:
    restore_deliveries(
        MOVIE_FILES.read_path(spark, args.archive), args.output, keep_ids=True
    )
    return {}


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> Results:
    job, table = TABLE_JOBS[args.command]
    return job(table.read_path(spark, getattr(args, table.name)), args.output)


def _read_catalog_and_updates(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return MOVIES.read_path(spark, args.movies), MOVIE_UPDATES.read_path(
        spark, args.updates
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {
        "catalog": merge_updates(*_read_catalog_and_updates(spark, args), args.output)
    }


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> Results:
    movies, updates = _read_catalog_and_updates(spark, args)
    return {"weeks": refresh_genre_stats(movies, updates, args.output, args.rerun_from)}


def _run_model_job(spark: SparkSession, args: argparse.Namespace) -> Results:
    return MODEL_JOBS[args.name](spark, args.data_dir, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> Results:
    job_class, read_stream = STREAMS[args.name]
    job = job_class(spark, args.output)
    job.start(read_stream(spark, args.source), args.every).awaitTermination()
    return {args.name: job.result()}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Results:
    result = {args.name: all_queries()[args.name](spark, args.data_dir)}
    return store_all(result, args.output) if args.output else result


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=15, help="rows to print of each result"
    )
    parser.add_argument(
        "--width", type=int, default=40, help="characters per cell; 0 for all"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        parent, name: str, help_text: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = parent.add_parser(
            name, help=help_text.replace("%", "%%"), description=help_text
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    def add_command_group(name: str, help_text: str):
        return commands.add_parser(name, help=help_text).add_subparsers(
            dest="name", required=True, metavar="NAME"
        )

    for name, job in CSV_JOBS.items():
        add_command(
            commands, name, _get_doc_summary(job), _run_csv_job, "source", "output"
        )
    add_command(
        commands,
        "drift",
        _get_doc_summary(write_drift_report),
        _run_drift_report,
        "source",
        "movies",
        "output",
    )
    add_command(
        commands, "index", _get_doc_summary(build_index), _index, "data_dir", "index"
    )
    add_command(
        commands, "search", _get_doc_summary(search), _search, "index"
    ).add_argument("searches", nargs="+")
    for name in ("analyse", "report", "search"):
        commands.choices[name].add_argument(
            "--top", type=int, default=10, help="films to list"
        )
    add_command(
        commands,
        "restore",
        _get_doc_summary(restore_deliveries),
        _run_restore,
        "archive",
        "output",
    )
    for name, (job, table) in TABLE_JOBS.items():
        add_command(
            commands, name, _get_doc_summary(job), _run_table_job, table.name, "output"
        )
    feed_path_args = ("movies", "updates", "output")
    add_command(
        commands, "merge", _get_doc_summary(merge_updates), _merge, *feed_path_args
    )
    refresh_parser = add_command(
        commands,
        "refresh",
        _get_doc_summary(refresh_genre_stats),
        _run_refresh,
        *feed_path_args,
    )
    refresh_parser.add_argument(
        "--rerun-from",
        type=date.fromisoformat,
        default=date.max,
        help="first Monday to redo",
    )

    model_commands = add_command_group(
        "model", "Fit a model, and store its findings with its evaluation."
    )
    for name, job in MODEL_JOBS.items():
        add_command(
            model_commands,
            name,
            _get_doc_summary(job),
            _run_model_job,
            "data_dir",
            "output",
        )

    stream_commands = add_command_group(
        "stream", "Run a streaming job; the same output folder resumes it."
    )
    for name, (job_class, _) in STREAMS.items():
        stream_parser = add_command(
            stream_commands,
            name,
            _get_doc_summary(job_class),
            _run_stream,
            "source",
            "output",
        )
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    query_commands = add_command_group(
        "query", "Run a ready-made query over a folder of Parquet tables."
    )
    for name, query in all_queries().items():
        query_parser = add_command(
            query_commands, name, _get_doc_summary(query), _run_query, "data_dir"
        )
        query_parser.add_argument(
            "output", nargs="?", help="folder under which to store the result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelstats").setLevel(logging.INFO)
    spark = build_session(f"reelstats {args.command}")
    try:
        for name, result in args.run(spark, args).items():
            print(name)
            result.show(args.rows, truncate=args.width)
    finally:
        release_staged(spark)

"""Sessionisation with paged keyed state, so a micro-batch reads only the pages it affects."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

_MICROS_PER_MINUTE = 60 * 10**6
_SPAN_SCHEMA = "client_id long, first long, last long, visits long"
_PAGE_SCHEMA = "sessions array<array<long>>"
# Keep pages small, because every visit rewrites one.
_SESSIONS_PER_PAGE = 16


class Session(NamedTuple):
    """A session's ``first`` and ``last`` visit times, in epoch microseconds, and visit count."""

    first: int
    last: int
    visits: int


class SessionProcessor(StatefulProcessor):
    """Stores each client's state as pages of consecutive sessions and emits session changes.

    Each state call is a round trip to the JVM, which costs far more than merging sessions. In-order
    visits need only the latest page, however many days they or their sessions span. Older pages
    are keyed by their first visit time and are read only for late-arriving visits.
    """

    def __init__(self, gap_minutes: int) -> None:
        self._gap = gap_minutes * _MICROS_PER_MINUTE

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._newest = handle.getValueState("sessions", _PAGE_SCHEMA)
        self._older = handle.getMapState("older_sessions", "start long", _PAGE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timers: TimerValues
    ) -> Iterator[Row]:
        incoming_spans = [Session(*row[1:]) for row in rows]
        pages = self._pages_reached(incoming_spans)
        stored_sessions = set().union(*pages)
        merged_sessions = self._merged([*stored_sessions, *incoming_spans])
        self._replace(pages, merged_sessions)
        removed = stored_sessions.difference(merged_sessions)
        added = set(merged_sessions) - stored_sessions
        # A session with an unchanged start time overwrites its previous row, so needs no delete.
        for session in {change.first: change for change in [*removed, *added]}.values():
            yield Row(
                client_id=key[0], **session._asdict(), is_replaced=session in removed
            )

    def _pages_reached(self, spans: list[Session]) -> list[list[Session]]:
        """Load the pages that ``spans`` overlap or could merge with, plus the latest, in order."""
        latest_page = _deserialize_page(self._newest.get())
        late_spans = [
            span for span in spans if latest_page and span.first < latest_page[0].first
        ]
        if not late_spans:
            return [latest_page]
        page_starts = sorted(start for (start,) in self._older.keys())
        affected_starts = set()
        for span in late_spans:
            # Spans that precede the first page are assigned to it.
            low, high = (
                bisect_right(page_starts, bound, lo=1)
                for bound in (span.first, span.last + self._gap)
            )
            affected_starts.update(page_starts[low - 1 : high])
        return [
            *(
                _deserialize_page(self._older.getValue((start,)))
                for start in sorted(affected_starts)
            ),
            latest_page,
        ]

    def _replace(self, pages: list[list[Session]], sessions: list[Session]) -> None:
        """Replace ``pages`` in state with ``sessions``, writing only the pages that changed."""
        # Preserve page boundaries, because unread pages may lie between the loaded ones.
        boundaries = [page[0].first for page in pages[1:]]
        groups = groupby(
            sessions, lambda session: bisect_right(boundaries, session.first)
        )
        *older_pages, latest_page = (
            page for _, group in groups for page in _split_into_pages(list(group))
        )

        stale_pages = {page[0].first: page for page in pages[:-1]}
        for page in older_pages:
            if page != stale_pages.pop(page[0].first, None):
                self._older.updateValue((page[0].first,), _serialize_page(page))
        for start in stale_pages:
            self._older.removeKey((start,))
        if latest_page != pages[-1]:
            self._newest.update(_serialize_page(latest_page))

    def _merged(self, spans: Iterable[Session]) -> list[Session]:
        merged = []
        for span in sorted(spans):
            if merged and span.first <= merged[-1].last + self._gap:
                first, last, visits = merged.pop()
                span = Session(first, max(last, span.last), visits + span.visits)
            merged.append(span)
        return merged


def track_session_changes(visits_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Return a change stream of new, extended and replaced sessions."""
    processor = SessionProcessor(gap_minutes)
    changes_df = (
        visits_df.select("client_id", "requested_at")
        .dropna()
        .mapInArrow(partial(_preaggregate_visits, gap_minutes), _SPAN_SCHEMA)
        .groupBy("client_id")
        .transformWithState(
            processor, f"{_SPAN_SCHEMA}, is_replaced boolean", "Update", "None"
        )
    )
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    microsecond = expr("INTERVAL '0.000001' SECOND")
    session_bounds = (
        (epoch + microsecond * col(name)).alias(f"{name}_visit")
        for name in ("first", "last")
    )
    return changes_df.select("client_id", *session_bounds, "visits", "is_replaced")


def _preaggregate_visits(
    gap_minutes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate visits by client and time bucket to reduce the shuffle for high-volume clients.

    Buckets are ``gap_minutes`` wide, so a client's visits in one bucket always share a session.
    """
    for batch in batches:
        timestamps = batch["requested_at"].cast(pa.int64()).to_numpy()
        time_buckets = timestamps // (gap_minutes * _MICROS_PER_MINUTE)
        visits = pa.table(
            {
                "client_id": batch["client_id"],
                "moment": timestamps,
                "slot": time_buckets,
            }
        )
        spans = visits.group_by(["client_id", "slot"], use_threads=False).aggregate(
            [("moment", agg_func) for agg_func in ("min", "max", "count")]
        )
        column_names = ["client_id", *Session._fields]
        yield from spans.drop_columns("slot").rename_columns(column_names).to_batches()


def _split_into_pages(sessions: list[Session]) -> list[list[Session]]:
    page_size = math.ceil(len(sessions) / math.ceil(len(sessions) / _SESSIONS_PER_PAGE))
    return [
        sessions[offset : offset + page_size]
        for offset in range(0, len(sessions), page_size)
    ]


def _deserialize_page(state: tuple | None) -> list[Session]:
    return [Session(*session) for session in state[0]] if state else []


def _serialize_page(page: list[Session]) -> tuple:
    return (list(map(list, page)),)

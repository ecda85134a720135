"""Split a large multiline CSV file on record boundaries in a single parallel scan.

A line with an odd number of quotes toggles the quote state (inside or outside a quoted field). The
scan stages consecutive lines as chunks, each with its toggle count. Cumulative counts determine
whether a chunk starts or ends mid-record. Only fragments of records that span a chunk boundary are
then shuffled, to reassemble those records.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    substring,
    when,
)

from reelstats.functions.columns import explode_structs, record
from reelstats.workspace import stage

_FILE_KEYS = ["file_path", "file_modification_time"]
_POSITION_KEYS = ["block_start", "number"]
_CHUNK_KEYS = _FILE_KEYS + _POSITION_KEYS
_CHUNK_SCHEMA = (
    "file_path string, file_modification_time timestamp, block_start long, number long,"
    " toggles long, first_text long, after_first_toggle long, last_toggle long, lines binary"
)
# Metadata takes about 200 bytes per chunk, so this caps the broadcast at about 200 MB.
MAX_BROADCAST_CHUNKS = 1_000_000


def align_to_record_boundaries(
    text_df: DataFrame, max_broadcast_chunks: int = MAX_BROADCAST_CHUNKS
) -> DataFrame:
    """Convert an LF-delimited text scan into rows of file keys, ``opens_file`` and ``text``.

    Each ``text`` holds only complete records; ``opens_file`` flags the one with the file's first
    record. Above ``max_broadcast_chunks`` chunks, metadata is shuffle-joined instead of broadcast.
    """
    lines = text_df.select(
        *(f"_metadata.{name}" for name in _FILE_KEYS),
        "_metadata.file_block_start",
        (regexp_count("value", lit('"')) % 2 == 1).alias("toggles"),
        (~col("value").isin("", "\r")).alias("has_text"),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )
    chunks = stage(lines.mapInArrow(_iter_chunks, _CHUNK_SCHEMA))
    preceding_window = Window.partitionBy("file_path").orderBy(*_POSITION_KEYS)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_metadata = chunks.select(
        *_CHUNK_KEYS,
        coalesce(F.sum("toggles").over(preceding_window), lit(0)).alias(
            "toggles_before"
        ),
        (F.count("first_text").over(preceding_window) == 0).alias("follows_no_text"),
    )
    can_broadcast = chunks.count() <= max_broadcast_chunks
    chunks = chunks.join(
        broadcast(chunk_metadata) if can_broadcast else chunk_metadata, _CHUNK_KEYS
    )

    # The cumulative toggle count is odd only inside a quoted field, and then identifies that field.
    toggles_at_start = col("toggles_before")
    toggles_at_end = col("toggles_before") + col("toggles")
    size = length("lines")
    head_end = when(
        toggles_at_start % 2 == 1, coalesce("after_first_toggle", size)
    ).otherwise(0)
    tail_start = when(toggles_at_end % 2 == 1, coalesce("last_toggle", size)).otherwise(
        size
    )

    def slice_chunk(start: Column, end: Column, field_id: Column) -> Column:
        opens_file = col("follows_no_text") & col("first_text").between(start, end - 1)
        text = substring("lines", start + 1, end - start).cast("string")
        return record(field=field_id, opens_file=opens_file.eqNullSafe(True), text=text)

    complete_records = chunks.select(
        *_FILE_KEYS,
        explode_structs([slice_chunk(head_end, tail_start, toggles_at_start)]),
    )
    boundary_fragments = [
        slice_chunk(lit(0), head_end, toggles_at_start),
        slice_chunk(tail_start, size, toggles_at_end),
    ]
    sorted_fragments = sort_array(collect_list(struct(*_POSITION_KEYS, "text")))["text"]
    reassembled_records = (
        chunks.select(*_CHUNK_KEYS, explode_structs(boundary_fragments))
        .where(col("text") != "")
        .groupBy(*_FILE_KEYS, "field")
        .agg(
            bool_or("opens_file").alias("opens_file"),
            array_join(sorted_fragments, "").alias("text"),
        )
    )
    return complete_records.unionByName(reassembled_records).drop("field")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per file block in each Arrow batch, numbered in read order."""
    chunk_numbers = count()
    for batch in batches:
        file_indices = batch["file_path"].dictionary_encode().indices.to_numpy()
        block_boundaries = (
            np.flatnonzero(
                np.diff(file_indices) | np.diff(batch["file_block_start"].to_numpy())
            )
            + 1
        )
        for start, end in pairwise([0, *block_boundaries, len(batch)]):
            yield _build_chunk(batch[start:end], next(chunk_numbers))


def _build_chunk(lines: pa.RecordBatch, chunk_number: int) -> pa.RecordBatch:
    line_bytes = lines["line"]
    line_offsets = np.append(0, np.cumsum(pc.binary_length(line_bytes).to_numpy()))
    toggle_indices, nonempty_indices = (
        np.flatnonzero(lines[name]) for name in ("toggles", "has_text")
    )

    def get_first_offset(line_indices: np.ndarray) -> pa.Array:
        return pa.array(line_offsets[line_indices[:1]].tolist() or [None], pa.int64())

    line_list = pa.ListArray.from_arrays([0, len(line_bytes)], line_bytes)
    return pa.record_batch(
        {
            **{name: lines[name][:1] for name in _FILE_KEYS},
            "block_start": lines["file_block_start"][:1],
            "number": [chunk_number],
            "toggles": [len(toggle_indices)],
            "first_text": get_first_offset(nonempty_indices),
            "after_first_toggle": get_first_offset(toggle_indices + 1),
            "last_toggle": get_first_offset(toggle_indices[::-1]),
            "lines": pc.binary_join(line_list, pa.scalar(b"", line_bytes.type)),
        }
    )

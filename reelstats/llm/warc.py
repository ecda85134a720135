"""Write web pages to WARC archives and recover records from possibly corrupt archives."""

import gzip
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelstats.llm.arrays import SLICE_SIZE, apply_arrow_udf
from reelstats.llm.tables import null_to_empty
from reelstats.llm.warc_format import (
    Gap,
    Record,
    format_warc_digest,
    recover_records,
    serialise,
)
from reelstats.operators.joins import join_lookup
from reelstats.sources import folders
from reelstats.workspace import stage, staged

# Record type for byte ranges that could not be parsed as a valid record.
GAP = "gap"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write each row (``page_id, url, html``) as a gzipped record to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response, and the others as revisits of it. Null html is written as empty, a null
    id is omitted from the header, and a missing URL becomes ``about:blank``. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces no records.
    ``captured_at`` defaults to now.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    digest = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("content")
    )
    duplicate_groups = (
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )

    def encode_pages(*columns: pa.Array) -> pa.Array:
        records = (
            _build_page_record(*page, date)
            for page in zip(*(col.to_pylist() for col in columns))
        )
        return pa.array(map(_gzip_without_final_byte, records), pa.binary())

    with staged(duplicate_groups) as originals:
        # Small pages have no digest to match, so use their ids to avoid skew on a null join key.
        join_key = coalesce("content", F.col("page_id").cast("string").cast("binary"))
        joined = join_lookup(
            hashed.withColumn("content", join_key), originals, ["content"], "left"
        )
        member = apply_arrow_udf(
            encode_pages, "binary", "payload", "page_id", "url", "original"
        )
        # Spark's text writer passes bytes through, and commits each task's files exactly once.
        writer = joined.select(member.cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    _rename_archive_files(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per valid record or gap.

    ``archive``, ``offset`` and ``length`` locate the stored bytes. A gap (a corrupt byte range) has
    ``record_type`` set to ``GAP``, the validation error in ``damage``, and the quarantined bytes in
    ``payload``. Empty files produce no rows. Tasks load whole files, which must be under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_entries, from_arrow_schema(_ENTRY_SCHEMA))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that stores the payload.

    Revisits resolve to the response they reference, or to null if it is missing. Other records
    resolve to themselves. Select only the columns you need first, since ``records`` is staged to
    avoid parsing the archives more than once.
    """
    records = stage(records.drop("original"))
    record_struct = struct(*columns)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    others = records.where(~is_revisit)
    originals = (
        others.join(
            revisits.select(F.col("refers_to").alias("record_id")).distinct(),
            "record_id",
        )
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(first(record_struct).alias("original"))
    )
    resolved = join_lookup(revisits, originals, ["refers_to"], "left")
    return others.withColumn("original", record_struct).unionByName(resolved)


def _build_page_record(
    payload: bytes,
    page_id: int | None,
    url: str | None,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = format_warc_digest(payload)

    def make_record_id(source_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{source_id}:{digest}').urn}>"

    is_revisit = original_id is not None and original_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return serialise(fields, http_header.encode() + (b"" if is_revisit else payload))


def _gzip_without_final_byte(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer restores as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    non-zero, an empty member is appended so the output still ends in zero.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    for name in folders.list_child_names(spark, output_dir):
        if name.endswith(".txt"):
            file_system, source = folders.resolve_hadoop_path(
                spark, f"{output_dir}/{name}"
            )
            _, target = folders.resolve_hadoop_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not file_system.rename(source, target):
                raise OSError(
                    f"Could not give {output_dir}/{name} the name of an archive"
                )


def _read_entries(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_py()
            for entry in recover_records(data):
                rows.append(_build_entry(path, data, entry))
                buffered_bytes += len(rows[-1]["payload"]) + 1024
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _build_entry(path: str, data: bytes, entry: Record | Gap) -> dict:
    location = {
        "archive": path,
        "offset": entry.start,
        "length": entry.end - entry.start,
    }
    if isinstance(entry, Gap):
        quarantined = data[entry.start : entry.end]
        return location | {
            "record_type": GAP,
            "damage": entry.reason,
            "payload": quarantined,
        }
    return location | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "fields": entry.fields,
        "payload": entry.payload,
    }

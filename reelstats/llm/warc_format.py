"""WARC (ISO 28500) record serialisation and a parser that recovers from corrupt records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
# Gzip members that decompress beyond this size are quarantined to avoid running out of memory.
MAX_MEMBER_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RECORD_START = re.compile(_VERSION_LINE)
_MEMBER_OR_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_DIGESTS = {"md5": hashlib.md5, "sha1": hashlib.sha1, "sha256": hashlib.sha256}
_INFLATE_CHUNK_SIZE = 2**14


@dataclass(frozen=True)
class Record:
    """A valid record and its byte range in the archive. Field names are lowercased."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A corrupt byte range in the archive and its first validation error."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise one record, adding its content length and block digest to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def recover_records(data: bytes, inflate: bool = True) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a plain or gzipped archive, covering every byte.

    After a validation error, each subsequent gzip header or version line is tried until one is
    valid. The search starts right after the corrupt record's first byte, since its declared length
    cannot be trusted. Records in the same gzip member all report that member's byte range. Any
    corruption among them is reported as a single gap with the same range.
    """
    start_pattern = _MEMBER_OR_RECORD_START if inflate else _RECORD_START
    position, gap = 0, None
    while position < len(data):
        try:
            if inflate and data.startswith(_GZIP_MAGIC, position):
                content, end = _inflate(data, position)
                entries = _recover_member_records(content)
            else:
                entries = [_parse_record(data, position)]
                end = entries[0].end
        except _CorruptRecordError as error:
            gap = gap or Gap(position, len(data), str(error))
            candidate = start_pattern.search(data, position + 1)
            position = candidate.start() if candidate else len(data)
            continue
        if gap:
            yield replace(gap, end=position)
        yield from (replace(entry, start=position, end=end) for entry in entries)
        position, gap = end, None
    if gap:
        yield gap


def _recover_member_records(content: bytes) -> Iterator[Record | Gap]:
    """Yield a decompressed member's records and first gap, which quarantines the whole member."""
    is_quarantined = False
    for entry in recover_records(content, inflate=False):
        if isinstance(entry, Record) or not is_quarantined:
            yield entry
        is_quarantined |= isinstance(entry, Gap)


def _inflate(data: bytes, start: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``start`` and return its content and end offset.

    The checksum is verified by zlib.
    """
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    position = start
    while not decompressor.eof:
        chunk = data[position : position + _INFLATE_CHUNK_SIZE]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if len(content) > MAX_MEMBER_BYTES:
            raise _CorruptRecordError("oversized gzip member")
        position += len(chunk)
    return bytes(content), position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    version = _RECORD_START.match(data, start)
    if not version:
        raise _CorruptRecordError("no version line")
    fields, position = {}, version.end()
    while field := _FIELD.match(data, position):
        name = field[1].decode().lower()
        position = field.end()
        if name in fields and name in REQUIRED_FIELDS:
            raise _CorruptRecordError("repeated field")
        fields[name] = b" ".join(field[2].split()).decode(errors="replace")
    if not data.startswith(b"\r\n", position):
        raise _CorruptRecordError("malformed header")
    if not all(map(fields.get, REQUIRED_FIELDS)):
        raise _CorruptRecordError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("unreadable length")
    end = position + 2 + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptRecordError("wrong length")
    block = data[position + 2 : end]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit":
        _verify_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(start, end + len(_BLANK_LINE), fields, payload)


def _verify_digest(expected_digest: str, content: bytes) -> None:
    """Verify a base32 or hex digest, skipping the check if the algorithm is unsupported."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in _DIGESTS:
        digest = _DIGESTS[algorithm](content).digest()
        encodings = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if value.rstrip("=") not in encodings:
            raise _CorruptRecordError("wrong digest")

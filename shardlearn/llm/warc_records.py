"""Encode and sequentially read WARC records (ISO 28500), stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 20


class Record(NamedTuple):
    """A parsed record with lowercase header names, or the offset of an unreadable record.

    ``status`` is ``ok``, ``bad_digest``, ``bad_framing``, ``bad_gzip`` or ``truncated``. Only the first two have
    headers and a payload.
    """

    offset: int
    status: str
    headers: Mapping[str, str]
    payload: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised for an unreadable record, with its status as the message."""


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding block digest and length headers and omitting null headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[
            f"{name}: {value}"
            for name, value in {**headers, **block_headers}.items()
            if value is not None
        ],
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream, holding one in memory at a time.

    Each corrupt region is reported once, and reading resumes at the next gzip member with a readable record.
    """
    reader = _GzipMemberReader(stream)
    recovering = False
    while reader.begin_next():
        try:
            yield _read_record(reader)
            recovering = False
        except _CorruptRecordError as error:
            if not recovering:
                yield Record(reader.offset, str(error), {})
            recovering = True
            reader.skip_to_next_magic()


class _GzipMemberReader:
    """Decompresses a file's gzip members sequentially, in chunks of bounded size."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._unread = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin_next(self) -> bool:
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        self.offset = self._stream.tell() - len(self._unread)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return bool(self._unread)

    def inflate(self) -> bytes:
        """Return the next decompressed chunk of the current member, or empty bytes at its end."""
        while not self._inflater.eof:
            compressed = self._unread or self._stream.read(_READ_BYTES)
            try:
                chunk = self._inflater.decompress(compressed, _INFLATE_BYTES)
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            self._unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if chunk:
                return chunk
            if not compressed:
                raise _CorruptRecordError("truncated")
        return b""

    def skip_to_next_magic(self) -> None:
        self._stream.seek(self.offset + 1)
        self._unread, tail = b"", b""
        while not self._unread and (chunk := self._stream.read(_READ_BYTES)):
            skipped, magic, rest = (tail + chunk).partition(_GZIP_MAGIC)
            self._unread, tail = magic + rest, skipped[1 - len(_GZIP_MAGIC) :]


def _read_record(reader: _GzipMemberReader) -> Record:
    content = bytearray()
    while _BLANK_LINE not in content and (chunk := reader.inflate()):
        content += chunk
    raw_headers, _, content = content.partition(_BLANK_LINE)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise _CorruptRecordError("bad_framing")

    # Delimit the block by Content-Length only, since it may contain blank lines or nested records.
    length = int(headers["content-length"])
    while len(content) <= length + len(_BLANK_LINE) and (chunk := reader.inflate()):
        content += chunk
    if content[length:] != _BLANK_LINE:
        raise _CorruptRecordError("bad_framing")
    block = bytes(content[:length])
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Skip the payload check for revisits, whose payload digest describes the referenced record.
    digests_valid = _digest_matches(headers.get("warc-block-digest"), block) and (
        headers.get("warc-type") == "revisit"
        or _digest_matches(headers.get("warc-payload-digest"), payload)
    )
    return Record(
        reader.offset, "ok" if digests_valid else "bad_digest", headers, payload
    )


def _digest_matches(expected: str | None, content: bytes) -> bool:
    if expected is None:
        return True
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")

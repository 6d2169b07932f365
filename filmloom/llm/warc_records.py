"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500) stored as gzip members."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Chunk size for reading and decompressing input.
CHUNK_BYTES = 2**14
MAX_HEADER_BYTES = 2**24

BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16


class WarcError(ValueError):
    """Raised when a WARC archive is corrupt."""


class Record(NamedTuple):
    """A WARC record with verified digests and lowercase field names."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC format: ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    """Compress data into a single gzip member. The output is deterministic across retries."""
    return zlib.compress(data, level=3, wbits=_GZIP_WBITS)


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, appending the block digest and content length to its header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records in order, buffering one at a time. Raises ``WarcError`` on corrupt input."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.open_next()) is not None:
        try:
            if record := _read_record(reader, offset):
                yield record
        except (WarcError, zlib.error) as error:
            raise WarcError(f"record at byte {offset}: {error}") from error


class _GzipMemberReader:
    """Incrementally decompresses consecutive gzip members from a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unused = b""
        self._position = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def open_next(self) -> int | None:
        """Open the next member and return its byte offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._position - len(self._unused) if self._has_input() else None

    def inflate_into(self, buffer: bytearray) -> bool:
        """Decompress the next chunk into ``buffer``. Return False once the member is exhausted."""
        while not self._inflater.eof:
            if not self._has_input():
                raise WarcError("the file ends inside a gzip member")
            data = self._inflater.decompress(self._unused, 16 * CHUNK_BYTES)
            self._unused = self._inflater.unused_data or self._inflater.unconsumed_tail
            if data:
                buffer += data
                return True
        return False

    def _has_input(self) -> bool:
        if not self._unused:
            self._unused = self._stream.read(CHUNK_BYTES)
            self._position += len(self._unused)
        return bool(self._unused)


def _read_record(reader: _GzipMemberReader, offset: int) -> Record | None:
    """Parse the record in the current gzip member, or return None if the member is empty."""
    data = bytearray()
    while (header_size := data.find(BLANK_LINE)) < 0:
        if len(data) > MAX_HEADER_BYTES or not reader.inflate_into(data):
            if data:
                raise WarcError("the header does not end")
            return None
    fields = _fields(data[:header_size])
    if (
        not data.startswith(b"WARC/1.")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise WarcError("the header lacks the version or the content length")

    block_start = header_size + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    while len(data) <= block_end + len(BLANK_LINE) and reader.inflate_into(data):
        continue
    if data[block_end:] != BLANK_LINE:
        raise WarcError("the member does not end where the content length says")

    payload = bytes(data[block_start:block_end])
    http_fields = {}
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        http_fields = _fields(http_header)
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, http_fields, payload)


def _fields(header: bytes | bytearray) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _verify_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    if field_name not in fields:
        return
    algorithm, _, expected_digest = fields[field_name].lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"{field_name} uses the unknown algorithm {algorithm}")
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected_digest.rstrip("=") not in (base32_digest, digest.hex()):
        raise WarcError(f"{field_name} does not match")

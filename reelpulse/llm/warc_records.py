"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record.

Members written by this module store their compressed and uncompressed sizes in the gzip ``sl``
extra field, so readers can skip a record without decompressing it.
"""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single ``sl`` extra field, excluding the field's two size values.
_GZIP_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_SIZES, _SIZES_BYTES = "<II", 8
_RECORD_END = b"\r\n\r\n"
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_MAX_LINE_BYTES = 2**24


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record.

    Null headers are omitted, and control characters in header values are percent-encoded.
    """
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: "
                + _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
            )
    return b"".join(["\r\n".join(lines).encode(), _RECORD_END, block, _RECORD_END])


def build_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with its sizes in the ``sl`` extra field."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = struct.pack(
        _SIZES,
        len(_GZIP_MEMBER_HEADER) + len(compressed) + 2 * _SIZES_BYTES,
        len(record),
    )
    trailer = struct.pack(_SIZES, zlib.crc32(record), len(record))
    return b"".join([_GZIP_MEMBER_HEADER, sizes, compressed, trailer])


def scan_records(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[int, Headers, Callable[[], bytes]]]:
    """Iterate over records that begin in ``[start, end)``. ``start`` must be a record boundary.

    Yields each record's offset, its headers with lowercase names, and a callable that reads its
    block. A block not read before advancing to the next record is skipped. Raises ``ValueError``
    on corrupt or truncated input.
    """
    file.seek(start)
    header_bytes = file.read(len(_GZIP_MEMBER_HEADER) + _SIZES_BYTES)
    if not header_bytes.startswith(_GZIP_MAGIC):
        file.seek(start)
        while (offset := file.tell()) < end and (headers := _read_record_headers(file)):
            block = _BlockReader(file, headers)
            block_end = file.tell() + block.length
            yield offset, headers, block.read
            file.seek(block_end)
            if file.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError(f"the record at byte {offset} is cut off")
        return
    while header_bytes and start < end:
        file.seek(start)
        start += yield from _scan_member(file, start, header_bytes)
        file.seek(start)
        header_bytes = file.read(len(header_bytes))


def parse_http_payload(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (or None) and body, decoding chunked transfer encoding."""
    message = io.BytesIO(block)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", message.readline())
    if (
        "chunked"
        not in _parse_header_lines(message).get("transfer-encoding", "").lower()
    ):
        return status_match and int(status_match[1]), message.read()
    body_start, chunks = message.tell(), []
    while (
        size_match := re.match(rb"([0-9A-Fa-f]{1,8})[;\s]", message.readline())
    ) and int(size_match[1], 16):
        chunks.append(message.read(int(size_match[1], 16)))
        message.readline()
    # Some crawlers decode the chunked body but keep the Transfer-Encoding header.
    return status_match and int(status_match[1]), (
        b"".join(chunks) if size_match else block[body_start:]
    )


def _scan_member(file: BinaryIO, offset: int, header_bytes: bytes):
    """Yield the records in the gzip member at ``offset`` and return its compressed size."""
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, 2**10)
    compressed_size = uncompressed_size = None
    if header_bytes[:-_SIZES_BYTES] == _GZIP_MEMBER_HEADER:
        compressed_size, uncompressed_size = struct.unpack(
            _SIZES, header_bytes[-_SIZES_BYTES:]
        )
    while headers := _read_record_headers(stream):
        block = _BlockReader(stream, headers)
        is_last = stream.tell() + block.length + len(_RECORD_END) == uncompressed_size
        yield offset, headers, block.read
        if is_last and block.unread:
            return compressed_size
        while block.unread:
            block.read(2**20)
    return member.packed_size


def _read_record_headers(stream: BinaryIO) -> Headers | None:
    while (version_line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version_line:
        return None
    headers = _parse_header_lines(stream) if version_line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record lacks its version or its length")
    return headers


def _parse_header_lines(stream: BinaryIO) -> Headers:
    """Parse headers up to the first empty line, unfolding lines and comma-joining repeated fields."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _BlockReader:
    """A reader for the content block that follows a record's headers."""

    def __init__(self, stream: BinaryIO, headers: Headers):
        self._stream = stream
        self.length = self.unread = int(headers["content-length"])

    def read(self, max_bytes: int | None = None) -> bytes:
        bytes_to_read = min(self.unread, max_bytes or self.unread)
        content = self._stream.read(bytes_to_read)
        if len(content) < bytes_to_read:
            raise ValueError("a record's block is cut off")
        self.unread -= bytes_to_read
        return content


class _GzipMemberReader(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._taken = self._given = 0

    @property
    def packed_size(self) -> int:
        return self._taken - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._given

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(max(2**12, len(buffer) // 2))
                self._taken += len(compressed)
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            if not compressed and not decompressed and not self._inflater.eof:
                raise ValueError("a gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        self._given += len(decompressed)
        return len(decompressed)

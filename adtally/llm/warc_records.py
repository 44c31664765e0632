"""Read and write WARC 1.1 (ISO 28500) records. Input may be plain or gzipped; headers are read first, blocks lazily.

Following crawler convention, each record is written as a separate gzip member that declares its size in the ``sl``
extra field. This lets a reader skip a record without decompressing it.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
# A gzip header with one eight-byte extra field, "sl", containing the member size and the uncompressed record size.
MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
GZIP_MAGIC = MEMBER_START[:3]
# Maximum size of a stored (uncompressed) DEFLATE block.
MAX_STORED_BLOCK_BYTES = 65_535
UINT32_PAIR = struct.Struct("<II")
HEADER_READ_BYTES = 1024
READ_BYTES = 16 * 1024


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member. Control characters in headers are percent-encoded to prevent CRLF injection."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        re.sub(
            r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), f"{name}: {fields[name]}"
        )
        for name in fields
    ]
    record = (
        LINE_END.join([b"WARC/1.1", *map(str.encode, lines)])
        + BLANK_LINE
        + block
        + BLANK_LINE
    )
    body = zlib.compress(record, compression_level, -zlib.MAX_WBITS) + UINT32_PAIR.pack(
        zlib.crc32(record), len(record)
    )
    return (
        MEMBER_START
        + UINT32_PAIR.pack(
            len(MEMBER_START) + UINT32_PAIR.size + len(body), len(record)
        )
        + body
    )


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at offset ``start``."""

    def __init__(self, file: BinaryIO, start: int):
        file.seek(start)
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._pending = file.read(len(MEMBER_START) + UINT32_PAIR.size)
        has_size_field = self._pending[: -UINT32_PAIR.size] == MEMBER_START
        self.stated_end = (
            start + UINT32_PAIR.unpack_from(self._pending, len(MEMBER_START))[0]
            if has_size_field
            else None
        )
        if has_size_field and self.stated_end <= file.tell():
            raise ValueError("a gzip member states an impossible size")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._pending or self._file.read(READ_BYTES)
            content = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if not (compressed or content):
                raise ValueError("the archive ends within a gzip member")
        buffer[: len(content)] = content
        return len(content)

    @property
    def end(self) -> int:
        """Offset of the next member. If this member does not declare its size, it must be fully read first."""
        return self.stated_end or self._file.tell() - len(self._inflater.unused_data)


class Record:
    """A WARC record with ``headers`` keyed by lowercase name. Its block is readable until the next record is requested."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        self.headers = headers
        self._stream = stream
        self.unread = int(headers["content-length"])

    def _read(self, size: int) -> bytes:
        content = self._stream.read(size)
        if len(content) < size:
            raise ValueError("the archive ends within a record")
        self.unread -= size
        return content

    def read_block(self) -> tuple[str | None, bytes]:
        """Return the HTTP head (``None`` if the block is not an HTTP message) and the payload."""
        block = self._read(self.unread)
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        http_head, _, payload = block.partition(BLANK_LINE)
        return http_head.decode(errors="replace"), payload

    def skip_block(self) -> None:
        if self.unread and self._stream.seekable():
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self._read(min(self.unread, 64 * READ_BYTES))


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(LINE_END).decode(errors="replace"):
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.strip().lower()] = value.strip(" \t")
        yield (record := Record(headers, stream))
        record.skip_block()


def _is_gzipped(file: BinaryIO, start: int) -> bool:
    file.seek(start)
    return file.read(len(GZIP_MAGIC)) == GZIP_MAGIC


def _is_member_boundary(file: BinaryIO, start: int, file_size: int) -> bool:
    """Check whether a top-level gzip member begins at ``start``.

    A payload can itself be an archive, but a contiguous run of nested members cannot extend beyond one stored block.
    """
    validation_end = min(start + MAX_STORED_BLOCK_BYTES + 1, file_size)
    try:
        while start < validation_end:
            reader = io.BufferedReader(member := _GzipMemberReader(file, start))
            if reader.read(5) != b"WARC/":
                return False
            while reader.read(READ_BYTES):
                pass
            start = member.end
    except (ValueError, zlib.error):
        return False
    return True


def _find_first_member(file: BinaryIO, start: int, end: int, file_size: int) -> int:
    """Return the offset of the first top-level gzip member in ``[start, end)``, or ``end`` if there is none."""
    for offset in range(start, end, READ_BYTES):
        file.seek(offset)
        chunk = file.read(min(READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
        for match in re.finditer(GZIP_MAGIC, chunk):
            if _is_member_boundary(file, offset + match.start(), file_size):
                return offset + match.start()
    return end


def align_to_member_boundaries(file: BinaryIO, start: int, end: int) -> tuple[int, int]:
    """Advance both offsets to gzip member boundaries, so adjacent splits cover every record exactly once.

    A plain file, or one gzipped as a single member, is assigned to the split starting at 0. Other splits are empty.
    """
    file_size = file.seek(0, io.SEEK_END)
    if not _is_gzipped(file, 0):
        return (file_size, file_size) if start else (0, file_size)
    aligned_start = start and _find_first_member(file, start, end, file_size)
    return (
        (aligned_start, _find_first_member(file, end, file_size, file_size))
        if aligned_start < end
        else (file_size, file_size)
    )


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield records from the gzip members in ``[start, end)``, or a whole plain file. Raise ValueError if malformed."""
    if not _is_gzipped(file, start):
        file.seek(start)
        yield from _parse_records(file)
        return
    while start < end:
        member = _GzipMemberReader(file, start)
        for record in _parse_records(io.BufferedReader(member, HEADER_READ_BYTES)):
            yield record
            # If the block was read, decompress to the end of the member so its checksum is verified.
            if member.stated_end and record.unread:
                break
        start = member.end
    if start > end:
        raise ValueError(f"a gzip member runs past offset {end}")

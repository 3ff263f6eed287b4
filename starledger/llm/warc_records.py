"""Locate and parse individual records in a WARC file, either uncompressed or gzipped per record."""

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([\w.-]+):(.*)\r\n")
_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES, _INFLATE_BYTES = 2**18, 2**14


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block and end offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    def http_head_and_payload(self) -> tuple[str | None, bytes]:
        """Split the block into HTTP header and payload. A non-HTTP block is returned whole as the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode("latin-1"), payload


class WarcArchive:
    """Random-access reader for an open archive."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream, self.size = stream, size
        self._gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor offset) for each candidate record that starts in the range."""
        magic = _GZIP_MAGIC if self._gzipped else _MAGIC
        self._stream.seek(start)
        for match in re.finditer(
            re.escape(magic), self._stream.read(end - start + len(magic) - 1)
        ):
            if record := self.record_at(start + match.start(), with_block=False):
                yield start + match.start(), record.end

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Return the record at the offset, or None if no complete, well-formed record starts there."""
        self._stream.seek(offset)
        try:
            return (
                self._gzipped_record(with_block)
                if self._gzipped
                else self._plain_record(with_block)
            )
        except zlib.error:
            return None

    def _plain_record(self, with_block: bool) -> WarcRecord | None:
        fields, content_length = _parse_header(self._stream)
        block_end = self._stream.tell() + content_length
        if not fields or block_end > self.size:
            return None
        block = self._stream.read(content_length) if with_block else b""
        self._stream.seek(block_end)
        has_terminator = self._stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        return (
            WarcRecord(fields, block, self._stream.tell()) if has_terminator else None
        )

    def _gzipped_record(self, with_block: bool) -> WarcRecord | None:
        member = _GzipMemberReader(self._stream)
        reader = io.BufferedReader(member, _INFLATE_BYTES)
        chunks = []
        fields, remaining_bytes = _parse_header(reader)
        while chunk := reader.read(min(remaining_bytes, _BUFFER_BYTES)):
            remaining_bytes -= len(chunk)
            chunks += [chunk] if with_block else []
        if (
            not fields
            or reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE
            or not member.inflater.eof
        ):
            return None
        return WarcRecord(
            fields,
            b"".join(chunks),
            self._stream.tell() - len(member.inflater.unused_data),
        )


class _GzipMemberReader(io.RawIOBase):
    """Reader that lazily decompresses the gzip member at a stream's current position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self._stream.read(
                _INFLATE_BYTES
            )
            data = self.inflater.decompress(compressed, len(buffer))
            if data or not compressed:
                buffer[: len(data)] = data
                return len(data)
        return 0


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


@contextmanager
def open_archive(path: str) -> Iterator[WarcArchive]:
    """Open the archive at a path returned by a Hadoop file listing."""
    file_system, file_path = resolve_filesystem(path)
    with file_system.open_input_file(file_path) as file:
        yield WarcArchive(io.BufferedReader(file, _BUFFER_BYTES), file.size())


def _parse_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Return a record's header fields and content length, or ``({}, 0)`` if the header is malformed."""
    fields, name = {}, None
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return {}, 0
    while (line := stream.readline()) != b"\r\n":
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return {}, 0
    content_length = fields.get("content-length", "")
    return (
        (fields, int(content_length))
        if re.fullmatch(r"[0-9]{1,18}", content_length)
        else ({}, 0)
    )

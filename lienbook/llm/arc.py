"""Reader for versions 1 and 2 of the ARC format, the predecessor of WARC."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from typing import NamedTuple

# Record header patterns for each version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>\S.*?) "
)
_VERSION_2_FIELDS = rb"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<filename>\S+) "
_LENGTH = rb"(?P<length>\d{1,18})\r?\n"
HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH),
}

VERSION_BLOCK_SCHEME = "filedesc:"

_MAX_LINE_BYTES = 2**24
_READ_BYTES = 2**24


class ArcRecord(NamedTuple):
    """A record and its ``offset`` in the uncompressed file. ``whole`` is true if its length matches its header."""

    offset: int
    fields: dict[str, str]
    date: datetime
    content: bytes
    whole: bool


class ArcReader:
    """Iterates over the records of an uncompressed stream, including version blocks, with one in memory at a time.

    Each version block sets the format of subsequent header lines. On a missing or malformed header, the reader skips
    to the next valid one and counts the skipped data in ``skipped_bytes``.
    """

    def __init__(self, stream: BufferedReader):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, position = 1, 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            offset, position = position, position + len(line)
            is_version_block = line.startswith(VERSION_BLOCK_SCHEME.encode())
            if is_version_block:
                version = 2 if HEADER_LINES[2].fullmatch(line) else 1
            header = HEADER_LINES[version].fullmatch(line)
            date = header and _parse_date(header["date"].decode())
            if not date:
                self.skipped_bytes += len(line) if line.strip() else 0
                continue
            length = int(header["length"])
            content = self._read(length)
            position += len(content)
            # ARC writers differ on whether a version block's length includes the trailing blank line.
            complete = len(content) == length and (
                is_version_block or self._stream.peek(1)[:1] in (b"\n", b"\r", b"")
            )
            fields = {
                name: value.decode(errors="surrogateescape")
                for name, value in header.groupdict().items()
            }
            yield ArcRecord(offset, fields, date, content, complete)

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _parse_date(digits: str) -> datetime | None:
    """Parse ``YYYYMMDDhhmmss`` as UTC, allowing a truncated time. Return None if it is invalid."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None

"""Read ARC files, the web archive format that preceded WARC.

A record consists of a header line, a body of the declared length, and a newline. The first record
describes the file and specifies the version, which determines the fields of all later headers.
"""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from airshed.llm.archive_files import open_stream, split_http
from airshed.llm.tasks import flat_map

FILE_DESCRIPTION = "filedesc://"

# Header patterns by version. URLs and content types may contain spaces left by crawlers.
_HEADER_PREFIX = r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_VERSION_2_FIELDS = r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
_HEADER_SUFFIX = r"(?P<length>\d{1,15})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(f"{_HEADER_PREFIX} {_HEADER_SUFFIX}", re.ASCII),
    2: re.compile(f"{_HEADER_PREFIX} {_VERSION_2_FIELDS} {_HEADER_SUFFIX}", re.ASCII),
}
_READ_BYTES = 2**24


class ArcRecord(NamedTuple):
    """A parsed ARC record.

    `offset` is the byte offset in the uncompressed file. Version 1 records have no `status`,
    `checksum` or `location`.
    """

    arc_file: str | None
    offset: int
    version: int
    damage: str | None
    http_headers: bytes
    payload: bytes
    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    status: str | None = None
    checksum: str | None = None
    location: str | None = None


_DDL = """arc_file string, offset bigint, version int, damage string, http_headers binary,
    payload binary, url string, ip string, date string, content_type string, status string,
    checksum string, location string"""


def read_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped files (`name`, `content`) into one `ArcRecord` row per record.

    Corrupt input does not fail the job, and all readable bytes are preserved. `damage` is
    `truncated` for a record shorter than declared, `unparsed` for bytes before the next valid
    header, and `unreadable` where decompression fails. Null or empty files yield no records.
    Other input columns are ignored.
    """
    return flat_map(files.select("name", "content"), _DDL, parse_arc)


def parse_arc(name: str | None, content: bytes | None) -> Iterator[ArcRecord]:
    """Yield one file's records. Concatenated files may change version at each file description."""
    stream, version, offset, unparsed = open_stream(content or b""), 1, 0, bytearray()

    def flush_unparsed(damage: str) -> ArcRecord:
        record = ArcRecord(
            name, offset - len(unparsed), version, damage, b"", bytes(unparsed)
        )
        unparsed.clear()
        return record

    try:
        while line := stream.readline(_READ_BYTES):
            text = line.decode(errors="replace")
            if header := _match_header(text, version):
                if unparsed:
                    yield flush_unparsed("unparsed")
                fields = header.groupdict()
                declared_length = int(fields.pop("length"))
                block = _read_up_to(stream, declared_length)
                if text.startswith(FILE_DESCRIPTION):
                    version = 2 if block.startswith(b"2 ") else 1
                damage = "truncated" if len(block) < declared_length else None
                yield ArcRecord(
                    name, offset, version, damage, *split_http(block), **fields
                )
                offset += len(block)
            elif unparsed or line.strip():
                unparsed += line
            offset += len(line)
    except (EOFError, OSError, zlib.error):
        yield flush_unparsed("unreadable")
    if unparsed:
        yield flush_unparsed("unparsed")


def _match_header(line: str, version: int) -> re.Match | None:
    """Match `line` against the header pattern for `version`.

    A file description header precedes the version it declares, so both patterns are tried for it.
    """
    if not line.rstrip()[-1:].isdigit():
        return None
    versions = (2, 1) if line.startswith(FILE_DESCRIPTION) else (version,)
    return next(
        filter(None, (_HEADER_PATTERNS[v].fullmatch(line) for v in versions)), None
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)

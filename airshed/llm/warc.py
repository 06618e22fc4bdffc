"""Convert legacy ARC records to WARC 1.1, and read and write WARC files.

ARC has no record ids, types or digests, and uses its own date format. The converter derives these
fields from each record's contents, so conversion is deterministic. Duplicate payloads are stored
once and referenced by `revisit` records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.arc import FILE_DESCRIPTION
from airshed.llm.archive_files import (
    compress_records,
    open_stream,
    split_http,
    write_files,
)
from airshed.llm.tasks import flat_map
from airshed.operators.lookup import skew_aware_join
from airshed.session import written

FILE_BYTES = 32 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Maps the header columns of a converted record to WARC header field names.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_date": "WARC-Refers-To-Date",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "truncated": "WARC-Truncated",
    "content_type": "Content-Type",
}


def convert_arc(
    records: DataFrame, precedence: Column | None = None, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert each `read_arc` row to a WARC record: header fields, `http_headers` and `payload`.

    File descriptions become `warcinfo`, HTTP responses `response`, other captures `resource`, and
    unparseable bytes `metadata`. Responses with identical payloads of at least `min_revisit_bytes`
    are deduplicated: the first by `precedence` (default: date; nulls last; ties broken by record
    id) remains a `response` and the rest become `revisit` records.

    The record id is a UUID derived from the file name, offset, URL and date, so duplicate rows get
    the same id and type. Invalid dates fall back to the Unix epoch. Extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    is_description = F.col("url").startswith(FILE_DESCRIPTION)
    is_http = F.length("http_headers") > 0
    has_ip = ~is_description & ~F.col("ip").isin("-", "0.0.0.0")
    record_type = (
        F.when(F.isnull("url"), "metadata")
        .when(is_description, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
    )
    content_type = (
        F.when(is_http, "application/http; msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream")
    )
    payload = F.coalesce("payload", F.lit(b""))
    precedence = _iso_date("date") if precedence is None else precedence
    can_dedup = (record_type == "response") & (F.length(payload) >= min_revisit_bytes)
    converted = records.select(
        record_type.alias("record_type"),
        _uuid5_urn(F.concat_ws(" ", "arc_file", "offset", "url", "date")).alias(
            "record_id"
        ),
        F.coalesce(_iso_date("date"), F.lit(_UNKNOWN_DATE)).alias("date"),
        F.when(~is_description, F.regexp_replace("url", r"\s", "%20")).alias(
            "target_uri"
        ),
        F.when(has_ip, F.col("ip")).alias("ip_address"),
        F.when(F.col("damage").isin("truncated", "unreadable"), "unspecified").alias(
            "truncated"
        ),
        content_type.alias("content_type"),
        F.coalesce("http_headers", F.lit(b"")).alias("http_headers"),
        payload.alias("payload"),
        precedence.alias("precedence"),
        # Deduplicate on SHA-256: the SHA-1 used in WARC headers is open to collision attacks.
        F.when(can_dedup & F.isnull("damage"), F.unhex(F.sha2(payload, 256))).alias(
            "content"
        ),
    )

    original = F.struct("record_id", "date", "target_uri").alias("original")
    sort_key = F.struct(F.isnull("precedence"), "precedence", original)
    originals = written(
        converted.groupBy("content")
        .agg(F.min(sort_key).alias("first"), F.count("content").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("content", "first.original")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    with_revisits = skew_aware_join(
        converted, originals, ["content"], "left"
    ).withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "refers_to": F.when(is_revisit, F.col("original.record_id")),
            "refers_to_date": F.when(is_revisit, F.col("original.date")),
            "refers_to_uri": F.when(is_revisit, F.col("original.target_uri")),
        }
    )
    return with_revisits.select(*_FIELDS, "http_headers", "payload")


def write_warc(
    df: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> None:
    """Write the output of `convert_arc` to `.warc.gz` files in a new directory, without a shuffle.

    Revisit records keep their HTTP headers and payload digest but omit the payload.
    """

    def serialise_rows(rows: Iterator[tuple]) -> Iterator[bytes]:
        records = (
            _serialise_record(fields, headers, payload)
            for *fields, headers, payload in rows
        )
        return compress_records(records, file_bytes, compression_level)

    write_files(
        df.select(*_FIELDS, "http_headers", "payload"),
        output_dir,
        ".warc.gz",
        serialise_rows,
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files (`name`, `content`) into the `convert_arc` schema plus `payload_digest`.

    The digest is base32 without the algorithm prefix. Truncated or malformed files and SHA-1 block
    digest mismatches raise an error. Null or empty files produce no records.
    """
    header_ddl = "".join(f"{column} string, " for column in _FIELDS)
    ddl = header_ddl + "payload_digest string, http_headers binary, payload binary"
    return flat_map(files.select("name", "content"), ddl, _parse_warc)


def _uuid5_urn(name: Column) -> Column:
    """Return the UUIDv5 of `name` in the URL namespace, formatted as a WARC record id."""
    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    groups = [
        F.substring(hex_digest, *span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups[:3], variant, *groups[3:]
    )


def _iso_date(column: str) -> Column:
    """Convert an ARC date (UTC, possibly missing trailing digits) to WARC's ISO 8601 format."""
    timestamp = F.try_make_timestamp_ntz(
        *(
            F.substring(F.rpad(column, 14, "0"), *span).try_cast("int")
            for span in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
        )
    )
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialise_record(
    values: list[str | None], http_headers: bytes, payload: bytes
) -> bytes:
    fields = dict(zip(_FIELDS.values(), values))
    is_revisit = fields["WARC-Type"] == "revisit"
    block = http_headers if is_revisit else http_headers + payload
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if fields["WARC-Target-URI"]:
        fields["WARC-Payload-Digest"] = _digest(payload)
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_warc(name: str | None, content: bytes | None) -> Iterator[tuple]:
    stream = open_stream(content or b"")
    field_names = [field.lower() for field in _FIELDS.values()]
    while first_line := stream.readline():
        if first_line.isspace():
            continue
        fields = {}
        while line := stream.readline().strip():
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip()
        if not first_line.startswith(b"WARC/1.") or "content-length" not in fields:
            raise ValueError(
                f"{name} has no WARC record where {first_line[:40]!r} stands"
            )
        length = int(fields["content-length"])
        block = stream.read(length)
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        expected_digest = fields.get("warc-block-digest", "")
        is_corrupt = len(expected_digest) == len(
            "sha1:"
        ) + 32 and expected_digest != _digest(block)
        if len(block) < length or is_corrupt:
            raise ValueError(
                f"record {fields.get('warc-record-id')} of {name} is damaged"
            )
        payload_digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
        yield *map(fields.get, field_names), payload_digest, http_headers, payload

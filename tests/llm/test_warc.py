"""Test ARC to WARC conversion on synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.errors import PythonException

from airshed.llm.arc import parse_arc, read_arc
from airshed.llm.archive_files import read_files
from airshed.llm.warc import convert_arc, read_warc, write_warc
from airshed.session import create_local_dataframe
from tests.llm.corpus import assert_rows_equal, with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://inner.example/ 192.0.2.9 20000101000000 text/html 3\n\r\n\r\n\xff"
)


def record(
    block, url="http://a.example/", date="19970417175710", version=1, kind="text/html"
):
    v2_fields = " 302 0af3 http://b.example/ 17 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_filedesc_record(version):
    return record(
        b"%d 0 test\nURL ...\n" % version, "filedesc://old.arc", version=version
    )


def create_files_df(spark, *contents):
    rows = [(f"{index}.arc", content) for index, content in enumerate(contents)]
    return create_local_dataframe(spark, rows, "name string, content binary")


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_version_specific_fields_and_declared_lengths(pack):
    parts = [
        build_filedesc_record(1),
        record(
            HTTP_HEADER + RECORD_LIKE_PAYLOAD,
            "http://a.example/a b",
            kind="text/html; charset=x",
        ),
        build_filedesc_record(2),
        record(b"plain", "ftp://a.example/", version=2),
    ]
    _, v1_record, _, v2_record = records = list(
        parse_arc("old.arc", b"".join(map(pack, parts)))
    )
    assert [r.offset for r in records] == [len(b"".join(parts[:n])) for n in range(4)]
    assert [(r.version, r.damage) for r in records] == [(1, None)] * 2 + [(2, None)] * 2
    assert (v1_record.url, v1_record.content_type) == (
        "http://a.example/a b",
        "text/html; charset=x",
    )
    assert (v1_record.http_headers, v1_record.payload, v1_record.status) == (
        HTTP_HEADER,
        RECORD_LIKE_PAYLOAD,
        None,
    )
    assert (v2_record.http_headers, v2_record.payload) == (b"", b"plain")
    assert (v2_record.status, v2_record.location) == ("302", "http://b.example/")


def test_parser_reports_corruption_and_continues():
    content = (
        record(b"one") + b"stray\nbytes\n" + record(b"two") + record(b"three")[:-3]
    )
    assert [(r.damage, r.payload) for r in parse_arc("old.arc", content)] == [
        (None, b"one"),
        ("unparsed", b"stray\nbytes\n"),
        (None, b"two"),
        ("truncated", b"thr"),
    ]
    truncated_gzip = gzip.compress(record(b"one")) + gzip.compress(record(b"two"))[:20]
    assert [r.damage for r in parse_arc("old.arc", truncated_gzip)] == [
        None,
        "unreadable",
    ]


def test_record_is_written_with_synthesised_fields(spark, tmp_path):
    converted_df = convert_arc(
        read_arc(create_files_df(spark, record(HTTP_HEADER + b"body")))
    )
    write_warc(converted_df, str(tmp_path / "new folder"))
    [path] = (tmp_path / "new folder").glob("*.warc.gz")
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, "0.arc 0 http://a.example/ 19970417175710"
    )
    assert gzip.decompress(path.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{record_id.urn}>",
        "WARC-Date: 1997-04-17T17:57:10Z",
        "WARC-Target-URI: http://a.example/",
        "WARC-IP-Address: 192.0.2.1",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1(b'body')}",
        f"WARC-Block-Digest: sha1:{sha1(HTTP_HEADER + b'body')}",
        f"Content-Length: {len(HTTP_HEADER) + 4}",
        *("", "HTTP/1.0 200 OK", "Server: test", "", "body", "", ""),
    ]
    with pytest.raises(FileExistsError):
        write_warc(converted_df, str(tmp_path / "new folder"))


def test_edge_case_archives_round_trip(spark, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    content = build_filedesc_record(1) + b"stray\n"
    content += record(large_payload, "ftp://a.example/a b", date="200002291230")
    content += (
        record(HTTP_HEADER, date="20011345000000")
        + record(HTTP_HEADER + b"cut off")[:-4]
    )
    files_df = with_conflicting_columns(create_files_df(spark, content, b"", None))
    write_warc(
        convert_arc(read_arc(files_df.union(files_df))), str(tmp_path), file_bytes=500
    )
    actual_df = read_warc(read_files(spark, str(tmp_path)))
    expected = [
        ("warcinfo", "1997-04-17T17:57:10Z", None, None, b"1 0 test\nURL ...\n"),
        ("metadata", "1970-01-01T00:00:00Z", None, None, b"stray\n"),
        (
            "resource",
            "2000-02-29T12:30:00Z",
            "ftp://a.example/a%20b",
            None,
            large_payload,
        ),
        ("response", "1970-01-01T00:00:00Z", "http://a.example/", None, b""),
        (
            "response",
            "1997-04-17T17:57:10Z",
            "http://a.example/",
            "unspecified",
            b"cut ",
        ),
    ]
    columns = ("record_type", "date", "target_uri", "truncated", "payload")
    assert_rows_equal(actual_df.select(*columns), expected * 2)


def test_duplicates_across_files_become_revisits_of_earliest_capture(
    spark, as_if_large, tmp_path
):
    def build_captures(*years):
        bodies = (b"same", b"few")
        return b"".join(
            record(HTTP_HEADER + b, date=f"{year}0101")
            for year in years
            for b in bodies
        )

    arc_df = read_arc(
        create_files_df(spark, build_captures(2003, 2003), build_captures(2002, 2001))
    )
    write_warc(convert_arc(arc_df, min_revisit_bytes=4), str(tmp_path))
    records = read_warc(read_files(spark, str(tmp_path))).orderBy("date").collect()
    original, *revisits = (r for r in records if r.payload_digest == sha1(b"same"))
    assert (original.record_type, original.payload) == ("response", b"same")
    assert [
        (r.record_type, r.refers_to, r.refers_to_date, r.payload) for r in revisits
    ] == [("revisit", original.record_id, "2001-01-01T00:00:00Z", b"")] * 3
    assert {r.refers_to_uri for r in revisits} == {"http://a.example/"}
    assert sum(r.payload == b"few" for r in records) == 4


def test_writes_one_gzip_member_per_record_and_ignores_failed_attempt_files(
    spark, tmp_path
):
    write_warc(
        convert_arc(read_arc(create_files_df(spark, record(b"a") + record(b"b")))),
        str(tmp_path),
    )
    [path] = tmp_path.glob("*.warc.gz")
    first_member = zlib.decompressobj(zlib.MAX_WBITS + 16).decompress(path.read_bytes())
    assert first_member.count(b"WARC/1.1") == 1
    (tmp_path / "lost.warc.gz").write_bytes(path.read_bytes()[:-9])
    assert read_warc(read_files(spark, str(tmp_path))).count() == 2
    corrupted = gzip.decompress(path.read_bytes()).replace(
        b"\r\n\r\na\r\n", b"\r\n\r\nx\r\n"
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(create_files_df(spark, corrupted)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(convert_arc(read_arc(create_files_df(spark))), str(tmp_path))
    assert read_warc(read_files(spark, str(tmp_path))).isEmpty()

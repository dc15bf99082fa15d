import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PythonException

from lienbook.llm.arc import ArcReader
from lienbook.llm.warc import convert_arc, read_warc
from tests.support import collect_sorted_rows

# The archives in this file, including their corrupt records, are synthetic test data.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = b"\x00\xff\r\n\r\nWARC/1.1\r\n\nhttp://inner.example/ 0.0.0.0 20000101000000 text/html 3\nabc\n"


def make_record(version, url, content, date="19990102030405", length=None):
    v2_fields = "200 fac069 - 0 crawl.arc " if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} text/html {v2_fields}{len(content) if length is None else length}\n"
    return header.encode() + content + b"\n"


def make_version_block(version):
    return make_record(
        version,
        "filedesc://crawl.arc",
        f"{version} 0 Test\nURL IP-address Archive-date\n".encode(),
    )


def test_arc_reader_handles_both_versions_wrong_lengths_and_corrupt_records():
    data = [
        make_version_block(1),
        make_record(
            1, "http://a.example/with space", RECORD_LIKE_PAYLOAD, date="199901020304"
        ),
        b"not a header\n",
        make_record(1, "http://a.example/bad-date", b"x", date="19991399000000"),
        make_version_block(2),
        make_record(2, "http://b.example/short", b"abcdef", length=4),
        make_record(2, "http://b.example/cut", b"abc", length=10**15),
    ]
    reader = ArcReader(io.BufferedReader(io.BytesIO(b"".join(data))))
    _, valid, _, wrong_length, truncated = reader
    assert (valid.fields["url"], valid.content) == (
        "http://a.example/with space",
        RECORD_LIKE_PAYLOAD,
    )
    assert (valid.offset, valid.date.isoformat(), valid.whole) == (
        len(data[0]),
        "1999-01-02T03:04:00+00:00",
        True,
    )
    assert (
        wrong_length.content,
        wrong_length.whole,
        wrong_length.fields["checksum"],
        truncated.whole,
    ) == (b"abcd", False, "fac069", False)
    assert reader.skipped_bytes == len(data[2]) + len(data[3]) + len(b"ef\n")


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    folder = tmp_path_factory.mktemp("old crawl")
    v1_records = [
        make_version_block(1),
        make_record(
            1,
            "http://x.example/later",
            HTTP_HEADER + RECORD_LIKE_PAYLOAD,
            date="20050101000000",
        ),
        make_record(1, "http://x.example/long é", HTTP_HEADER + b"long " * 10**6),
        make_record(1, "dns:x.example", b"192.0.2.1"),
        *[make_record(1, "http://x.example/empty", HTTP_HEADER)] * 2,
    ]
    v2_records = [
        make_version_block(2),
        make_record(2, "http://x.example/earlier", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        make_record(2, "http://x.example/cut", HTTP_HEADER + b"half", length=999),
    ]
    (folder / "1999").mkdir()
    (folder / "one.arc").write_bytes(b"".join(v1_records))
    (folder / "1999" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (folder / "notes.txt").write_text("not an archive")
    return str(folder)


def test_conversion_is_lossless_and_idempotent(spark, crawl, tmp_path):
    report = convert_arc(spark, crawl, str(tmp_path))
    assert collect_sorted_rows(
        report, "responses", "revisits", "resources", "truncated"
    ) == [(2, 0, 0, 1), (2, 2, 1, 0)]
    rows = read_warc(spark, str(tmp_path)).collect()
    assert len({row.record_id for row in rows}) == 9 and all(row.intact for row in rows)
    rows_by_name = {row.url.rpartition("/")[2]: row for row in rows if row.url}

    earlier = rows_by_name["earlier"]
    later = rows_by_name["later"]
    assert (earlier.record_type, earlier.payload) == ("response", RECORD_LIKE_PAYLOAD)
    assert (later.record_type, later.payload, later.refers_to) == (
        "revisit",
        b"",
        earlier.record_id,
    )
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(RECORD_LIKE_PAYLOAD).digest()).decode()
    )
    assert (
        later.payload_digest == earlier.payload_digest == digest
        and later.http_headers.encode() == HTTP_HEADER
    )
    assert (
        later.headers["warc-refers-to-date"]
        == earlier.headers["warc-date"]
        == "1999-01-02T03:04:05Z"
    )
    assert rows_by_name["long%20%C3%A9"].payload == b"long " * 10**6
    assert (
        rows_by_name["dns:x.example"].record_type == "resource"
        and "warc-truncated" in rows_by_name["cut"].headers
    )

    output_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    convert_arc(spark, crawl, str(tmp_path))
    assert len(output_files) == 2 and output_files == {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, crawl, tmp_path):
    assert collect_sorted_rows(
        convert_arc(spark, crawl, str(tmp_path), min_revisit_bytes=1), "revisits"
    ) == [(0,), (1,)]


def test_handles_empty_input_digest_mismatch_and_malformed_file(spark, tmp_path):
    assert convert_arc(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:A\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "payload", "intact"
    ) == [(b"x", False)]
    (tmp_path / "b.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nx")
    with pytest.raises(PythonException, match="malformed"):
        read_warc(spark, str(tmp_path)).collect()

"""Convert legacy ARC archives to WARC, and read WARC archives.

Payloads are never shuffled: a first pass collects payload digests, Spark selects the original record for each digest,
and a second pass writes each file with its duplicates as revisit records. Task retries are idempotent, because record
IDs are derived from file names and offsets, and output files are committed by rename.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.llm.arc import VERSION_BLOCK_SCHEME, ArcReader, ArcRecord
from lienbook.llm.archive_files import (
    flat_map_files,
    list_archives,
    publishing,
    qualify_path,
    reading,
)
from lienbook.operators.skew import broadcast_if_small
from lienbook.storage import files
from lienbook.storage.scratch import materialize_to_scratch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = "name string, offset long, record_id string, url string, date string, http_headers string, digest string, size long"
_REPORT = "source string, target string, responses long, revisits long, resources long, truncated long, skipped_bytes long"
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, date timestamp, refers_to string, "
    "payload_digest string, intact boolean, headers map<string, string>, http_headers string, payload binary"
)

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file under ``source`` to ``<target>/<name>.warc.gz``.

    Version blocks become warcinfo records, HTTP exchanges become responses and everything else becomes a resource.
    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by
    ``precedence`` stays a response and the rest become revisit records that refer to it. ``precedence`` may use
    ``date`` (the default), ``url`` and ``http_headers``; ties are broken by file name and offset. Empty payloads get
    no special treatment.

    Records that do not match their declared length are kept and marked as truncated. Returns a report with one row
    per file, including the number of skipped bytes outside any record. The report is empty if there are no archives.
    """
    fs, target_path = files.resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path)
    archives, target = list_archives(spark, source, "arc"), qualify_path(spark, target)

    captures = materialize_to_scratch(
        flat_map_files(archives, _read_captures, _CAPTURE_SCHEMA), "captures"
    )
    captures = captures.where(F.col("size") >= min_revisit_bytes)
    sort_key = F.struct(
        F.col("date") if precedence is None else precedence, "name", "offset"
    )
    first_capture = F.min_by(F.struct("record_id", "url", "date"), sort_key)
    originals = captures.groupBy("digest", "size").agg(
        first_capture.alias("first"), F.count("*").alias("captures")
    )
    originals = materialize_to_scratch(
        originals.where("captures > 1").select("digest", "size", "first.*"), "originals"
    )
    # Each file's revisit list is bounded by its record count, however many files share a payload. Sort it because files
    # are assigned to tasks by row contents, which must be deterministic when rows are recomputed after executor loss.
    revisits = (
        captures.selectExpr("name", "offset", "digest", "size", "record_id AS own_id")
        .join(broadcast_if_small(originals), ["digest", "size"])
        .where("own_id != record_id")
        .groupBy("name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "record_id", "url", "date"))
            ).alias("revisits")
        )
    )

    def convert(archive: dict) -> list[dict]:
        return [
            _convert_file(
                archive, f"{target}/{archive['name']}.warc.gz", compression_level
            )
        ]

    return materialize_to_scratch(
        flat_map_files(archives.join(revisits, "name", "left"), convert, _REPORT),
        "conversions",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, one row per record. Malformed files raise an error.

    ``intact`` indicates whether the record's declared SHA-1 digests match its content. A revisit record has an empty
    ``payload``, and its ``refers_to`` is the ``record_id`` of the record that holds the payload.
    """
    return flat_map_files(
        list_archives(spark, folder, "warc"), _read_records, _RECORD_SCHEMA
    )


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _build_record_identifiers(name: str, record: ArcRecord) -> dict[str, str]:
    """Generate a deterministic record ID, which ARC lacks, and convert the URL and date to WARC format."""
    url = quote(record.fields["url"], safe=_URL_PUNCTUATION, errors="surrogateescape")
    date = record.date.isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{record.offset} {date} {url}")
    return {"record_id": f"<{record_uuid.urn}>", "url": url, "date": date}


def _is_response(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/")


def _read_captures(archive: dict) -> Iterator[dict]:
    with reading(archive["path"]) as stream:
        for record in ArcReader(stream):
            if record.whole and _is_response(record):
                headers, payload = _split_http(record.content)
                yield {
                    **_build_record_identifiers(archive["name"], record),
                    "name": archive["name"],
                    "offset": record.offset,
                    "http_headers": headers.decode("latin-1"),
                    "digest": _digest(payload),
                    "size": len(payload),
                }


def _convert_file(archive: dict, target: str, compression_level: int) -> dict:
    originals_by_offset = {
        revisit["offset"]: revisit for revisit in archive["revisits"] or []
    }
    type_counts, n_truncated = Counter(), 0
    with reading(archive["path"]) as stream, publishing(target) as output:
        reader = ArcReader(stream)
        for record in reader:
            headers, block = _arc_to_warc_record(
                archive["name"], record, originals_by_offset.get(record.offset)
            )
            # One gzip member per record lets other tools seek to any record.
            output.write(
                gzip.compress(_serialize(headers, block), compression_level, mtime=0)
            )
            type_counts[headers["WARC-Type"]] += 1
            n_truncated += not record.whole
    record_counts = {
        f"{record_type}s": type_counts[record_type]
        for record_type in ("response", "revisit", "resource")
    }
    error_counts = {"truncated": n_truncated, "skipped_bytes": reader.skipped_bytes}
    return {"source": archive["path"], "target": target} | record_counts | error_counts


def _arc_to_warc_record(
    name: str, record: ArcRecord, original: Mapping[str, str] | None
) -> tuple[dict[str, str], bytes]:
    """Convert an ARC record to the equivalent WARC headers and content block."""
    identifiers = _build_record_identifiers(name, record)
    fields = record.fields
    block = record.content
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": identifiers["record_id"],
        "WARC-Date": identifiers["date"],
    }
    if fields["url"].startswith(VERSION_BLOCK_SCHEME):
        return headers | {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}, block

    headers |= {
        "WARC-Target-URI": identifiers["url"],
        "Content-Type": fields["content_type"],
    }
    for field, header in (
        ("ip", "WARC-IP-Address"),
        ("checksum", "ARC-Checksum"),
        ("location", "ARC-Location"),
    ):
        if fields.get(field, "-") not in ("-", "0.0.0.0"):
            headers[header] = fields[field]
    if not record.whole:
        headers["WARC-Truncated"] = "unspecified"
    if not _is_response(record):
        return headers | {"WARC-Payload-Digest": _digest(block)}, block

    http_headers, payload = _split_http(block)
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
    }
    if original is None:
        return headers | {"WARC-Type": "response"}, block
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_headers


def _serialize(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    return b"".join([header_text.encode(errors="replace"), block, b"\r\n\r\n"])


def _read_records(archive: dict) -> Iterator[dict]:
    with reading(archive["path"]) as stream:
        for line in filter(bytes.strip, stream):
            headers = _parse_headers(stream) if line.startswith(b"WARC/1.") else {}
            length = headers.get("content-length", "")
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise ValueError(
                    f"{archive['path']} has a malformed record at {line[:40]!r}"
                )
            is_http = headers.get("content-type", "").startswith("application/http")
            http_headers, payload = _split_http(block) if is_http else (b"", block)
            digest_checks = [(headers.get("warc-block-digest", ""), block)]
            if headers.get("warc-type") != "revisit":
                digest_checks.append((headers.get("warc-payload-digest", ""), payload))
            yield {
                "file": archive["name"],
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": (
                    datetime.fromisoformat(headers["warc-date"])
                    if "warc-date" in headers
                    else None
                ),
                "refers_to": headers.get("warc-refers-to"),
                "payload_digest": headers.get("warc-payload-digest"),
                "intact": all(
                    expected == _digest(data)
                    for expected, data in digest_checks
                    if expected.startswith("sha1:")
                ),
                "headers": headers,
                "http_headers": http_headers.decode("latin-1"),
                "payload": payload,
            }


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line, keyed by lowercase name. Indented lines continue the previous header."""
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers

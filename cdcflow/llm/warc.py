"""WARC 1.1 archives (ISO 28500): writing captures, reading records, and assembling them into transactions.

Files are read and written through Spark's built-in data sources, so they can be on any file system Spark supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.blocks import Columns, Interim, map_batches
from cdcflow.llm.rows import text_or_empty
from cdcflow.operators.joins import join_on

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
CAPTURE_TYPES = ("response", "revisit", "resource")
RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "http_head string, payload binary, payload_bytes long, payload_digest string, fault string"
)
_FIELDS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Cap batches of parsed records by both count and size, so consecutive large pages can't exhaust a task's memory.
_BATCH_RECORDS, _BATCH_BYTES = 1024, 16 << 20
_PAYLOAD = _FIELDS.index("payload")
_CRLF = "\r\n"


def _base32(digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 base32."""
    parts = [
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*parts), _SPARK_BASE32, _RFC_BASE32)


def _concat_strings(*parts: str | Column) -> Column:
    return F.concat(
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ]
    )


def _record_id(record_type: str, digest_col: str) -> Column:
    """Derive a deterministic UUID from the capture's digest, so that a retried task writes the same ids."""
    digest = F.col(digest_col)
    variant = {"request": "8", "response": "9", "metadata": "a"}[record_type]
    groups = [
        digest.substr(1, 8),
        "-",
        digest.substr(9, 4),
        "-8",
        digest.substr(14, 3),
        f"-{variant}",
    ]
    return _concat_strings(
        "<urn:uuid:", *groups, digest.substr(18, 3), "-", digest.substr(21, 12), ">"
    )


def _record(headers: dict[str, str | Column], block: Column) -> Column:
    """Serialize a record without its trailing blank lines. Headers with a null value are omitted."""
    lines = [
        _concat_strings(f"{name}: ", value)
        for name, value in (headers | {"Content-Length": F.octet_length(block)}).items()
    ]
    return _concat_strings(
        F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines), _CRLF * 2, block
    )


def _build_capture_records(date: str) -> Column:
    """Serialize the request, response (or revisit) and metadata records of a capture."""
    is_revisit = F.col("original").isNotNull()
    common_headers = {"WARC-Date": date, "WARC-Target-URI": F.col("uri")}
    path = F.regexp_extract("uri", r"^[^:/?#]+://[^/?#]*/?([^#]*)", 1)
    host = F.regexp_extract("uri", r"^[^:/?#]+://([^/?#]*)", 1)
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id("request", "capture")}
        | common_headers
        | {"Content-Type": "application/http;msgtype=request"},
        _concat_strings("GET /", path, " HTTP/1.1\r\nHost: ", host, _CRLF * 2),
    )
    response_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    response = _record(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("response", "capture"),
            **common_headers,
            "WARC-Concurrent-To": _record_id("request", "capture"),
            "WARC-Refers-To": _record_id("response", "original"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Payload-Digest": _concat_strings("sha1:", _base32(F.col("digest"))),
            "Content-Type": "application/http;msgtype=response",
        },
        _concat_strings(response_prefix, F.col("size"), _CRLF * 2, F.col("html")),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", "capture")}
        | common_headers
        | {
            "WARC-Concurrent-To": _record_id("response", "capture"),
            "Content-Type": "application/warc-fields",
        },
        F.coalesce(_concat_strings("page-id: ", F.col("page_id"), _CRLF), F.lit("")),
    )
    return F.concat_ws(_CRLF * 2, request, response, metadata)


def _capture_digest(copy_number: Column) -> Column:
    """Compute a digest that uniquely identifies a capture. ``copy_number`` distinguishes duplicate rows."""
    return F.md5(
        F.concat_ws(
            " ",
            "uri",
            "digest",
            copy_number.cast("string"),
            F.col("page_id").cast("string"),
        )
    )


def _build_shared_payload_captures(pages: DataFrame, revisit_from: int) -> DataFrame:
    """Build captures for pages with duplicate payloads. Each payload is shuffled once, however many pages share it."""
    page_counts = Interim(
        pages.groupBy("page_id", "uri", "digest", "size").agg(
            F.count("*").alias("copies")
        )
    ).rows
    sort_key = F.struct(
        F.col("page_id").isNull(),
        "page_id",
        "uri",
        _capture_digest(F.lit(1)).alias("capture"),
    )
    originals = (
        page_counts.where(F.col("size") >= revisit_from)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
    )
    captures = page_counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    captures = join_on(
        captures.withColumn("capture", _capture_digest(F.col("copy"))),
        originals,
        ["digest"],
        "left",
    )
    captures = captures.withColumn(
        "original", F.nullif("first.capture", "capture")
    ).drop("first", "copy", "copies")
    payloads = pages.select("digest", "html").distinct()
    responses = join_on(
        captures.where(F.col("original").isNull()), payloads, ["digest"]
    )
    revisits = captures.where(F.col("original").isNotNull()).withColumn(
        "html", F.lit("")
    )
    return responses.unionByName(revisits.hint("rebalance"))


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_from: int = 0,
    date: datetime | None = None,
    captures_per_file: int = 5000,
) -> None:
    """Write a request, a response and a metadata record per ``(page_id, url, html)`` row, as gzipped WARC files.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the page with the smallest id is written as a
    response, and the others as revisits that refer to it and have no payload. The metadata record holds the
    ``page-id``. ``path`` must not exist yet, and ``date`` defaults to the current time.

    - ``html`` may have any content and length; null is treated as empty. A null or empty ``url`` becomes
      ``about:blank``. Spaces and line breaks in URLs are percent-encoded, and other control characters are dropped.
    - Every row gets its own capture, including duplicates. Ties on id are broken by URL, and null ids sort last.
      Empty input produces an archive with no records.
    - Other columns are ignored.
    """
    uri = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in " \r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    html = text_or_empty("html")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(uri, r"\p{Cntrl}", "").alias("uri"),
        F.sha1(html).alias("digest"),
        F.octet_length(html).alias("size"),
        html,
    )
    duplicate_digests = Interim(
        hashed_pages.groupBy("digest").count().where("count > 1").select("digest")
    ).rows
    # Pages with a unique payload are written without a shuffle, provided the duplicate digests can be broadcast.
    captures = join_on(
        hashed_pages, duplicate_digests, ["digest"], "left_anti"
    ).withColumns(
        {"capture": _capture_digest(F.lit(1)), "original": F.lit(None).cast("string")}
    )
    if not duplicate_digests.isEmpty():
        shared_captures = _build_shared_payload_captures(
            join_on(hashed_pages, duplicate_digests, ["digest"], "left_semi"),
            revisit_from,
        )
        captures = captures.unionByName(shared_captures)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    options = {
        "lineSep": _CRLF * 2,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    }
    captures.select(_build_capture_records(warc_date)).write.options(
        **options, maxRecordsPerFile=captures_per_file
    ).text(path)


def _read_headers(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    headers, values = {}, [""]
    while line := stream.readline().decode(errors="replace").rstrip(_CRLF):
        if line[0] in " \t":
            values[-1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
    return headers


def _read_record(stream: io.BufferedIOBase) -> tuple:
    headers = _read_headers(stream)
    get_header = {name: values[0] for name, values in headers.items()}.get
    length = get_header("content-length", "")
    http_head = None
    fault = None
    payload = (
        stream.read(int(length)) if length.isdecimal() and len(length) < 11 else None
    )
    if payload is None or len(payload) < int(length):
        payload, fault = payload or b"", (
            "cut off" if payload is not None else "no length"
        )
    if get_header("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http_head = http_head.decode("latin-1")
    header_values = map(
        get_header, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    links = headers.get("warc-concurrent-to", []), get_header("warc-refers-to")
    return *header_values, *links, http_head, payload, len(payload), digest, fault


def parse_archive(content: bytes) -> Iterator[tuple]:
    """Yield a ``RECORD_SCHEMA`` row per record in an uncompressed or gzipped (possibly multi-member) WARC file."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
    except (EOFError, OSError, zlib.error):
        yield None, None, None, None, [], None, None, b"", 0, None, "broken compression"


def batch_records(
    records: Iterable[tuple], limit: int = _BATCH_BYTES
) -> Iterator[list[tuple]]:
    """Group records into batches of at most ``limit`` payload bytes. An oversized record gets its own batch."""
    batch, batch_bytes = [], 0
    for record in records:
        if batch and (
            len(batch) == _BATCH_RECORDS or batch_bytes + len(record[_PAYLOAD]) > limit
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(record)
        batch_bytes += len(record[_PAYLOAD])
    if batch:
        yield batch


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    records = (
        record
        for batch in batches
        for file in batch["content"]
        for record in parse_archive(file.as_py())
    )
    for record_batch in batch_records(records):
        yield dict(
            zip(_FIELDS, map(list, zip(*record_batch, strict=True)), strict=True)
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one ``RECORD_SCHEMA`` row per record. Each file must fit in a task's memory.

    Records are framed by their ``Content-Length``, so a payload may safely look like a record. ``payload_bytes`` and
    the base32 SHA-1 ``payload_digest`` are computed from the bytes read. Corrupt data doesn't fail the job: it yields
    a row with a ``fault``, and parsing resumes at the next record, or the next file if decompression fails.
    """
    return map_batches(
        spark.read.format("binaryFile").load(path).select("content"),
        _parse_files,
        RECORD_SCHEMA,
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` of each record linked to a capture, directly or through one intermediate record."""
    declared_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links = declared_links.union(declared_links.select("other", "record_id"))
    is_capture = F.col("type").isin(*CAPTURE_TYPES)
    captures = records.where(is_capture).select(F.col("record_id").alias("other"))
    links = Interim(
        join_on(
            links,
            records.where(~is_capture).select("record_id"),
            ["record_id"],
            "left_semi",
        ).join(captures.withColumn("capture_id", F.col("other")), "other", "left")
    ).rows
    direct = links.where(F.col("capture_id").isNotNull()).select(
        "record_id", "capture_id"
    )
    non_capture_links = links.where(F.col("capture_id").isNull()).drop("capture_id")
    unresolved = join_on(
        non_capture_links, direct.select("record_id"), ["record_id"], "left_anti"
    )
    indirect = join_on(unresolved, direct.toDF("other", "capture_id"), ["other"])
    return direct.union(indirect.select("record_id", "capture_id")).distinct()


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture, with its ``response`` record and its ``requests`` and ``metadata`` records.

    A capture is a response, revisit or resource record, whose id is the ``capture_id``. Other records belong to it
    if ``WARC-Concurrent-To`` links them to it, in either direction and in any file, directly or through one
    intermediate record. ``original`` is the response that a revisit refers to, without its payload. ``records`` is
    scanned several times, so it should be a materialized table.

    - An orphaned request or metadata record gets its own row with a null ``response``. A record linked to several
      captures appears in each. Arrays are sorted by record id. A missing original is null.
    - Records are deduplicated by id. Records with a null id, or of other types, are dropped.
    - Empty input produces empty output. Other columns are ignored.
    """
    fields = [name for name in _FIELDS if name in records.columns]
    records = records.select(*fields).where(F.col("record_id").isNotNull())
    record = F.struct(*[name for name in fields if name != "concurrent_to"])

    related = records.where(F.col("type").isin("request", "metadata")).select(
        "record_id", record.alias("record")
    )
    with_capture_ids = join_on(
        related, _resolve_capture_ids(records), ["record_id"], "left"
    )
    related_by_capture = with_capture_ids.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        *[
            F.sort_array(
                F.collect_set(
                    F.when(F.col("record.type") == record_type, F.col("record"))
                )
            ).alias(name)
            for record_type, name in (("request", "requests"), ("metadata", "metadata"))
        ]
    )
    captures = records.where(F.col("type").isin(*CAPTURE_TYPES)).dropDuplicates(
        ["record_id"]
    )
    summary = F.struct(
        "record_id", "target_uri", "date", "payload_bytes", "payload_digest"
    )
    originals = captures.select(
        F.col("record_id").alias("wanted"), summary.alias("original")
    )
    # Give responses a unique join key that never matches, to avoid skew from many null keys landing in one task.
    join_key = F.coalesce("refers_to", F.concat("record_id", F.lit(" ")))
    responses = captures.select(
        F.col("record_id").alias("capture_id"),
        record.alias("response"),
        join_key.alias("wanted"),
    )
    nested = join_on(responses, originals, ["wanted"], "left").join(
        related_by_capture, "capture_id", "full"
    )
    empty_array = F.array().cast(related_by_capture.schema["requests"].dataType)
    array_cols = [
        F.coalesce(name, empty_array).alias(name) for name in ("requests", "metadata")
    ]
    return nested.select("capture_id", "response", "original", *array_cols)

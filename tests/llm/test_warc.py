"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from cdcflow.llm.queries import warc_round_trip
from cdcflow.llm.warc import (
    assemble_captures,
    batch_records,
    parse_archive,
    read_warc,
    write_warc,
)
from tests.llm.corpus import collect_multiset

PAGE_SCHEMA = "page_id long, url string, html string, digest string"
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def record(kind, name, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <{name}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip_with_revisits_and_edge_case_rows(spark, root):
    long_html = "é\0" * 400_000
    html_by_id = {
        5: "<p>a</p>",
        2: "<p>a</p>",
        -1: None,
        7: "",
        8: EMBEDDED_WARC_HEADER,
        9: long_html,
        None: long_html,
    }
    rows = [
        (n, "http://example.org/a b\r\nX: y" if n else None, html, "clash")
        for n, html in html_by_id.items()
    ]
    rows += [rows[1], (5, None, "other", None)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{root}/pages.parquet")
    expected = [
        (5, "<p>a</p>", 2),
        (2, "<p>a</p>", None),
        (2, "<p>a</p>", 2),
        (-1, "", None),
        (7, "", -1),
    ]
    expected += [
        (8, EMBEDDED_WARC_HEADER, None),
        (9, long_html, None),
        (None, long_html, 9),
        (5, "other", None),
    ]
    assert Counter(map(tuple, warc_round_trip(spark, root).collect())) == Counter(
        (
            n,
            len(html.encode()),
            sha1(html),
            "response" if original_id is None else "revisit",
            original_id,
            1,
        )
        for n, html, original_id in expected
    )


def test_archives_are_well_formed_and_small_payloads_are_not_deduplicated(spark, root):
    rows = [
        (n, f"https://example.org/{n}?q", "tiny" if n < 2 else "large enough", None)
        for n in range(4)
    ]
    write_warc(spark.createDataFrame(rows, PAGE_SCHEMA), f"{root}/out", revisit_from=5)
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(root, "out").glob("part-*")
    )
    assert (
        data.startswith(b"WARC/1.1\r\n")
        and data.endswith(b"\r\n\r\n")
        and data.count(b"\r\n\r\nWARC/1.1\r\n") == 11
    )
    assert b"GET /2?q HTTP/1.1\r\nHost: example.org\r\n" in data
    assert (
        data.count(f"WARC-Payload-Digest: sha1:{sha1('large enough')}\r\n".encode())
        == 2
    )
    captures_df = assemble_captures(read_warc(spark, f"{root}/out"))
    assert collect_multiset(
        captures_df, "response.type", "response.payload", "original.target_uri"
    ) == {
        ("response", b"tiny", None): 2,
        ("response", b"large enough", None): 1,
        ("revisit", b"", "https://example.org/2?q"): 1,
    }


def test_links_concurrent_records_in_both_directions_and_across_files(spark, root):
    def concurrent_to(name):
        return f"WARC-Concurrent-To: <{name}>"

    records_a = [
        record("warcinfo", "info"),
        record("response", "r1", concurrent_to("q1")),
        record("request", "q2", concurrent_to("r2")),
    ]
    records_a += [
        record("metadata", "both", concurrent_to("r1"), concurrent_to("r2")),
        record("request", "lost", concurrent_to("nowhere")),
    ]
    records_b = [
        record("request", "q1"),
        record("response", "r2"),
        record("metadata", "m1", concurrent_to("q1")),
        records_a[1],
    ]
    records_b += [record("revisit", "r3", "WARC-Refers-To: <gone>")]
    Path(root, "a.warc").write_bytes(b"".join(records_a))
    Path(root, "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records_b)))
    captures_df = assemble_captures(read_warc(spark, root))
    actual_df = captures_df.select(
        "capture_id",
        "response.type",
        "requests.record_id",
        "metadata.record_id",
        "original",
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("<lost>", None, ["<lost>"], [], None),
        ("<r1>", "response", ["<q1>"], ["<both>", "<m1>"], None),
        ("<r2>", "response", ["<q2>"], ["<both>"], None),
        ("<r3>", "revisit", [], [], None),
    ]


def test_parser_reports_corrupt_records_and_continues():
    valid = record(
        "resource", "a", "WARC-Target-URI: folded", " line", block=b"0123456789"
    )
    corrupt = (
        valid.replace(b"Length: 10", b"Length: ten") + b"junk\n" + valid + valid[:-8]
    )
    assert [(row[2], row[-1]) for row in parse_archive(corrupt)] == [
        ("folded line", error) for error in ("no length", None, "cut off")
    ]
    assert [
        row[-1]
        for row in parse_archive(gzip.compress(valid) + gzip.compress(valid)[:30])
    ][-1] == "broken compression"


def test_batches_split_at_byte_limit_and_isolate_oversized_records():
    sizes = [40, 60, 1, 500, 0, 100, 100]
    archive = b"".join(
        record("resource", n, block=b"x" * size) for n, size in enumerate(sizes)
    )
    batches = list(batch_records(parse_archive(archive), limit=100))
    assert [[row[8] for row in batch] for batch in batches] == [
        [40, 60],
        [1],
        [500],
        [0, 100],
        [100],
    ]
    assert [row for batch in batches for row in batch] == list(parse_archive(archive))
    assert [
        len(batch)
        for batch in batch_records(parse_archive(record("resource", "a") * 1025))
    ] == [1024, 1]


def test_handles_empty_input(spark, root):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{root}/pages.parquet")
    assert warc_round_trip(spark, root).isEmpty()

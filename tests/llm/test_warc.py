"""All pages and archives are synthetic, and some archives are intentionally corrupt."""

import gzip
import zlib
from datetime import datetime

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import rows_of, settings, table
from wardbook.llm import warc
from wardbook.llm.captures import assemble_captures
from wardbook.llm.warc_records import digest

NOON = datetime(2026, 5, 1, 12)


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def make_warc_record(
    record_type: str, record_id: str | None, *concurrent_to: str, block=b"", extra=""
) -> bytes:
    lines = [f"WARC-Record-ID: <{record_id}>"] * bool(record_id)
    lines += [f"warc-concurrent-to:\r\n <{linked_id}>" for linked_id in concurrent_to]
    lines += ["Content-Type: text/plain", f"{extra}Content-Length: {len(block)}"]
    header = "\r\n".join(["WARC/1.0", f"WARC-Type: {record_type}", *lines])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def summarise_captures(captures) -> list[tuple]:
    columns = (
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    )
    return rows_of(captures.select(*columns))


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_record = make_warc_record("response", "inner").decode()
    htmls = [
        "<p>é😀\0</p>",
        "\r\n\r\n",
        f"{nested_record}{nested_record}",
        "\r\n\r\nWARC",
        "x" * 20_000_000,
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [rows[0], (None, "http://example.com/a b\r\nc", "no id"), (9, None, None)]
    warc.write_archives(make_pages(spark, rows), f"{tmp_path}/out", NOON)
    captures = assemble_captures(warc.read_archives(spark, f"{tmp_path}/out")).collect()

    by_page_id = {
        capture.metadata[0].fields.get("page-id"): capture for capture in captures
    }
    actual = {
        page_id: (c.target_uri, c.response.payload) for page_id, c in by_page_id.items()
    }
    expected = {str(n): (url, html.encode()) for n, url, html in rows[:5]}
    expected |= {
        None: ("http://example.com/a%20b%0D%0Ac", b"no id"),
        "9": ("about:blank", b""),
    }
    assert actual == expected and len(captures) == 7
    summaries = {
        (r.status, r.date, r.fault, len(requests)) for *_, r, requests, _ in captures
    }
    assert summaries == {(200, "2026-05-01T12:00:00Z", None, 1)}


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    rows = [(1, "http://example.com/a?b#c", "one"), (2, "http://example.com", "two")]
    warc.write_archives(make_pages(spark, rows), f"{tmp_path}/out", NOON)
    data = b"".join(f.read_bytes() for f in tmp_path.glob("out/[!._]*.warc.gz"))
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert len(members) == 6 and decompressor.eof
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert any(
        b"GET /a?b HTTP/1.1\r\nHost: example.com\r\n" in member for member in members
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_duplicate_payloads_become_revisits_unless_below_min_size(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", ["a hot page", "ok"][n % 2])
        for n in range(2, 2002)
    ]
    warc.write_archives(
        make_pages(spark, rows), f"{tmp_path}/out", NOON, min_revisit_bytes=3
    )
    records = warc.read_archives(spark, f"{tmp_path}/out", payloads=False)
    [original] = records.filter(
        "payload_bytes = 10 and record_type = 'response'"
    ).collect()
    revisits = records.filter("record_type = 'revisit'")
    revisits = revisits.groupBy("refers_to", "payload_digest").count()
    assert (original.target_uri, original.payload) == ("http://example.com/2", None)
    assert rows_of(revisits) == [(original.record_id, digest(b"a hot page"), 999)]


def test_concurrent_to_links_resolve_bidirectionally_across_files(spark, tmp_path):
    first_file = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("response", "a", "a-q", "gone"),
    ]
    first_file += [
        make_warc_record("request", "b-q", "b"),
        make_warc_record("request", "lone"),
    ]
    first_file += [
        make_warc_record("metadata", "a-m2", "a"),
        make_warc_record("metadata", "a-m1", "a-q"),
    ]
    second_file = (
        make_warc_record("request", "a-q", "a")
        + make_warc_record("revisit", "b")
        + make_warc_record("metadata", "ab", *"ab")
    )
    (tmp_path / "one.warc").write_bytes(b"".join(first_file))
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(second_file * 2 + make_warc_record("resource", None))
    )
    *with_id, without_id = summarise_captures(
        assemble_captures(warc.read_archives(spark, str(tmp_path)))
    )
    assert with_id == [
        ("<a>", "response", ["<a-q>"], ["<a-m1>", "<a-m2>", "<ab>"]),
        ("<b>", "revisit", ["<b-q>"], ["<ab>"]),
        ("<lone>", None, ["<lone>"], []),
    ]
    assert without_id[1:] == ("resource", [], [])


def test_oversized_capture_is_split_into_parts(spark, tmp_path):
    metadata_records = (
        make_warc_record("metadata", f"m{n}", "hot") for n in range(3000)
    )
    (tmp_path / "hot.warc").write_bytes(
        make_warc_record("response", "hot") + b"".join(metadata_records)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        parts = summarise_captures(
            assemble_captures(warc.read_archives(spark, str(tmp_path)), max_nested=500)
        )
    assert [part[:2] for part in parts] == [("<hot>", None)] * 5 + [
        ("<hot>", "response")
    ]
    assert (
        len({record_id for part in parts for record_id in part[3]})
        == 3000
        > 5 * len(parts[0][3])
    )


def test_reader_recovers_after_corrupt_records(spark, tmp_path):
    wrong_digest_header = f"WARC-Payload-Digest: sha1:{digest(b'a')}\r\n"
    records = [
        make_warc_record("response", "long", block=b"x" * 900).replace(
            b"x" * 900, b"cut"
        ),
        make_warc_record(
            "resource", "fine", block=make_warc_record("response", "archived")
        ),
        make_warc_record("response", "unsized").replace(b"Length: 0", b"Length: some"),
        make_warc_record("response", "altered", block=b"b", extra=wrong_digest_header),
        make_warc_record("response", "last", block=b"broken off")[:-9],
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(records))
    faults = [row.fault for row in warc.read_archives(spark, str(tmp_path)).collect()]
    assert faults == [
        "wrong length",
        None,
        "bad header",
        "wrong digest",
        "wrong length",
    ]


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(make_pages(spark, []), f"{tmp_path}/out", NOON)
    assert assemble_captures(warc.read_archives(spark, f"{tmp_path}/out")).isEmpty()

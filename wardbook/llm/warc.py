"""Write pages to WARC files, and read WARC files into a DataFrame of records.

I/O uses Spark's text source and sink, so archives work on any storage Spark supports, are
streamed rather than loaded into memory, and are not duplicated by task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardbook.llm.arrays import split_text_batches
from wardbook.llm.corpus import map_batches, sieve
from wardbook.llm.warc_records import (
    RECORD_BOUNDARY,
    compress_record,
    digest,
    parse_records,
)
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize
from wardbook.sources.filesystem import FilePath

PAGE_ID_FIELD = "page-id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "status": pa.int32(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each page produces a request, a response and a metadata record containing its id, all dated
    ``captured_at`` (UTC). Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the smallest id (nulls last) gets the response, and the others get a revisit record that refers
    to it. Null html is treated as empty, a null URL becomes ``about:blank``, and duplicate rows
    are written once.
    """
    rows = _resolve_revisits(pages, min_revisit_bytes)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    members = map_batches(
        rows, partial(_encode_gzip_members, date=date), "value binary"
    )
    members.select(F.col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    output_path = FilePath(pages.sparkSession, output_dir)
    for name in output_path.names():
        (output_path / name).rename(name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, returning one row per record.

    Each row has the source ``file`` and the record's fields. Size and digest are computed from the
    payload as read, except that revisits report their declared digest. The payload itself is
    included only if ``payloads`` is true. Corrupt records have ``fault`` set and do not affect
    other records. Large uncompressed files are split across tasks. If a split falls inside a
    block that contains nested WARC records, that block is also reported as corrupt.
    """
    chunks = spark.read.text(path, lineSep=RECORD_BOUNDARY.decode())
    chunks = chunks.select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
    parse_fn = partial(_parse_record_batches, payloads=payloads)
    return map_batches(
        chunks.toDF("file", "text"), parse_fn, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _resolve_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate pages and add each revisit's ``original``, shuffling only duplicate payloads."""

    def prepare_pages(df: DataFrame) -> DataFrame:
        payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
        page_id = F.col("page_id").cast("long")
        url = F.coalesce(F.col("url"), F.lit("about:blank"))
        page = F.struct(
            page_id.isNull().alias("unnamed"), page_id.alias("id"), url.alias("url")
        )
        content_hash = F.sha2(payload, 256)
        return df.select(
            page.alias("page"), payload.alias("text"), content_hash.alias("content")
        )

    hash_index = materialize(prepare_pages(pages).drop("text"), "payloads")
    originals = hash_index.groupBy("content").agg(
        F.min("page").alias("first"), F.count("*").alias("n")
    )
    originals = materialize(originals.where(F.col("n") > 1).drop("n"), "originals")
    duplicates = skew_join(
        hash_index, originals, ["content"], "left_semi", spread_by=["page"]
    )
    candidates, unique_pages = sieve(
        pages, duplicates.select(F.col("page.id").alias("page_id")), "page_id"
    )
    candidates = prepare_pages(candidates).dropDuplicates(["page", "content"])
    candidates = skew_join(
        candidates,
        originals,
        ["content"],
        "left",
        spread_by=["page"],
        sample_from=hash_index,
    )
    is_revisit = (F.col("first") != F.col("page")) & (
        F.octet_length("text") >= min_revisit_bytes
    )
    candidates = candidates.withColumn(
        "original", F.when(is_revisit, F.col("first"))
    ).drop("first")
    return prepare_pages(unique_pages).unionByName(candidates, allowMissingColumns=True)


def _encode_gzip_members(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode each page as gzip members, omitting the final byte.

    The sink restores it as the line separator. It is always zero because it is the most
    significant byte of the size of the short metadata record.
    """
    for batch in split_text_batches(batches):
        captures = [
            _serialize_capture(date=date, **row)[:-1] for row in batch.to_pylist()
        ]
        yield pa.record_batch({"value": pa.array(captures, pa.binary())})


def _serialize_capture(
    page: dict, text: bytes, content: str, original: dict | None, date: str
) -> bytes:
    uri = quote(page["url"], _URI_SAFE_CHARACTERS)
    request_id, response_id, metadata_id = _generate_record_ids(page, content)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        return compress_record(
            {
                **headers,
                "WARC-Target-URI": uri,
                **extra_headers,
                "Content-Type": content_type,
            },
            block,
        )

    host, _, target = uri.partition("#")[0].partition("//")[2].partition("/")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += b"Content-Length: %d\r\n\r\n" % len(text)
    response_headers = {
        "WARC-Concurrent-To": request_id,
        "WARC-Payload-Digest": f"sha1:{digest(text)}",
    }
    if original:
        response_headers["WARC-Profile"] = _REVISIT_PROFILE
        response_headers["WARC-Refers-To"] = _generate_record_ids(original, content)[1]
        response_headers["WARC-Refers-To-Target-URI"] = quote(
            original["url"], _URI_SAFE_CHARACTERS
        )
        response_headers["WARC-Refers-To-Date"] = date
    record_type, response = (
        ("revisit", response) if original else ("response", response + text)
    )
    fields = b"" if page["unnamed"] else f"{PAGE_ID_FIELD}: {page['id']}\r\n".encode()
    metadata_headers = {"WARC-Concurrent-To": response_id}
    return (
        build_record(
            "request", request_id, "application/http; msgtype=request", request, {}
        )
        + build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            response,
            response_headers,
        )
        + build_record(
            "metadata", metadata_id, "application/warc-fields", fields, metadata_headers
        )
    )


def _generate_record_ids(page: dict, content_hash: str) -> list[str]:
    """Generate deterministic ids for a page's request, response and metadata records."""
    name = f"{page['id']} {page['url']} {content_hash}"
    return [f"<{uuid5(NAMESPACE_URL, f'{name} {index}').urn}>" for index in range(3)]


def _parse_record_batches(
    batches: Iterable[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RECORDS_SCHEMA))
        )

    chunks = (
        row
        for batch in split_text_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for record in parse_records(map(itemgetter(1), file_chunks)):
            rows.append(
                (file, *(record if payloads else record._replace(payload=None)))
            )
            buffered_bytes += record.payload_bytes + len(file)
            if buffered_bytes > _BATCH_BYTES:
                yield to_record_batch(rows)
                rows, buffered_bytes = [], 0
    yield to_record_batch(rows)

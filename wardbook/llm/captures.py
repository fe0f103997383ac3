"""Group WARC records into one nested row per capture.

A capture is a response, revisit or resource record, plus the request and metadata records linked
to it by ``WARC-Concurrent-To``. Crawlers differ in which record holds the reference and may write
the records to different files, so links are resolved in both directions by joining on ids only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.scratch import materialize

_RESPONSE_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, max_nested: int = 1000) -> DataFrame:
    """Group the records from :func:`~wardbook.llm.warc.read_archives` into nested captures.

    Returns ``capture_id``, ``part``, ``target_uri``, the ``response``, and arrays of ``requests``
    and ``metadata`` sorted by id. Metadata may also be linked through the request. A record with
    no linked response gets its own row, with a null response. Records are deduplicated by id, and
    missing ids are generated. Other record types are dropped.

    A capture with more than ``max_nested`` records is split into parts of roughly that size.
    Part 0 holds the response and is the only part of an unsplit capture.
    """
    # Materialize both sides of each join so adaptive query execution can split skewed partitions.
    records = _deduplicate_records(records)
    capture_map_df = materialize(_map_records_to_captures(records), "homes")
    part_counts_df = capture_map_df.groupBy("capture").agg(
        F.ceil(F.count("*") / max_nested).alias("parts")
    )
    part_counts_df = materialize(part_counts_df.filter(F.col("parts") > 1), "parts")
    refs_df = records.select(
        F.col("id").alias("capture"), _record_reference(F.col("record")).alias("name")
    )
    capture_map_df = capture_map_df.join(
        materialize(part_counts_df.join(refs_df, "capture"), "parts"), "capture", "left"
    )
    assigned_df = records.join(capture_map_df, "id", "left").select(
        F.coalesce("capture", "id").alias("capture"),
        F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)).alias("part"),
        "name",
        "record",
    )
    grouped_df = assigned_df.groupBy("capture", "part").agg(
        F.collect_list("record").alias("records"), F.max("name").alias("name")
    )

    def filter_by_type(*types: str) -> Column:
        matches = F.filter("records", lambda record: record.record_type.isin(*types))
        return F.array_sort(matches, _compare_ids)

    response = F.get(filter_by_type(*_RESPONSE_TYPES), 0)
    capture_ref = F.coalesce(
        "name", _record_reference(F.coalesce(response, F.col("records")[0]))
    )
    return grouped_df.select(
        capture_ref.record_id.alias("capture_id"),
        "part",
        capture_ref.target_uri.alias("target_uri"),
        response.alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def _hash_record_id(record_id: Column) -> Column:
    """Hash a record id to 128 bits, about a third of its size as a string."""
    return F.unhex(F.md5(record_id))


def _record_reference(record: Column) -> Column:
    return F.struct(
        record.record_id.alias("record_id"), record.target_uri.alias("target_uri")
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    identity_json = F.to_json(
        F.struct("record_type", "target_uri", "date", "payload_digest")
    )
    synthetic_id = F.concat(
        F.lit("<urn:sha256:"), F.sha2(identity_json, 256), F.lit(">")
    )
    records = records.filter(
        F.col("record_type").isin(*_RESPONSE_TYPES, *_RELATED_RECORD_TYPES)
    )
    records = records.withColumn("record_id", F.coalesce("record_id", synthetic_id))
    keyed_df = records.select(
        _hash_record_id(F.col("record_id")).alias("id"), F.struct("*").alias("record")
    )
    return materialize(keyed_df.dropDuplicates(["id"]), "records")


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map the ``id`` of each request and metadata record to every ``capture`` it belongs to."""
    types_df = records.select("id", F.col("record.record_type").alias("type"))
    linked_id = F.explode("record.concurrent_to").alias("to")
    links_df = records.select("id", "record.record_type", linked_id)
    links_df = links_df.select(
        F.col("id").alias("from"),
        "record_type",
        _hash_record_id(F.col("to")).alias("id"),
    )
    src = F.struct(F.col("from").alias("id"), F.col("record_type").alias("type"))
    dst = F.struct("id", "type")
    edge_structs = (
        F.struct(a.alias("near"), b.alias("far")) for a, b in ((src, dst), (dst, src))
    )
    edges_df = links_df.join(types_df, "id").select(F.inline(F.array(*edge_structs)))
    edges_df = materialize(
        edges_df.filter(F.col("near.type").isin(*_RELATED_RECORD_TYPES)), "ties"
    )

    def get_edges_to(*dst_types: str) -> DataFrame:
        return edges_df.filter(F.col("far.type").isin(*dst_types)).select(
            "near.id", "far.id"
        )

    direct_df = get_edges_to(*_RESPONSE_TYPES).toDF("id", "capture")
    request_captures_df = direct_df.toDF("request", "capture")
    indirect_df = (
        get_edges_to("request")
        .toDF("id", "request")
        .join(request_captures_df, "request")
    )
    return direct_df.union(indirect_df.select("id", "capture")).distinct()


def _compare_ids(one: Column, other: Column) -> Column:
    one, other = one.record_id, other.record_id
    return F.when(one < other, -1).when(one > other, 1).otherwise(0)

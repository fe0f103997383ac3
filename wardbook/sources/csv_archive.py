"""Read and export CSV deliveries archived as a table with one row per line.

Each ``source_name`` and ``file_name`` pair identifies a file, whose header is the row with the
lowest ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.skew import get_shuffle_partitions, skew_join
from wardbook.schemas import LINE_NO
from wardbook.scratch import materialize
from wardbook.sources.csv_files import FILE, Delivery
from wardbook.sources.csv_quoting import split_fields

_ARCHIVE_SCHEMA = (
    "line_no bigint, source_name string, file_name string, line_text string"
)
_MIN_LINES_PER_PART = 20_000
_MAX_LINES_PER_PART = 1_000_000


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{data_dir}/csv_lines.parquet")


def parse_archive(lines: DataFrame) -> Delivery:
    """Parse archived lines directly, without exporting them to CSV files first."""
    path = F.struct(*FILE).alias("path")
    headers = lines.groupBy(*FILE).agg(
        F.min(LINE_NO).alias(LINE_NO),
        split_fields(F.min_by("line_text", LINE_NO)).alias("header"),
    )
    headers = materialize(headers, "headers")
    records = lines.filter(F.col("line_text") != "").join(headers, LINE_NO, "left_anti")
    return Delivery(
        headers.select(path, *FILE, "header"),
        records.select(path, LINE_NO, "line_text"),
        split_fields(F.col("line_text")),
    )


def lay_out(
    lines: DataFrame, output_dir: str, lines_per_part: int | None = None
) -> None:
    """Append archived lines to ``output_dir`` as CSV files with a leading ``line_no`` column.

    Files longer than ``lines_per_part`` (by default, roughly one task's input) are split into
    several part files. Every part starts with the header.
    """
    files = lines.groupBy(*FILE).agg(
        F.min(LINE_NO).alias("header_line"), F.count("*").alias("n")
    )
    if lines_per_part is None:
        lines_per_task = lines.count() // get_shuffle_partitions(lines)
        lines_per_part = min(
            max(lines_per_task, _MIN_LINES_PER_PART), _MAX_LINES_PER_PART
        )
    is_header = F.col(LINE_NO) == F.col("header_line")
    part_count = F.ceil(F.col("n") / lines_per_part)
    all_parts = F.sequence(F.lit(0), part_count - 1)
    assigned_part = F.array(F.pmod(F.xxhash64(LINE_NO), part_count))
    line_no = F.when(is_header, LINE_NO).otherwise(F.col(LINE_NO).cast("string"))
    parts = skew_join(
        lines, materialize(files, "files"), FILE, spread_by=[LINE_NO]
    ).select(
        *(_encode_dir_name(name).alias(name) for name in FILE),
        F.explode(F.when(is_header, all_parts).otherwise(assigned_part)).alias("part"),
        LINE_NO,
        F.concat_ws(",", line_no, "line_text").alias("value"),
    )
    sorted_df = parts.repartition(*FILE, "part").sortWithinPartitions(
        *FILE, "part", LINE_NO
    )
    sorted_df.drop(LINE_NO).write.mode("append").partitionBy(*FILE, "part").text(
        output_dir
    )


def parse_laid_out(lines: DataFrame) -> Delivery:
    """Parse lines read from the output of :func:`lay_out`, restoring file names and line numbers."""
    line_no = F.substring_index("line_text", ",", 1)
    text = F.substr("line_text", F.length(line_no) + 2)
    is_header = line_no == LINE_NO
    file_columns = map(_decode_dir_name, FILE)
    files = lines.filter(is_header).select("path", *file_columns, split_fields(text))
    records = lines.filter(~is_header & (text != "")).withColumn(
        LINE_NO, line_no.try_cast("bigint")
    )
    headers = materialize(files.toDF("path", *FILE, "header"), "headers")
    return Delivery(headers, records, split_fields(text))


def _encode_dir_name(column: str) -> Column:
    """URL-encode a column, using ``~`` for ``%`` so Spark's writer and URIs don't re-escape it."""
    return F.translate(
        F.replace(F.url_encode(column), F.lit("*"), F.lit("%2A")), "%", "~"
    )


def _decode_dir_name(column: str) -> Column:
    encoded = F.regexp_extract(
        "path", f".*/{column}=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/", 1
    )
    return F.url_decode(F.translate(encoded, "~", "%"))

"""Plans that read and validate CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.numbers import key_status, parse_key
from wardbook.operators.ordered import SkewAwareWindow
from wardbook.plans.workspace import resolve_output_dir
from wardbook.schemas import APPOINTMENTS, LINE_NO, SourceSpec
from wardbook.scratch import materialize, scratch_path
from wardbook.sources import csv_archive
from wardbook.sources.csv_files import Delivery, read_delivery, scan_lines
from wardbook.sources.drift import ALL_COLUMNS, detect_schema_drift
from wardbook.sources.extract import parse_source_value
from wardbook.sources.tables import publish


def stage_and_read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Stage the archived delivery as CSV files in scratch space and read them back."""
    staging_dir = scratch_path(spark, "delivery")
    csv_archive.lay_out(csv_archive.read_archive(spark, data_dir), staging_dir)
    return csv_archive.parse_laid_out(scan_lines(spark.read, staging_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered record with its line number, mapping fields to columns by header."""
    records = stage_and_read_delivery(spark, data_dir).records(ALL_COLUMNS)
    return records.select(LINE_NO, "source_name", *ALL_COLUMNS)


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and type mismatches in each delivered file."""
    return detect_schema_drift(
        csv_archive.parse_archive(csv_archive.read_archive(spark, data_dir))
    )


def nullable_int_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered appointment's ``patient_id`` as an exact integer, with a parse status."""
    delivery = csv_archive.parse_archive(csv_archive.read_archive(spark, data_dir))
    raw_value = F.col("patient_id")
    return delivery.records(["patient_id"], APPOINTMENTS.name).select(
        LINE_NO,
        raw_value.alias("raw_value"),
        parse_key(raw_value).alias("patient_id"),
        key_status(raw_value).alias("status"),
    )


def recover_records(
    spark: SparkSession, input_dir: str, spec: SourceSpec, output_dir: str | None = None
) -> DataFrame:
    """Read and number a source's CSV records, flagging malformed ones with ``is_broken``.

    Malformed records are also saved to ``broken_records`` with their file, line and raw text.
    """
    delivery = read_delivery(spark, input_dir)
    malformed = publish(
        delivery.broken, f"{resolve_output_dir(spark, output_dir)}/broken_records"
    )
    records = materialize(delivery.records(list(spec.columns), spec.name), "records")
    window = SkewAwareWindow.of(records, ["source_name"], [LINE_NO])
    numbered = window.sum_before("earlier", F.lit(1)).rows
    return numbered.join(malformed.select(LINE_NO, "raw_text"), LINE_NO, "left").select(
        (F.col("earlier") + 1).alias("record_no"),
        *(
            parse_source_value(F.col(name), dtype).alias(name)
            for name, dtype in spec.columns.items()
        ),
        F.col("raw_text").isNotNull().alias("is_broken"),
    )

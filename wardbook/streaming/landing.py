"""Streaming ingestion of CSV files into landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.schemas import LINE_NO, SOURCES, SourceSpec
from wardbook.session import run_in_parallel
from wardbook.sources.csv_archive import parse_laid_out
from wardbook.sources.csv_files import FILE, Delivery, parse_lines, scan_lines
from wardbook.streaming.feed_job import FeedJob, create_file_stream_reader

_COUNT_COLUMNS = ("record_count", "incomplete_records")
_MALFORMED_RECORDS_SCHEMA = (
    "source_name string, file_name string, line_in_file bigint, raw_text string"
)
_LEDGER_SCHEMA = "source_name string, file_name string, record_count bigint, incomplete_records bigint"


class CsvIngestJob(FeedJob):
    """Appends records from the files in ``inbox`` to each source's landing table, as strings.

    A ledger tracks each file's total and incomplete record counts, and a separate table stores
    malformed records. Files must arrive atomically. Line numbers are assigned per batch, so records
    are ordered by ``batch_id`` and then ``line_no``. Set ``laid_out`` for files exported from an
    archive, which retain the archive's line numbers.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, laid_out: bool = False
    ):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._parse = parse_laid_out if laid_out else parse_lines
        self.landing = {
            spec: self.table(spec.name, _build_landing_ddl(spec)) for spec in SOURCES
        }
        self.broken = self.table("broken_records", _MALFORMED_RECORDS_SCHEMA)
        self.ledger = self.table("ledger", _LEDGER_SCHEMA)

    def stream(self) -> DataFrame:
        return scan_lines(create_file_stream_reader(self.spark), self._inbox)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = self._parse(batch_df)
        run_in_parallel(
            self.spark, (partial(self._land, s, delivery, batch_id) for s in SOURCES)
        )
        if delivery.broken is not None:
            self.broken.append(delivery.broken, batch_id)
        # Add a file to the ledger only after its records are committed.
        self.ledger.append(_build_ledger_entries(delivery), batch_id)

    def result(self) -> DataFrame:
        """Return ledger counts summed per file, since a large file can have several entries."""
        return (
            self.ledger.read()
            .groupBy(*FILE)
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        )

    def _land(self, spec: SourceSpec, delivery: Delivery, batch_id: int) -> None:
        records_df = delivery.records(list(spec.columns), spec.name)
        self.landing[spec].append(
            records_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )


def _build_landing_ddl(spec: SourceSpec) -> str:
    string_cols_ddl = ", ".join(
        f"{name} string" for name in ("file_name", *spec.columns)
    )
    return f"batch_id bigint, {LINE_NO} bigint, {string_cols_ddl}"


def _build_ledger_entries(delivery: Delivery) -> DataFrame:
    """Count records per file. Header rows ensure that files with no records are listed too."""
    lines_df = delivery.records([]).unionByName(
        delivery.files.select(*FILE), allowMissingColumns=True
    )
    counts_df = lines_df.groupBy(*FILE).agg(
        F.count("is_incomplete"), F.count_if("is_incomplete")
    )
    return counts_df.toDF(*FILE, *_COUNT_COLUMNS)

"""Streaming metrics and alerts for the appointment feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.etl import cleaning, measures
from wardbook.operators.checks import literal_count
from wardbook.operators.overlaps import (
    BOOKING_COLUMNS,
    overlap_join,
    select_complete_bookings,
)
from wardbook.operators.references import drop_orphans
from wardbook.operators.rows import drop_required_nulls, total
from wardbook.operators.skew import skew_join
from wardbook.schemas import APPOINTMENTS, LINE_NO
from wardbook.scratch import materialize
from wardbook.streaming.arrivals import StreamingDedupJob, is_new, with_batch_time
from wardbook.streaming.feed_job import FeedJob

# Bin sizes used to partition bookings. The largest covers the span between any two timestamps.
_BIN_SIZES_DAYS = [32 * 8**level for level in range(9)]


class QualityMetricsJob(FeedJob):
    """Publishes the raw appointment feed's null, invalid-literal and duplicate counts per batch."""

    _NULLABLE = ("patient_id", "start_time", "end_time")
    _ROW_COUNTS = (
        "row_count",
        *(f"null_{name}" for name in _NULLABLE),
        "invalid_literal_end_time",
    )
    _ID_COUNTS = ("distinct_ids", "unique_duplicate_ids")

    def __init__(self, appointments: DataFrame, folder: str):
        super().__init__(appointments.sparkSession, folder)
        self._feed = appointments
        counts_ddl = ", ".join(
            f"{name} bigint" for name in self._ROW_COUNTS + self._ID_COUNTS
        )
        self.counts = self.table("counts", counts_ddl)
        self.repeated_ids = self.table("repeated_ids", "appointment_id bigint")

    def stream(self) -> DataFrame:
        """Return running counts for each id in a batch, plus grand totals for the feed."""
        count_exprs = [
            F.count("*"),
            *(F.count_if(F.col(name).isNull()) for name in self._NULLABLE),
            literal_count(*APPOINTMENTS.bad_literal),
        ]
        return (
            with_batch_time(self._feed)
            .rollup("appointment_id")
            .agg(F.grouping("appointment_id") == 1, is_new(), *count_exprs)
            .toDF("appointment_id", "is_total", "is_new", *self._ROW_COUNTS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        per_id_df = batch_df.filter(~F.col("is_total"))
        duplicates_df = per_id_df.filter(
            (F.col("row_count") > 1) & F.col("appointment_id").isNotNull()
        )
        existing_df = self.repeated_ids.read().join(
            duplicates_df, "appointment_id", "left_semi"
        )
        self.repeated_ids.append(
            duplicates_df.join(existing_df, "appointment_id", "left_anti"), batch_id
        )

        combined_df = self.counts.read().drop("unique_duplicate_ids")
        for partial_df in (
            batch_df.filter("is_total").select(*self._ROW_COUNTS),
            per_id_df.filter("is_new").select(F.lit(1).alias("distinct_ids")),
            self.repeated_ids.read().select(F.lit(1).alias("unique_duplicate_ids")),
        ):
            combined_df = combined_df.unionByName(partial_df, allowMissingColumns=True)
        # Take the max: row counts are already cumulative, and an empty batch emits none.
        row_count_exprs = [F.max(name).alias(name) for name in self._ROW_COUNTS]
        id_count_exprs = [total(name).alias(name) for name in self._ID_COUNTS]
        self.counts.replace(
            combined_df.agg(*row_count_exprs, *id_count_exprs), batch_id
        )

    def result(self) -> DataFrame:
        counts_df = self.counts.read()
        counts_df = counts_df.agg(
            *(total(name).alias(name) for name in counts_df.columns)
        )
        unique_count = F.col("distinct_ids") - F.col("unique_duplicate_ids")
        metrics_df = counts_df.withColumn(
            "duplicate_row_count", F.col("row_count") - unique_count
        )
        return metrics_df.drop("distinct_ids").unpivot(
            [], None, "metric", "finding_count"
        )


class MonthlyVisitsJob(StreamingDedupJob):
    """Publishes the number of valid appointments per month after every batch.

    ``patients`` holds the valid patients. Late-arriving rows count toward their event-time month,
    and duplicates are ignored.
    """

    keys = (APPOINTMENTS.key,)

    def __init__(self, appointments: DataFrame, patients: DataFrame, folder: str):
        super().__init__(appointments.sparkSession, folder)
        self._feed = appointments
        self._patients = patients
        self.counts = self.table("counts", "month string, appointment_count bigint")

    def rows(self) -> DataFrame:
        return cleaning.parse_values(self._feed)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return drop_required_nulls(super().prepare(batch_df), APPOINTMENTS.required)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df = measures.count_monthly_visits(
            drop_orphans(batch_df, "patient_id", self._patients)
        )
        by_month = self.counts.read().unionByName(new_counts_df).groupBy("month")
        counts_df = by_month.agg(F.sum("appointment_count").alias("appointment_count"))
        self.counts.replace(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().orderBy("month")


class OverlapAlertJob(StreamingDedupJob):
    """Appends an alert for each pair of overlapping appointments as soon as both have arrived.

    The feed has parsed timestamps and may arrive out of order. Only the first row per id is used;
    without a ``line_no`` column to order them, duplicates must be identical.

    Bookings are partitioned into bins by start day, using the smallest bin size that covers their
    duration. Each batch reads only the bins that could contain overlapping bookings.
    """

    keys = (APPOINTMENTS.key,)

    def __init__(self, appointments: DataFrame, folder: str):
        super().__init__(appointments.sparkSession, folder)
        self._feed = appointments
        booking_ddl = self.prepare(self.stream()).schema.toDDL()
        self.bookings = self.table("bookings", booking_ddl, partition_by="cell")
        self.alerts = self.table(
            "alerts", "doctor_id bigint, appointment_1 bigint, appointment_2 bigint"
        )

    def rows(self) -> DataFrame:
        line_no = F.col(LINE_NO) if LINE_NO in self._feed.columns else F.lit(0)
        return self._feed.select(*BOOKING_COLUMNS, line_no.alias(LINE_NO))

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        bookings_df = select_complete_bookings(super().prepare(batch_df))
        start, end = _get_epoch_day_range()
        bin_size = F.coalesce(
            *(F.when(end - start <= days, days) for days in _BIN_SIZES_DAYS)
        )
        return bookings_df.withColumn(
            "cell", F.concat_ws("_", start - F.pmod(start, bin_size), bin_size)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = materialize(
            self._known_near(batch_df).select(batch_df.columns), "known"
        )
        pairs_df = overlap_join(existing_df, batch_df).union(
            overlap_join(batch_df, existing_df.unionByName(batch_df))
        )
        id_cols = "earlier.appointment_id", "later.appointment_id"
        ordered_ids = {
            "appointment_1": F.least(*id_cols),
            "appointment_2": F.greatest(*id_cols),
        }
        # Commit alerts first: once the bookings are stored, a replay would join the batch to itself.
        self.alerts.append(pairs_df.withColumns(ordered_ids), batch_id)
        self.bookings.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _known_near(self, batch_df: DataFrame) -> DataFrame:
        """Read stored bookings for the batch's doctors from bins that could overlap the batch."""
        start, end = _get_epoch_day_range()
        # Collects only one row per table partition in the batch.
        day_ranges = (
            batch_df.groupBy("cell")
            .agg(F.min(start), F.max(end))
            .drop("cell")
            .collect()
        )

        def may_overlap(bin_key: str) -> bool:
            bin_start, bin_size = map(int, bin_key.split("_"))
            return any(
                bin_start <= hi and lo < bin_start + 2 * bin_size
                for lo, hi in day_ranges
            )

        existing_df = self.bookings.read(
            set(filter(may_overlap, self.bookings.partitions))
        )
        doctors_df = batch_df.select("doctor_id").distinct()
        return skew_join(
            existing_df,
            doctors_df,
            ["doctor_id"],
            "left_semi",
            spread_by=["appointment_id"],
        )


def _get_epoch_day_range() -> tuple[Column, Column]:
    """Return a booking's earliest and latest dates as days since the Unix epoch."""
    epoch_days = [
        F.unix_date(F.col(name).cast("date")) for name in ("start_time", "end_time")
    ]
    return F.least(*epoch_days), F.greatest(*epoch_days)

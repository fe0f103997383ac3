"""Doctor schedules: workload and double bookings. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.analytics.billing import MONEY_TOTAL, billed_appointments
from wardbook.functions.times import truncate_to_month
from wardbook.operators.ordered import SkewAwareWindow
from wardbook.operators.overlaps import count_enclosing, select_complete_bookings
from wardbook.operators.rows import total
from wardbook.scratch import materialize
from wardbook.warehouse.star import Star

_SLOT_COLUMNS = ["doctor_id", "start_time", "end_time"]


def compute_doctor_monthly_workload(star: Star) -> DataFrame:
    """Aggregate appointments, patients, booked minutes, treatments and cost by doctor and month."""
    positive_minutes = F.when(F.col("duration_minutes") > 0, F.col("duration_minutes"))
    return (
        billed_appointments(star)
        .filter(F.col("start_time").isNotNull())
        .groupBy(
            "doctor_id", truncate_to_month(F.col("start_time")).alias("visit_month")
        )
        .agg(
            F.count("*").alias("appointment_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            total(positive_minutes).cast("decimal(20,2)").alias("booked_minutes"),
            total("treatments").alias("treatment_count"),
            total("cost").cast(MONEY_TOTAL).alias("total_cost"),
        )
    )


def find_overlap_clusters(star: Star) -> DataFrame:
    """Find each doctor's clusters of overlapping appointments, with span and peak concurrency.

    A cluster begins whenever an appointment starts while none is in progress, so no pairwise
    comparison is needed. Appointments with zero or negative duration are excluded.
    """
    bookings = _get_distinct_bookings(star).filter(_has_positive_duration())
    new_cluster_start = F.when(
        F.col("is_start") & (F.col("in_progress") == 0), F.col("at")
    )
    events = (
        _build_event_timeline(bookings, star.appointments)
        .last_before("opened_at", new_cluster_start)
        .rows
    )
    clusters = (
        events.filter("is_start")
        .groupBy(
            "doctor_id",
            F.coalesce(new_cluster_start, F.col("opened_at")).alias("cluster_start"),
        )
        .agg(
            F.min("appointment_id").alias("cluster_id"),
            F.count("*").alias("appointment_count"),
            F.max("end_time").alias("cluster_end"),
            F.max(F.col("in_progress") + 1).alias("peak_concurrent"),
        )
    )
    return clusters.filter(F.col("appointment_count") > 1).select(
        "cluster_id",
        "doctor_id",
        "appointment_count",
        "cluster_start",
        "cluster_end",
        "peak_concurrent",
    )


def compare_overlap_methods(star: Star) -> DataFrame:
    """Count, per doctor, the overlaps found and missed by checking only the previous appointment.

    An appointment overlaps exactly the earlier ones in progress when it starts, so pairs can be
    counted without enumerating them. Appointments with zero or negative duration overlap only
    those that enclose them, and these overlaps are also counted.
    """
    bookings = materialize(_get_distinct_bookings(star), "bookings")
    end_time_if_start = F.when(F.col("is_start"), F.col("end_time"))
    events = (
        _build_event_timeline(bookings, bookings)
        .last_before("previous_end", end_time_if_start)
        .rows
    )
    overlaps_previous = F.coalesce(
        F.col("start_time") < F.col("previous_end"), F.lit(False)
    )

    invalid_bounds = [
        F.when(~_has_positive_duration(), F.col(name)).alias(name)
        for name in _SLOT_COLUMNS[1:]
    ]
    overlap_count = F.when(_has_positive_duration(), F.col("in_progress"))
    slot_counts = (
        events.filter("is_start")
        .groupBy("doctor_id", *invalid_bounds)
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(overlaps_previous).alias("adjacent"),
            total(overlap_count).alias("pairs"),
            F.count_if((overlap_count > 0) & ~overlaps_previous).alias("missed"),
        )
        .join(count_enclosing(bookings), _SLOT_COLUMNS, "left")
    )
    enclosed_pairs = F.col("enclosing") * F.col("appointments")
    enclosed_missed = F.when(
        F.col("enclosing") > 0, F.col("appointments") - F.col("adjacent")
    )
    return slot_counts.groupBy("doctor_id").agg(
        F.sum("appointments").alias("appointment_count"),
        F.sum("adjacent").alias("adjacent_overlaps"),
        (total("pairs") + total(enclosed_pairs)).alias("overlapping_pairs"),
        (total("missed") + total(enclosed_missed)).alias("missed_appointments"),
    )


def _get_distinct_bookings(star: Star) -> DataFrame:
    return select_complete_bookings(star.appointments).distinct()


def _has_positive_duration() -> Column:
    return F.col("start_time") < F.col("end_time")


def _build_event_timeline(
    bookings: DataFrame, sample_from: DataFrame
) -> SkewAwareWindow:
    """Order each doctor's start and end events, with the ``in_progress`` count before each event.

    End events sort before start events on ties, so back-to-back appointments do not overlap.
    """
    start_flags = F.when(_has_positive_duration(), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    events = bookings.withColumn("is_start", F.explode(start_flags)).withColumn(
        "at",
        F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")),
    )
    concurrency_delta = F.when(
        _has_positive_duration(), F.when(F.col("is_start"), 1).otherwise(-1)
    )
    order_by = ["at", "is_start", "appointment_id"]
    timeline = SkewAwareWindow.of(events, ["doctor_id"], order_by, sample_from)
    return timeline.sum_before("in_progress", concurrency_delta)

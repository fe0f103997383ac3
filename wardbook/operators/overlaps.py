"""Detect double bookings in rows with ``doctor_id``, ``start_time`` and ``end_time`` columns.

Two appointments overlap if each starts strictly before the other ends; back-to-back ones do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.times import micros_between, timestamp_literal
from wardbook.operators.ordered import SkewAwareWindow
from wardbook.operators.skew import skew_join
from wardbook.schemas import LINE_NO
from wardbook.scratch import materialize

BOOKING_COLUMNS = ("appointment_id", "doctor_id", "start_time", "end_time")

# Each time grid has cells 2^3 times as wide as the next finer one.
_BITS_PER_GRID = 3
_GRID_ORIGIN = datetime(1970, 1, 1)


def select_complete_bookings(appointments: DataFrame) -> DataFrame:
    """Select the booking columns of appointments with a non-null doctor, start and end."""
    has_doctor, has_start, has_end = (
        F.col(name).isNotNull() for name in BOOKING_COLUMNS[1:]
    )
    return appointments.filter(has_doctor & has_start & has_end).select(
        *BOOKING_COLUMNS
    )


def flag_overlaps_previous(
    appointments: DataFrame,
    tiebreak: str = LINE_NO,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``overlaps_previous``, true if a row starts before the same doctor's previous row ends.

    Rows are ordered by start time (nulls last), then by ``tiebreak``. Only the immediately
    preceding row is compared. The flag is false if the doctor, start or previous end is null.
    """
    with_sort_key = appointments.withColumn("_undated", F.col("start_time").isNull())
    order = ["_undated", "start_time", tiebreak]
    doctor_window = SkewAwareWindow.of(with_sort_key, ["doctor_id"], order, sample_from)
    with_previous = doctor_window.last_before("_previous", F.struct("end_time")).rows
    overlaps = F.col("doctor_id").isNotNull() & (
        F.col("start_time") < F.col("_previous.end_time")
    )
    flagged = with_previous.withColumn(
        "overlaps_previous", F.coalesce(overlaps, F.lit(False))
    )
    return flagged.drop("_undated", "_previous")


def overlap_join(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Join each row of ``earlier`` to the rows of ``later`` that sort after it and overlap it.

    Rows are ordered by start time and then id, so a self-join returns each pair once. The result
    has ``doctor_id`` and the two rows as the structs ``earlier`` and ``later``.

    The later start always falls inside the earlier appointment. Each earlier appointment is
    therefore indexed by the one or two cells it covers in a time grid sized to its duration, and
    each later start probes its cell in the few grids used by that doctor. Only appointments that
    are close relative to their duration are compared, at any time scale.
    """
    origin = timestamp_literal(_GRID_ORIGIN)

    def get_cell(time_column: str) -> Column:
        return F.call_function(
            "shiftright", micros_between(origin, F.col(time_column)), F.col("grid")
        )

    duration = micros_between(F.col("start_time"), F.col("end_time"))
    intervals = earlier.filter(F.col("start_time") < F.col("end_time")).select(
        "doctor_id",
        (F.ceil(F.log2(duration) / _BITS_PER_GRID) * _BITS_PER_GRID)
        .cast("int")
        .alias("grid"),
        F.struct(earlier.drop("doctor_id").columns).alias("earlier"),
    )
    covered_cells = F.sequence(
        get_cell("earlier.start_time"), get_cell("earlier.end_time")
    )
    indexed_intervals = intervals.withColumn("cell", F.explode(covered_cells))

    grids_by_doctor = (
        intervals.select("doctor_id", "grid").distinct().groupBy("doctor_id")
    )
    grids = materialize(
        grids_by_doctor.agg(F.array_agg("grid").alias("grids")), "grids"
    )
    starts = skew_join(
        later, grids, ["doctor_id"], spread_by=["appointment_id"]
    ).select(
        "doctor_id",
        F.explode("grids").alias("grid"),
        F.struct(later.drop("doctor_id").columns).alias("later"),
    )
    starts = starts.withColumn("cell", get_cell("later.start_time"))

    join_keys = ["doctor_id", "grid", "cell"]
    candidates = skew_join(
        starts, indexed_intervals, join_keys, spread_by=["later.appointment_id"]
    )
    first, second = F.col("earlier"), F.col("later")
    is_ordered = (first.start_time < second.start_time) | (
        (first.start_time == second.start_time)
        & (first.appointment_id < second.appointment_id)
    )
    overlaps = (second.start_time < first.end_time) & (
        first.start_time < second.end_time
    )
    return candidates.filter(is_ordered & overlaps).select(
        "doctor_id", "earlier", "later"
    )


def count_enclosing(bookings: DataFrame) -> DataFrame:
    """Count the appointments ``enclosing`` each of a doctor's zero-length or reversed time slots.

    An enclosing appointment starts before and ends after both of the slot's timestamps. A Fenwick
    tree decomposition avoids enumerating pairs. Slots are ranked latest first, so those after an
    appointment's start have ranks below some k, which split into one block per set bit of k.
    Within each block, a sweep line counts the appointments that end later than each slot.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    is_degenerate = F.col("is_odd")
    origin = timestamp_literal(_GRID_ORIGIN)
    slots = bookings.groupBy(*BOOKING_COLUMNS[1:]).agg(
        F.count("*").alias("appointments"),
        (start >= end).alias("is_odd"),
        micros_between(F.least(start, end), origin).alias("opened_ago"),
        micros_between(F.greatest(start, end), origin).alias("closed_ago"),
    )
    latest_first = ["opened_ago", "is_odd", "closed_ago"]
    ranked = SkewAwareWindow.of(
        slots, ["doctor_id"], latest_first, sample_from=bookings
    )
    ranked = ranked.sum_before("rank", is_degenerate.cast("int")).last_before(
        "next", F.when(is_degenerate, end)
    )
    ranked = materialize(
        ranked.rows.filter(is_degenerate | (F.col("next") < end)), "ranked"
    )

    num_bits = (ranked.agg(F.max("rank")).first()[0] or 1).bit_length()
    blocks = ranked.withColumn("bit", F.explode(F.lit(list(range(num_bits)))))
    blocks = blocks.filter(
        (F.bit_get("rank", "bit") == 0) == is_degenerate
    ).withColumns(
        {"block": F.expr("shiftright(rank, bit + 1)"), "takes_time": ~is_degenerate}
    )
    running_counts = SkewAwareWindow.of(
        blocks,
        ["doctor_id", "bit", "block"],
        ["closed_ago", "takes_time", "opened_ago"],
    ).sum_before("around", F.when(~is_degenerate, F.col("appointments")))
    return (
        running_counts.rows.filter(is_degenerate)
        .groupBy(*BOOKING_COLUMNS[1:])
        .agg(F.sum("around").alias("enclosing"))
    )

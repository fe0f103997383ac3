"""Maintenance operations that require deletes, which loads never perform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.times import truncate_to_month
from wardbook.operators.skew import skew_join
from wardbook.schemas import FACT_TREATMENT
from wardbook.scratch import materialize
from wardbook.warehouse.store import Warehouse

_FACT_KEY_COLUMNS = list(FACT_TREATMENT.key)


def find_stale_facts(facts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return facts whose stored month differs from their appointment's current start month.

    The month is part of a fact's key, so rescheduling leaves a stale row. ``is_deleted`` flags
    rows that are safe to delete because the treatment also has a row that is not stale. Both
    inputs must have unique keys.
    """
    appointment_months = appointments.select(
        "appointment_id", truncate_to_month(F.col("start_time")).alias("correct")
    )
    joined = skew_join(
        facts, appointment_months, ["appointment_id"], spread_by=["treatment_id"]
    )
    stale = joined.filter(F.col("correct") != F.col("treatment_month")).select(
        *_FACT_KEY_COLUMNS,
        "appointment_id",
        F.col("correct").alias("correct_month"),
        "cost",
    )
    stale = materialize(stale, "stale")
    replacement_facts = facts.join(stale, "treatment_id", "left_semi").join(
        stale, _FACT_KEY_COLUMNS, "left_anti"
    )
    delete_flags = (
        replacement_facts.select("treatment_id")
        .distinct()
        .withColumn("is_deleted", F.lit(True))
    )
    return stale.join(delete_flags, "treatment_id", "left").fillna(
        {"is_deleted": False}
    )


def purge_stale_facts(warehouse: Warehouse, appointments: DataFrame) -> DataFrame:
    """Delete superseded stale facts, rewriting only their partitions. Return all stale facts."""
    table = warehouse.table(FACT_TREATMENT)
    stale = materialize(find_stale_facts(table.read(), appointments), "stale")
    rows_to_delete = stale.filter("is_deleted")
    if months := table.partitions_of(rows_to_delete):
        table.replace_partitions(
            table.read(months).join(rows_to_delete, _FACT_KEY_COLUMNS, "left_anti"),
            months,
        )
    return stale

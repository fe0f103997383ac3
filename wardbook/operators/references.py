"""Foreign key joins and referential integrity helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.skew import is_broadcastable, skew_join
from wardbook.schemas import LINE_NO


def drop_orphans(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str | None = None,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Keep the child rows whose ``foreign_key`` matches a key in ``parent``.

    Rows with a null foreign key are dropped, and duplicate parent keys do not cause fan-out. See
    :func:`~wardbook.operators.skew.skew_join` for ``sample_from``.
    """
    parent_keys = parent.select(F.col(parent_key or foreign_key).alias(foreign_key))
    if not is_broadcastable(parent_keys):
        parent_keys = parent_keys.distinct()
    spread_by = [LINE_NO] if LINE_NO in child.columns else child.columns
    matched = skew_join(
        child,
        parent_keys,
        [foreign_key],
        "left_semi",
        spread_by=spread_by,
        sample_from=sample_from,
    )
    return matched.select(child.columns)


def find_orphan_groups(
    groups: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return the rows of ``groups`` (one aggregated row per ``foreign_key``) that have no parent.

    The outer join is deliberate: the optimizer may push an anti join below the aggregation,
    which would send all rows of a hot key to one task.
    """
    parent_keys = parent.select(
        F.col(parent_key or foreign_key).alias("_parent")
    ).distinct()
    joined = groups.join(parent_keys, F.col(foreign_key) == F.col("_parent"), "left")
    return joined.filter(F.col("_parent").isNull()).drop("_parent")


def join_treatments(
    treatments: DataFrame, appointments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Enrich each treatment with the additional columns from its appointment and patient."""
    patient_details = patients.drop(*set(appointments.columns) - {"patient_id"})
    appointment_details = skew_join(
        appointments, patient_details, ["patient_id"], spread_by=["appointment_id"]
    )
    appointment_details = appointment_details.drop(
        *set(treatments.columns) - {"appointment_id"}
    )
    return skew_join(
        treatments, appointment_details, ["appointment_id"], spread_by=["treatment_id"]
    )

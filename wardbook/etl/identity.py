"""Entity resolution for patients registered under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.etl.cleaning import parse_values, with_normalised_names
from wardbook.operators.components import find_connected_components
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize

_IDENTITY_COLUMNS = ["patient_name", "dob"]


def resolve_patient_identities(raw_df: DataFrame) -> DataFrame:
    """Return each patient id with its group's lowest id and size.

    Ids are linked if any of their raw rows share a normalised, non-empty name and a parseable
    date of birth. Links are transitive.
    """
    members = materialize(
        _assign_group_ids(materialize(_links(raw_df), "links")), "members"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    linked_patients = skew_join(
        members, group_sizes, ["group_id"], spread_by=["patient_id"]
    )
    patient_ids = raw_df.select("patient_id").distinct()
    return patient_ids.join(linked_patients, "patient_id", "left").select(
        "patient_id",
        F.coalesce("group_id", "patient_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _assign_group_ids(links: DataFrame) -> DataFrame:
    """Assign a ``group_id`` to each linked patient id.

    Most ids have a single identity and inherit the group of its lowest id. Only ids with several
    identities can merge groups, so only their links enter the connected components iterations.
    """
    patient_nodes = links.groupBy("patient_id").agg(F.min("lowest_id").alias("node"))
    edges = skew_join(links, patient_nodes, ["patient_id"], spread_by=["lowest_id"])
    components = find_connected_components(edges.select("node", "lowest_id"))
    patient_components = skew_join(
        patient_nodes, components, ["node"], "left", spread_by=["patient_id"]
    )
    return patient_components.select(
        "patient_id", F.coalesce("root", "node").alias("group_id")
    )


def _links(raw_df: DataFrame) -> DataFrame:
    """Link each id to the lowest id with the same identity (a star graph instead of all pairs)."""
    parsed_df = (
        with_normalised_names(parse_values(raw_df))
        .select("patient_id", *_IDENTITY_COLUMNS)
        .distinct()
    )
    records = (
        materialize(parsed_df, "identities")
        .dropna()
        .filter(F.col("patient_name") != "")
    )
    shared_identities = (
        records.groupBy(_IDENTITY_COLUMNS)
        .agg(F.min("patient_id").alias("lowest_id"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    pairs = skew_join(
        records, shared_identities, _IDENTITY_COLUMNS, spread_by=["patient_id"]
    )
    return pairs.select("patient_id", "lowest_id")

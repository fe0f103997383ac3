"""Quarantine rows rejected by cleaning, with reasons so data owners can fix the sources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.etl.cleaning import is_complete
from wardbook.etl.policy import DEFAULT_POLICY, CleaningPolicy
from wardbook.operators.rows import keep_first, normalize_nulls, union_with_labels
from wardbook.operators.skew import skew_join
from wardbook.schemas import LINE_NO, SourceSpec
from wardbook.scratch import materialize
from wardbook.session import run_in_parallel
from wardbook.sources.extract import Sources
from wardbook.sources.tables import publish


def get_rejected_rows(raw: Sources, policy: CleaningPolicy = DEFAULT_POLICY) -> Sources:
    """Return the raw rows that cleaning drops, unchanged, with the first matching ``reason``.

    The reasons are ``duplicate_id``, ``missing_required``, ``null_reference``,
    ``unknown_parent`` (not in the raw parent table) and ``removed_parent`` (parent was rejected).
    """
    reasons_by_table, rejected_dfs = {}, []
    for spec, raw_df in raw.with_specs():
        parent_df = reasons_by_table[spec.parent.name] if spec.parent else None
        classified_df = _classify_first_rows(spec, raw_df, parent_df, policy)
        reasons_by_table[spec.name] = materialize(classified_df, "reasons")
        # Line numbers are unique, so this join is not skewed even when the ids are.
        joined_df = raw_df.join(
            reasons_by_table[spec.name].drop(spec.key), LINE_NO, "left"
        )
        labeled_df = joined_df.fillna({"reason": "duplicate_id"})
        rejected_dfs.append(labeled_df.filter(F.col("reason") != "kept"))
    return Sources(*rejected_dfs)


def save_rejected_rows(
    raw: Sources, output_dir: str, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write each source's rejected rows under ``<output_dir>/rejected`` and return one listing."""
    rejected = get_rejected_rows(raw, policy).by_name().items()
    write_tasks = (
        partial(publish, df, f"{output_dir}/rejected/{name}") for name, df in rejected
    )
    saved = Sources(*run_in_parallel(raw.spark, write_tasks))
    listings_by_table = {
        spec.name: df.select(LINE_NO, F.col(spec.key).alias("record_id"), "reason")
        for spec, df in saved.with_specs()
    }
    return union_with_labels(listings_by_table, "table_name")


def find_duplicate_conflicts(raw: Sources) -> DataFrame:
    """Return one row per duplicate id, with its row count and number of distinct versions.

    ``loses_complete_row`` means deduplication keeps an incomplete first row over a complete one.
    """
    conflicts = run_in_parallel(
        raw.spark, (partial(_find_table_conflicts, *pair) for pair in raw.with_specs())
    )
    return union_with_labels(Sources(*conflicts).by_name(), "table_name")


def _find_table_conflicts(spec: SourceSpec, df: DataFrame) -> DataFrame:
    """Summarize a table's duplicate ids, counting first so only those rows are compared and parsed."""
    duplicate_ids_df = (
        df.groupBy(spec.key).count().filter(F.col("count") > 1).select(spec.key)
    )
    duplicates_df = skew_join(
        df, materialize(duplicate_ids_df, "ids"), [spec.key], spread_by=[LINE_NO]
    )
    versions_df = (
        normalize_nulls(duplicates_df)
        .groupBy(*spec.columns)
        .agg(F.count("*").alias("copies"), F.min(LINE_NO).alias(LINE_NO))
        .withColumn("complete", is_complete(spec))
    )
    return versions_df.groupBy(F.col(spec.key).alias("record_id")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min(LINE_NO).alias("first_line_no"),
        (F.max("complete") & ~F.min_by("complete", LINE_NO)).alias(
            "loses_complete_row"
        ),
    )


def _classify_first_rows(
    spec: SourceSpec, df: DataFrame, parent_df: DataFrame | None, policy: CleaningPolicy
) -> DataFrame:
    """Return each id's first ``line_no`` with its rejection ``reason``, or ``kept`` if valid."""
    deduped_df = keep_first(
        df.withColumn("complete", is_complete(spec, policy)), spec.key
    )
    reason = F.when(~F.col("complete"), "missing_required")
    if parent_df is not None:
        foreign_key = spec.parent.key
        parent_status_df = parent_df.select(
            foreign_key, (F.col("reason") == "kept").alias("parent_kept")
        )
        deduped_df = skew_join(
            deduped_df,
            parent_status_df,
            [foreign_key],
            "left",
            spread_by=[LINE_NO],
            sample_from=df,
        )
        reason = (
            reason.when(F.col(foreign_key).isNull(), "null_reference")
            .when(F.col("parent_kept").isNull(), "unknown_parent")
            .when(~F.col("parent_kept"), "removed_parent")
        )
    return deduped_df.select(
        LINE_NO, spec.key, reason.otherwise("kept").alias("reason")
    )

"""Generic data quality checks. Each check aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.key_blocks import (
    build_key_blocks,
    decode_block_keys,
    missing_bits,
)
from wardbook.operators.references import find_orphan_groups
from wardbook.operators.rows import KeyBitmapFilter, normalize_nulls, total
from wardbook.operators.skew import is_broadcastable
from wardbook.schemas import LINE_NO
from wardbook.scratch import materialize

ORPHAN_SAMPLE_SIZE = 10


def null_counts(columns: Sequence[str]) -> Column:
    """Aggregate to an array of ``(column_name, null_count)``, in the order of ``columns``."""
    return F.array([_null_count(name) for name in columns])


def _null_count(name: str) -> Column:
    null_count = F.count_if(F.col(name).isNull())
    return F.struct(F.lit(name).alias("column_name"), null_count.alias("null_count"))


def literal_count(column: str, literal: str) -> Column:
    """Count exact matches of ``literal`` (case- and whitespace-sensitive)."""
    return F.count_if(F.col(column) == literal)


def check_nulls(df: DataFrame) -> DataFrame:
    """Return ``(column_name, null_count)`` for each column containing a null or NaN."""
    counts = normalize_nulls(df).agg(null_counts(df.columns).alias("counts"))
    return counts.select(F.inline("counts")).filter(F.col("null_count") > 0)


def check_invalid_literals(df: DataFrame, column: str, literal: str) -> DataFrame:
    """Return the number of rows where ``column`` equals ``literal`` as ``invalid_row_count``."""
    return df.agg(literal_count(column, literal).alias("invalid_row_count"))


def check_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Count duplicate ids and their rows, including each first occurrence.

    Duplicate nulls count toward the row count but not the id count.
    """
    duplicates = (
        normalize_nulls(df.select(key)).groupBy(key).count().filter(F.col("count") > 1)
    )
    return duplicates.agg(
        total("count").alias("duplicate_row_count"),
        F.count(key).alias("unique_duplicate_ids"),
    )


def check_orphans(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str | None = None,
    order: str = LINE_NO,
) -> DataFrame:
    """Count rows whose ``foreign_key`` has no match in ``parent`` and list the first few orphan ids.

    Rows with a null foreign key are not orphans.
    """
    references = normalize_nulls(child).filter(F.col(foreign_key).isNotNull())
    key_counts = references.groupBy(foreign_key).agg(
        F.count("*").alias("rows"), F.min(order).alias("at")
    )
    # The rollup's grand total sorts first, so one pass yields both the count and the sample.
    top_rows = (
        find_orphan_groups(key_counts, foreign_key, parent, parent_key)
        .rollup(foreign_key)
        .agg(F.sum("rows").alias("rows"), F.min("at").alias("at"))
        .orderBy("at", F.asc_nulls_first(foreign_key))
        .limit(ORPHAN_SAMPLE_SIZE + 1)
    )
    sample_ids = F.sort_array(F.collect_list(F.struct("at", foreign_key)))[foreign_key]
    return top_rows.agg(
        total(F.when(F.col(foreign_key).isNull(), F.col("rows"))).alias(
            "orphan_row_count"
        ),
        F.array_compact(sample_ids).alias("orphan_id_sample"),
    )


@dataclass(frozen=True)
class TableCheckResults:
    """Data quality results for one table.

    ``flagged`` maps each condition name to its matching row count. ``repeated_ids`` contains the
    duplicate ids, including null.
    """

    rows: int
    flagged: dict[str, int]
    duplicate_rows: int
    duplicate_ids: int
    orphan_rows: int
    orphan_sample: list
    repeated_ids: DataFrame | None = field(default=None, compare=False)


def run_table_checks(
    table: DataFrame,
    key: str,
    conditions: Mapping[str, Column],
    child: DataFrame | None = None,
    order: str = LINE_NO,
    materialize_ids: bool = False,
) -> TableCheckResults:
    """Run all quality checks on ``table`` and the orphan check on ``child``.

    Primary and foreign keys are first compared as bitmap blocks, so only potentially duplicate or
    missing ids are shuffled individually. The conditions need no shuffle. With ``materialize_ids``,
    a large table's invalid ids are written to scratch storage so they can be read without a rescan.
    """
    flags = {f"flag_{n}": condition for n, condition in enumerate(conditions.values())}
    metrics = {
        "rows": F.lit(1),
        **{name: flag.cast("int") for name, flag in flags.items()},
    }
    parent = normalize_nulls(table).withColumns(metrics).select(key, *metrics)
    child = table.limit(0) if child is None else normalize_nulls(child)
    references = child.filter(F.col(key).isNotNull()).select(
        key, F.col(order).alias("at")
    )
    combined = parent.unionByName(references, allowMissingColumns=True)
    if is_large := not is_broadcastable(combined):
        candidate_bits = F.col("_may_repeat").bitwiseOR(missing_bits())
        candidate_keys = decode_block_keys(
            build_key_blocks(parent, [key], references), [key], candidate_bits
        )
        _, combined = KeyBitmapFilter(candidate_keys).split(combined)
    key_stats = combined.groupBy(key).agg(
        total("rows").alias("copies"), F.count("at").alias("n"), F.min("at").alias("at")
    )
    is_duplicate = F.col("copies") > 1
    is_missing = F.col("copies") == 0
    if is_large and materialize_ids:
        key_stats = materialize(
            key_stats.filter(is_duplicate | is_missing), "faulty_ids"
        )
    duplicates = key_stats.filter(is_duplicate).select(
        F.col(key).cast(parent.schema[0].dataType)
    )
    metric_totals = parent.agg(*(total(name).alias(name) for name in metrics))
    key_stats = key_stats.unionByName(metric_totals, allowMissingColumns=True)

    counts = key_stats.rollup(F.when(is_missing, F.col(key)).alias("missing_id")).agg(
        F.grouping_id().alias("is_total"),
        F.min(F.when(is_missing, F.col("at"))).alias("first_at"),
        total(F.when(is_duplicate, F.col("copies"))),
        F.count_if(is_duplicate & F.col(key).isNotNull()),
        total(F.when(is_missing, F.col("n"))),
        *map(total, metrics),
    )
    sorted_counts = counts.orderBy(F.desc("is_total"), F.asc_nulls_last("first_at"))
    top_rows = sorted_counts.limit(ORPHAN_SAMPLE_SIZE + 1).collect()
    totals = top_rows[0][3:]
    sample_ids = [row.missing_id for row in top_rows if row.missing_id is not None]
    return TableCheckResults(
        totals[3],
        dict(zip(conditions, totals[4:])),
        *totals[:3],
        sample_ids,
        duplicates,
    )

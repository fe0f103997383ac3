"""Types, defaults and constraints. Parquet enforces none, so batches are checked before a write."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.times import timestamp_literal
from wardbook.operators.key_blocks import build_key_blocks, missing_bits
from wardbook.operators.rows import total
from wardbook.operators.skew import is_broadcastable
from wardbook.schemas import LOADED_AT, Field, TableSpec

# Suffix for foreign key constraint names.
REFERENCE = "_reference"


def cast_to_table_schema(
    batch: DataFrame, spec: TableSpec, loaded_at: datetime
) -> dict[str, Column]:
    """Return expressions that cast ``batch`` to the table schema, keyed by column name.

    Numbers are rounded half away from zero, based on their shortest decimal representation. NaN
    and values that overflow become null. Columns missing from the batch use their defaults.
    """

    def get_column_or_default(field: Field) -> Column:
        if field.name in batch.columns:
            return F.col(field.name)
        return (
            timestamp_literal(loaded_at) if field == LOADED_AT else F.lit(field.default)
        )

    def cast_field(field: Field) -> Column:
        if (
            field.data_type.startswith("decimal")
            and (field.name, "double") in batch.dtypes
        ):
            return _round_to_decimal(get_column_or_default(field), field.data_type)
        return get_column_or_default(field).try_cast(field.data_type)

    return {f.name: cast_field(f).alias(f.name) for f in spec.fields}


def _round_to_decimal(number: Column, decimal_type: str) -> Column:
    """Round like ``number.try_cast(decimal_type)``, using that string-based cast only near ties."""
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    scaled = number * float(10**scale)
    rounded = F.rint(scaled)
    # Below 10^12, the product's floating-point error is less than 0.001.
    can_use_fast_path = (F.abs(scaled - rounded) < 0.499) & (
        F.abs(rounded) < 10.0 ** min(precision, 12)
    )
    decimal_value = rounded.try_cast("long").try_cast("decimal(12,0)") * F.lit(
        Decimal(1).scaleb(-scale)
    )
    return F.when(can_use_fast_path, decimal_value.try_cast(decimal_type)).otherwise(
        number.try_cast(decimal_type)
    )


def conform(batch: DataFrame, spec: TableSpec, loaded_at: datetime) -> DataFrame:
    """Return ``batch`` with exactly the columns and types of the table schema."""
    return batch.select(*cast_to_table_schema(batch, spec, loaded_at).values())


def _build_limit_checks(batch: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a violation predicate for each length and range constraint on the batch's columns."""
    checks = {}
    for field in spec.fields:
        if field.name not in batch.columns:
            continue
        value = F.col(field.name)
        if field.max_length:
            too_long = F.length(value) > field.max_length
            checks[f"{field.name}_length"] = value.isNotNull() & too_long
        elif field.data_type.startswith("decimal"):
            too_large = F.abs(value) >= F.lit(_get_overflow_threshold(field.data_type))
            checks[f"{field.name}_range"] = (
                value.isNotNull() & ~F.isnan(value) & too_large
            )
    return checks


def _get_overflow_threshold(decimal_type: str) -> Decimal:
    """Return the smallest magnitude that overflows ``decimal_type`` after rounding."""
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    return (10**precision - Decimal("0.5")).scaleb(-scale)


def is_within_limits(batch: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate for rows that satisfy the table's length and range constraints."""
    return ~reduce(or_, _build_limit_checks(batch, spec).values(), F.lit(False))


def build_row_checks(batch: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a violation predicate for each row-level constraint, keyed by constraint name."""
    required_columns = [
        f.name for f in spec.fields if f.not_null and f.name in batch.columns
    ]
    not_null_checks = {
        f"{name}_not_null": F.col(name).isNull() for name in required_columns
    }
    return not_null_checks | _build_limit_checks(batch, spec)


def violations(
    batch: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count ``violating_rows`` for each ``constraint_name`` that applies to the batch's columns.

    ``parents`` maps each foreign key column to check to a table that holds the valid IDs under the
    same column name. ``unique_id`` counts duplicate rows, excluding the first row for each key.
    """
    checks, parents = build_row_checks(batch, spec), dict(parents or {})
    # To check all constraints in a single pass, explode each row into one entry for its primary
    # key, one per foreign key (grouped with the matching parent ID), and one per failed row check.
    key_columns = [name for name in spec.key if name in batch.columns]
    check_id = F.col("_by")
    primary_key_exprs = {
        f"_key_{name}": F.when(check_id == 0, F.col(name)) for name in key_columns
    }
    row_check_ids = {name: n for n, name in enumerate(checks, len(parents) + 1)}
    failed_check_ids = (F.when(checks[name], n) for name, n in row_check_ids.items())
    exploded_check_ids = F.explode(
        F.array(*map(F.lit, range(len(parents) + 1)), *failed_check_ids)
    )
    entries = batch.withColumn("_by", exploded_check_ids).filter(check_id.isNotNull())
    entries = entries.select(
        "_by",
        *(value.alias(name) for name, value in primary_key_exprs.items()),
        *(
            F.when(check_id == n, F.col(name)).alias(name)
            for n, name in enumerate(parents, 1)
        ),
        F.lit(True).alias("_in_batch"),
    )
    for n, (name, parent) in enumerate(parents.items(), 1):
        parent_ids = parent.select(
            F.lit(n).alias("_by"), name, F.lit(False).alias("_in_batch")
        )
        entries = entries.unionByName(parent_ids, allowMissingColumns=True)
    groups = entries.groupBy("_by", *primary_key_exprs, *parents).agg(
        F.count_if("_in_batch").alias("rows"), F.every("_in_batch").alias("dangles")
    )
    orphan_counts = {
        n: F.when(F.col(n).isNotNull() & F.col("dangles"), F.col("rows"))
        for n in parents
    }
    violation_counts = groups.agg(
        total(F.when(check_id == 0, F.col("rows") - 1)).alias("unique_id"),
        *(
            total(count).alias(f"{name}{REFERENCE}")
            for name, count in orphan_counts.items()
        ),
        *(
            total(F.when(check_id == n, F.col("rows"))).alias(name)
            for name, n in row_check_ids.items()
        ),
    )
    return violation_counts.unpivot([], None, "constraint_name", "violating_rows")


def count_constraint_violations(
    batch: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> dict[str, int]:
    """Return the number of violating rows per failed constraint, or an empty dict if all pass.

    For a large batch, key blocks first identify the foreign keys that have orphaned values, and
    the other foreign keys are left out of the count.
    """
    if parents and not is_broadcastable(batch):
        parents = {
            name: ids
            for name, ids in parents.items()
            if _has_orphan_keys(batch, name, ids)
        }
    return dict(
        violations(batch, spec, parents).filter(F.col("violating_rows") > 0).collect()
    )


def _has_orphan_keys(batch: DataFrame, name: str, parent: DataFrame) -> bool:
    blocks = build_key_blocks(parent, [name], batch.filter(F.col(name).isNotNull()))
    return blocks.filter(missing_bits() != 0).count() > 0

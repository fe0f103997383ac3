"""Per-group running aggregates that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.skew import find_hot_keys, get_shuffle_partitions
from wardbook.scratch import materialize

_SLICE_COLUMN = "_slice"
_SLICES_PER_PARTITION = 4
_UNSLICED = -1


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window over preceding rows, partitioned by ``keys`` and sorted by ``order``.

    Most groups use an ordinary window. Rows with hot keys are range-partitioned into slices of
    roughly equal size. The window runs within each slice and is combined with the group's
    aggregate from earlier slices. Boundaries can fall between any two rows, so even rows that
    tie on the first sort column can be split.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Create a window. ``order`` sorts ascending, nulls first, and must be unique per group."""
        if hot_hashes := find_hot_keys(
            df if sample_from is None else sample_from, keys
        ):
            is_hot = F.xxhash64(*keys).isin(hot_hashes)
            num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
            partitioned = df.filter(is_hot).repartitionByRange(
                num_slices, *keys, *order
            )
            # Range boundaries are sampled, so materialize to keep slice ids stable downstream.
            sliced = materialize(
                partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
            )
            df = sliced.union(
                df.filter(~is_hot).withColumn(_SLICE_COLUMN, F.lit(_UNSLICED))
            )
        return cls(df, tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def sum_before(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""

        def add(local_sum: Column, carry: Column) -> Column:
            return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry, F.lit(0))

        return self._look_back(name, value, F.sum, F.sum(value), add)

    def last_before(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the last non-null ``value`` from the group's preceding rows."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        last_non_null = partial(F.last, ignorenulls=True)
        return self._look_back(name, value, last_non_null, last_in_slice, F.coalesce)

    def _look_back(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column], Column],
        slice_agg: Column,
        combine: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        if _SLICE_COLUMN not in self._rows.columns:
            local_agg = window_fn(value).over(
                preceding.partitionBy(*self.keys).orderBy(*self.order)
            )
            return replace(
                self, _rows=self._rows.withColumn(name, combine(local_agg, F.lit(None)))
            )

        local_agg = window_fn(value).over(
            preceding.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)
        )
        carry = window_fn(F.col("_outcome")).over(
            preceding.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        )
        join_key = F.struct(_SLICE_COLUMN, *self.keys)
        sliced = self._rows.filter(F.col(_SLICE_COLUMN) != _UNSLICED)
        partial_aggs = sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            slice_agg.alias("_outcome")
        )
        # Only a slice's first group can continue from an earlier slice, so at most one row per
        # slice is broadcast.
        carry_df = partial_aggs.select(join_key.alias("_piece"), carry.alias("_far"))
        carry_df = F.broadcast(carry_df.filter(F.col("_far").isNotNull()))
        result = self._rows.withColumn(name, local_agg).join(
            carry_df, join_key == F.col("_piece"), "left"
        )
        result = result.withColumn(name, combine(F.col(name), F.col("_far")))
        return replace(self, _rows=result.drop("_piece", "_far"))

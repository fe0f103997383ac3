"""Tests that skew handling rebalances partitions without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.support import executed_plan, rows_of, settings
from wardbook.operators.ordered import SkewAwareWindow
from wardbook.operators.rows import keep_first, sort_and_repeat
from wardbook.operators.skew import (
    _salt_counts,
    repartition_for_write,
    find_hot_keys,
    skew_join,
)
from wardbook.scratch import materialize

NUM_ROWS = 12_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def lopsided(spark) -> DataFrame:
    """Return skewed rows: a third share key 1 and one time value, and a third have a null key."""
    df = spark.range(NUM_ROWS).selectExpr(
        "id",
        "case id % 3 when 0 then 1 when 1 then id % 1000 end as key",
        "case when id % 3 = 0 then 7 when id % 11 > 0 then id % 50 end as time",
        "if(id % 700 < 3, id, null) as value",
    )
    return materialize(df, "test")


@pytest.fixture(scope="module")
def lookup(spark) -> DataFrame:
    """Return a lookup table with duplicate keys, missing keys and a narrower join key type."""
    return materialize(
        spark.range(900).selectExpr("int(id % 600) as key", "id as label"), "test"
    )


def max_partition_fraction(df: DataFrame) -> float:
    with settings(df.sparkSession, NO_COALESCE_CONF):
        partition_ids = [
            row[-1] for row in df.select("*", F.spark_partition_id()).collect()
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.usefixtures("nothing_is_small")
class TestLargeTables:
    def test_hot_keys_include_null(self, lopsided):
        hot_df = lopsided.filter(
            F.xxhash64("key").isin(find_hot_keys(lopsided, ["key"]))
        )
        assert rows_of(hot_df.select("key").distinct()) == [(None,), (1,)]
        assert find_hot_keys(lopsided, ["id"]) == []

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, lopsided, lookup, how):
        salted_df = skew_join(lopsided, lookup, ["key"], how, spread_by=["id"])
        assert "_salt" in executed_plan(salted_df)
        assert rows_of(salted_df) == rows_of(lopsided.join(lookup, "key", how))

    def test_salted_join_balances_partitions(self, lopsided, lookup):
        assert max_partition_fraction(lopsided.join(lookup, "key", "left")) > 0.33
        assert (
            max_partition_fraction(
                skew_join(lopsided, lookup, ["key"], "left", spread_by=["id"])
            )
            < 0.22
        )

    def test_salt_count_is_bounded_with_many_hot_keys(self, spark):
        key_fractions = {0: 0.5, **dict.fromkeys(range(1, 501), 0.001)}
        salts = spark.range(502).select(
            _salt_counts(F.col("id"), key_fractions, partitions=1000)
        )
        assert [count for (count,) in salts.collect()] == [4096, *[8] * 500, 1]

    def test_repartition_for_write_splits_hot_keys_and_colocates_others(
        self, spark, lopsided
    ):
        assert max_partition_fraction(repartition_for_write(lopsided, "key")) < 0.22
        repartitioned_df = repartition_for_write(lopsided, "key").withColumn(
            "task", F.spark_partition_id()
        )
        with settings(spark, NO_COALESCE_CONF):
            rows = rows_of(repartitioned_df)
        assert [row[:-1] for row in rows] == rows_of(lopsided)
        assert (
            len({(key, task) for _, key, *_, task in rows if key not in (1, None)})
            == 999
        )

    def test_repartition_for_write_balances_with_known_row_counts(self, lopsided):
        counts = dict(lopsided.groupBy(F.col("key").cast("string")).count().collect())
        assert (
            max_partition_fraction(
                repartition_for_write(lopsided, "key", row_counts=counts)
            )
            < 0.22
        )

    def test_skew_aware_window_matches_standard_window_and_balances_partitions(
        self, lopsided
    ):
        window = Window.partitionBy("key").orderBy("time", "id")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        expected = lopsided.select(
            "*",
            F.coalesce(F.sum("value").over(window), F.lit(0)),
            F.last("value", ignorenulls=True).over(window),
        )
        skew_window = SkewAwareWindow.of(lopsided, ["key"], ["time", "id"])
        result = (
            skew_window.sum_before("sum", F.col("value"))
            .last_before("last", F.col("value"))
            .rows
        )
        assert rows_of(result) == rows_of(expected)
        assert (
            max_partition_fraction(result)
            < 0.22
            < 0.33
            < max_partition_fraction(expected)
        )


def test_skew_join_broadcasts_small_lookup_without_salting(lopsided, lookup):
    plan = executed_plan(skew_join(lopsided, lookup, ["key"], "left", spread_by=["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_skew_join_rejects_full_outer_join(lopsided, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(lopsided, lookup, ["key"], "full", spread_by=["id"])


def test_keep_first_deduplicates_before_shuffle(lopsided):
    _, before_shuffle = executed_plan(keep_first(lopsided, "key", order="id")).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_sort_and_repeat_preserves_order_and_spreads_copies_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [(2, 300_000), (1, 1), (3, 2)], "key int, copies bigint"
    )
    repeated_df = sort_and_repeat(counts_df, ["key"])
    assert [row.key for row in repeated_df.collect()] == [1] + [2] * 300_000 + [3, 3]
    assert max_partition_fraction(repeated_df) < 0.5

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, rows_of, table
from wardbook.operators.key_blocks import (
    build_key_blocks,
    decode_block_keys,
    missing_bits,
    shared_bits,
)


def test_consecutive_ids_are_packed_into_blocks(spark):
    assert build_key_blocks(spark.range(-640, 640), ["id"]).count() == 20


@pytest.mark.parametrize(
    "data_type, ids",
    [
        ("long", [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]),
        ("byte", [None, -128, -1, 0, 63, 64, 127]),
        ("double", [None, -1.5, 0.0, 0.5, 1.0]),
        ("string", [None, "", "1", "01", "a"]),
    ],
)
def test_blocks_decode_to_exact_shared_and_missing_keys(spark, data_type, ids):
    keys = ["id", "part"]
    ddl = f"id {data_type}, part int"
    left_rows = [(key, 1) for key in ids] + [(key, None) for key in ids[::2]]
    right_rows = [(key, part) for key in ids for part in (1, 1, 2, None)]
    left_df = table(spark, ddl, left_rows)
    blocks = build_key_blocks(left_df, keys, table(spark, ddl, right_rows))
    shared, missing = (
        decode_block_keys(blocks, keys, bits)
        for bits in (shared_bits(), missing_bits())
    )
    assert rows_of(shared) == sort_rows(left_rows) and shared.dtypes == left_df.dtypes
    assert rows_of(missing) == sort_rows(set(right_rows) - set(left_rows))


@pytest.mark.parametrize("copies", [1, 2, 3, 4, 5])
def test_duplicate_detection_has_no_false_negatives(spark, copies):
    df = table(spark, "id long", [(5,), (64,)] + [(63,), (None,)] * copies)
    candidates = decode_block_keys(
        build_key_blocks(df, ["id"]), ["id"], F.col("_may_repeat")
    )
    expected = {1: [], 2: [(None,), (63,)]}.get(copies, [(None,), (5,), (63,)])
    assert rows_of(candidates) == expected

import math
import random
import statistics
from decimal import Decimal

import pytest

from tests.support import table
from wardbook.operators.ranks import (
    exact_median,
    find_top_percent_cutoff,
    find_values_at_ranks,
)

RANDOM = random.Random(1)
SAMPLES = {
    "long tail": [RANDOM.lognormvariate(4, 2) for _ in range(3001)],
    "one magnitude": [1e6 + RANDOM.random() ** 30 for _ in range(6000)],
    "neighbouring doubles": [1 + n * 2.0**-52 for n in range(9)],
    "ties and signs": [RANDOM.choice([-3.5, -0.0, 0.0, 2.0]) for _ in range(100)],
    "extremes": [-math.inf, -1e308, 5e-324, 1e-320, 1e-300, 1e-200, 1.7e308, math.inf],
    "single": [4.25],
}


@pytest.mark.parametrize("name", SAMPLES)
def test_values_at_ranks_and_median_match_full_sort(spark, name):
    values = SAMPLES[name]
    df = table(spark, "x double", [(x,) for x in [*values, None, math.nan]])
    ranks = sorted({1, len(values) // 3 + 1, len(values)})
    assert find_values_at_ranks(df, "x", lambda n: ranks) == [
        sorted(values)[r - 1] for r in ranks
    ]
    assert exact_median(df, "x") == statistics.median(values)


def test_ranks_distinguish_integers_beyond_double_precision(spark):
    df = table(spark, "x bigint", [(2**62 + n,) for n in range(7)])
    assert find_values_at_ranks(df, "x", lambda n: [4]) == [2**62 + 3]


def test_median_of_all_null_column_is_none(spark):
    assert exact_median(table(spark, "x double", [(None,)]), "x") is None


@pytest.mark.parametrize(
    ("count", "cutoff"), [(1, 1), (100, 100), (101, 100), (201, 199)]
)
def test_top_percent_cutoff_matches_percent_rank(spark, count, cutoff):
    df = table(
        spark, "x decimal(12,2)", [(Decimal(n) / 100,) for n in range(1, count + 1)]
    )
    assert find_top_percent_cutoff(df, "x") == Decimal(cutoff) / 100

import pytest

from tests.support import sources
from wardbook.etl.comparison import count_rows_and_nulls
from wardbook.etl.policy import CleaningPolicy
from wardbook.etl.transform import transform
from wardbook.sources.extract import read_sources


@pytest.mark.parametrize("is_empty", [False, True])
def test_counts_observed_during_write_match_output_tables(spark, awkward_dir, is_empty):
    raw = sources(spark) if is_empty else read_sources(spark, awkward_dir)
    result = transform(raw, CleaningPolicy(required={"treatments": ()}))
    observed_counts = sorted(result.counter.counts().collect())
    assert observed_counts == sorted(count_rows_and_nulls(result.tables).collect())
    assert (observed_counts[-1].nulls["cost"] == 0) == is_empty

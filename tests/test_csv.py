"""All file contents are synthetic, and some are intentionally malformed."""

import csv
import io
import math
import random
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from tests.support import deliver, evaluate, table
from wardbook.sources.csv_quoting import split_fields
from wardbook.sources.tables import Table

LINES_SCHEMA = "line_no bigint, source_name string, file_name string, line_text string"


@search(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('",\\ \r#aé'), min_size=1, max_size=5), min_size=30))
def test_quoted_fields_round_trip(spark, records):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, split_fields, lines) == records


def test_large_quoted_field_is_not_truncated(spark):
    line = 'a,"' + 'x"",' * 100_000 + '",b'
    assert evaluate(spark, split_fields, [line]) == [["a", 'x",' * 100_000, "b"]]

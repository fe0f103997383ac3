import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest

from tests.support import BOOKINGS_SCHEMA, timestamp_at, rows_of, table
from wardbook.analytics import scheduling
from wardbook.operators.overlaps import flag_overlaps_previous
from wardbook.warehouse.star import Star


def make_bookings(spark, rows):
    return table(
        spark,
        BOOKINGS_SCHEMA,
        [
            (n, d, timestamp_at(s), timestamp_at(e))
            for n, (d, s, e) in enumerate(rows, 1)
        ],
    )


def random_bookings(count: int, seed: int = 5) -> list[tuple]:
    """Generate bookings on both sides of the Unix epoch, from a microsecond to millennia long."""
    rng = random.Random(seed)
    durations = [-9000, -600, 0, 1e-6, 600, 600, 1200, 1200, 1800, 5400, 86_400]
    rows = [(0, 1, datetime(1, 1, 2), datetime(9999, 12, 30))]
    for n in range(1, count):
        start = datetime(1970, 1, 1) + timedelta(
            minutes=10 * rng.randrange(-count, count)
        )
        end = start + timedelta(
            seconds=rng.choice(durations[: 11 if n % 40 == 0 else 10])
        )
        rows.append((n, rng.choice([1, 2, 2, 2, 2, 3]), start, end))
    return rows


def bookings_overlap(left: tuple, right: tuple) -> bool:
    return (
        left[1] == right[1]
        and left[0] != right[0]
        and left[2] < right[3]
        and right[2] < left[3]
    )


@pytest.fixture(params=["small", "large"])
def stored(request, spark) -> tuple[list[tuple], Star]:
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
    rows = random_bookings(1500)
    rows = sorted(rows + rows[:40] + rows[:10])
    null_time_rows = [(-1, 1, None, timestamp_at(1)), (-2, 1, timestamp_at(1), None)]
    return rows, Star.of(
        dim_appointment=table(spark, BOOKINGS_SCHEMA, rows + null_time_rows)
    )


def test_nulls_do_not_cause_false_overlaps(spark):
    rows = [
        (1, None, 23),
        (1, 8, 20),
        (1, 9, None),
        (1, 10, 11),
        (None, 9, 12),
        (None, 10, 11),
    ]
    flagged = flag_overlaps_previous(make_bookings(spark, rows), "appointment_id")
    assert [row[-1] for row in rows_of(flagged)] == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_overlap_method_counts_match_brute_force(stored):
    rows, star = stored
    expected = []
    for doctor in (1, 2, 3):
        bookings = sorted(
            {row for row in rows if row[1] == doctor}, key=lambda row: (row[2], row[0])
        )
        adjacent_overlaps = {b for a, b in pairwise(bookings) if b[2] < a[3]}
        all_overlaps = [
            b for a, b in combinations(bookings, 2) if bookings_overlap(a, b)
        ]
        expected.append(
            (
                doctor,
                len(bookings),
                len(adjacent_overlaps),
                len(all_overlaps),
                len(set(all_overlaps) - adjacent_overlaps),
            )
        )
    assert rows_of(scheduling.compare_overlap_methods(star)) == expected


def test_overlap_clusters_match_brute_force(stored):
    rows, star = stored
    clusters = []
    for row in {row for row in rows if row[2] < row[3]}:
        overlapping = [
            c for c in clusters if any(bookings_overlap(row, member) for member in c)
        ]
        clusters = [c for c in clusters if c not in overlapping] + [
            sum(overlapping, [row])
        ]
    expected = []
    for members in (c for c in clusters if len(c) > 1):
        ids, doctors, starts, ends = zip(*members)
        peak_concurrency = max(
            sum(s <= t < e for s, e in zip(starts, ends)) for t in starts
        )
        expected.append(
            (min(ids), doctors[0], len(ids), min(starts), max(ends), peak_concurrency)
        )
    assert rows_of(scheduling.find_overlap_clusters(star)) == sorted(expected)


def test_identical_interval_overlaps_are_counted_without_enumerating_pairs(spark):
    concurrent_df = spark.range(200_000).selectExpr(
        "id as appointment_id",
        "1L as doctor_id",
        "timestamp_ntz'2026-01-05 09:00' as start_time",
        "timestamp_ntz'2026-01-05 10:00' as end_time",
    )
    counts = scheduling.compare_overlap_methods(
        Star.of(dim_appointment=concurrent_df)
    ).first()
    assert counts.overlapping_pairs == 200_000 * 199_999 // 2


def test_nested_interval_overlaps_are_counted_without_enumerating_pairs(spark):
    """100,000 long visits overlap each other and contain 100,000 of zero or negative duration."""
    nested_df = spark.range(200_000).selectExpr(
        "id as appointment_id",
        "1L as doctor_id",
        "timestampadd(second, id, timestamp_ntz'2026-01-05') as start_time",
        "timestampadd(second, if(id < 100000, 300000, -(id % 2)), start_time) as end_time",
    )
    counts = scheduling.compare_overlap_methods(
        Star.of(dim_appointment=nested_df)
    ).first()
    assert counts.overlapping_pairs == 100_000 * 99_999 // 2 + 100_000**2

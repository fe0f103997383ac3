"""Tests for stopping and resuming the streaming jobs. All test data is synthetic."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    BOOKINGS_SCHEMA,
    assert_matches_sql,
    timestamp_at,
    deliver,
    rows_of,
    settings,
    source,
    table,
)
from wardbook.plans import feeds, feeds_sql
from wardbook.schemas import APPOINTMENTS, LINE_NO, PATIENTS, TREATMENTS
from wardbook.sources.tables import Table
from wardbook.streaming.feed_job import STATE_STORE_DEFAULTS, FeedJob
from wardbook.streaming.landing import CsvIngestJob
from wardbook.streaming.loads import FactLoadJob, TreatmentDedupJob
from wardbook.streaming.monitors import (
    MonthlyVisitsJob,
    OverlapAlertJob,
    QualityMetricsJob,
)
from wardbook.streaming.replay import Replay, split_into_batches

JANUARY = ("2026-01-05 09:00", "2026-01-05 10:00")
MARCH = ("2026-03-05 09:00", "2026-03-05 10:00")


@pytest.fixture
def crashes(monkeypatch) -> list[str]:
    """From the second batch on, inject one crash per table after its commit and restart the job."""
    crashed_paths, runs = [], []
    original_publish = Table._publish
    original_catch_up = FeedJob.catch_up

    def publish_and_crash(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if len(runs) > 1 and str(table.path) not in crashed_paths:
            crashed_paths.append(str(table.path))
            raise InterruptedError("planned crash")
        return table

    def catch_up_with_retry(job):
        runs.append(job)
        try:
            original_catch_up(job)
        except StreamingQueryException as exc:
            assert "planned crash" in str(exc)
            catch_up_with_retry(job)

    monkeypatch.setattr(Table, "_publish", publish_and_crash)
    monkeypatch.setattr(FeedJob, "catch_up", catch_up_with_retry)
    return crashed_paths


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (feeds.stream_csv_ingest, 4),
        (feeds.stream_quality_counts, 2),
        (feeds.stream_dedup_treatments, 1),
        (feeds.stream_monthly_visits, 1),
        (feeds.stream_upsert_patients, 1),
        (feeds.stream_load_facts, 3),
        (feeds.stream_overlap_alerts, 2),
    ],
)
def test_crash_recovery_is_exactly_once(spark, awkward_dir, crashes, job, tables):
    result = job(spark, awkward_dir, deliveries=3)
    assert len(crashes) == tables
    assert_matches_sql(result, getattr(feeds_sql, job.__name__.upper()), awkward_dir)


@pytest.mark.parametrize("order", [(0, 0, 1, 1), (1, 1, 0, 0)])
def test_fact_load_is_independent_of_feed_order(spark, tmp_path, order):
    visits = [
        (10, 1, 7, *JANUARY),
        (11, 1, 7, None, None),
        (10, 1, 8, *MARCH),
        (11, 1, 7, *MARCH),
    ]
    treatments = [
        (1, 10, "A", 5.0, 2.5),
        (2, 11, "B", 5.0, 1.0),
        (1, 10, "C", 5.0, 9.0),
    ]
    replays = [
        Replay(source(spark, APPOINTMENTS, visits), LINE_NO),
        Replay(source(spark, TREATMENTS, treatments), LINE_NO),
    ]
    for feed_index in order:
        replays[feed_index].deliver()
        patients = spark.range(2).toDF("patient_id")
        job = FactLoadJob(replays[0].feed, replays[1].feed, patients, str(tmp_path))
        job.catch_up()
    assert rows_of(job.result()) == [(1, 10, 1, 7, "A", 2.5, date(2026, 1, 1))]


def test_dedup_state_stores_keys_without_row_data(spark, tmp_path):
    treatments = [
        (id_, 10, f"type {n}", 5.0, 1.0) for n, id_ in enumerate([1, 1, 2, 2, 3, 1])
    ]
    replay = Replay(source(spark, TREATMENTS, treatments), LINE_NO)
    job = TreatmentDedupJob(replay.feed, str(tmp_path))
    while replay.deliver():
        job.catch_up()
    deduplicated = rows_of(job.result().select("treatment_id", "treatment_type"))
    assert deduplicated == [(1, "type 0"), (2, "type 2"), (3, "type 4")]
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with settings(spark, {provider_key: STATE_STORE_DEFAULTS[provider_key]}):
        state = spark.read.format("statestore").load(f"{tmp_path}/progress")
        assert rows_of(state.select("key.*")) == [(1,), (2,), (3,)]
    assert {dtype for _, dtype in state.select("value.*").dtypes} == {"timestamp"}


def test_counts_are_published_after_every_batch(spark, tmp_path):
    visits = [
        (1, 1, 7, *MARCH),
        (2, 1, 7, MARCH[0], None),
        (2, 1, 7, *MARCH),
        (3, 1, 7, *JANUARY),
    ]
    replay = Replay(source(spark, APPOINTMENTS, visits), LINE_NO)
    monthly_job = MonthlyVisitsJob(
        replay.feed, spark.range(2).toDF("patient_id"), f"{tmp_path}/months"
    )
    quality_job = QualityMetricsJob(replay.feed, f"{tmp_path}/quality")
    assert [count for _, count in rows_of(quality_job.result())] == [0] * 7
    published = []
    while replay.deliver():
        monthly_job.catch_up()
        quality_job.catch_up()
        duplicate_count = dict(rows_of(quality_job.result()))["duplicate_row_count"]
        published.append((rows_of(monthly_job.result()), duplicate_count))
    assert published == [([("2026-03", 1)], 0), ([("2026-01", 1), ("2026-03", 1)], 2)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_running_job_alerts_when_overlapping_booking_arrives(spark, tmp_path):
    rows = [
        (1, 5, 7, timestamp_at(9), timestamp_at(12)),
        (2, 3, 7, timestamp_at(8), timestamp_at(10)),
        (3, 5, 7, timestamp_at(9), timestamp_at(12)),
    ]
    replay = Replay(
        table(spark, f"arrival int, {BOOKINGS_SCHEMA}", rows), "arrival", deliveries=3
    )
    job = OverlapAlertJob(replay.feed, str(tmp_path))
    query = job.start(processingTime="100 milliseconds")
    alerts = []
    try:
        while replay.deliver():
            query.processAllAvailable()
            alerts.append(rows_of(job.result()))
    finally:
        query.stop()
    assert alerts == [[], [(7, 3, 5)], [(7, 3, 5)]]


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the row count of every subsequent full or partial table read."""
    counts, original_read = [], Table._read

    def read_and_count(table, folders):
        counts.append((df := original_read(table, folders)).count())
        return df

    monkeypatch.setattr(Table, "_read", read_and_count)
    return counts


def reads_by_batch(
    job: FeedJob, replays: list[Replay], rows_read: list[int]
) -> list[int]:
    totals = []
    while all([replay.deliver() for replay in replays]):
        rows_read.clear()
        job.catch_up()
        totals.append(sum(rows_read))
    return totals


def test_fact_load_skips_history_and_evicts_matched_treatments(
    spark, tmp_path, rows_read
):
    """Each batch reads the previous batch's 50 pending treatments twice: to match and to evict."""
    ids = [n // 50 * 10**6 + n for n in range(250)]
    visits = source(spark, APPOINTMENTS, [(n, 1, 7, *JANUARY) for n in ids[:200]])
    treatments = source(spark, TREATMENTS, [(n, n, "A", 5.0, 2.5) for n in ids[50:]])
    replays = [Replay(df, LINE_NO, deliveries=4) for df in (visits, treatments)]
    patients = spark.range(2).toDF("patient_id")
    job = FactLoadJob(replays[0].feed, replays[1].feed, patients, str(tmp_path))
    assert reads_by_batch(job, replays, rows_read) == [0, 100, 100, 100]
    assert (job.result().count(), job.early.read().count()) == (150, 50)
    assert len(job.early.unused_folders()) == job.kept_versions


def test_late_booking_does_not_scan_intervening_time_ranges(spark, tmp_path, rows_read):
    hours = [n // 50 * 24 * 365 + n % 50 for n in range(199)] + [0.5]
    rows = [
        (n, 7, timestamp_at(hour), timestamp_at(hour + 1))
        for n, hour in enumerate(hours)
    ]
    replay = Replay(table(spark, BOOKINGS_SCHEMA, rows), "appointment_id", deliveries=4)
    job = OverlapAlertJob(replay.feed, str(tmp_path))
    assert reads_by_batch(job, [replay], rows_read) == [0, 0, 0, 50]
    assert rows_of(job.result()) == [(7, 0, 199), (7, 1, 199)]


def test_backfill_resumes_from_output_dir(spark, awkward_dir, tmp_path, monkeypatch):
    original_deliver, delivered = Replay.deliver, []

    def fail_after_first_batch(replay):
        if delivered:
            raise InterruptedError
        delivered.append(original_deliver(replay))
        return True

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Replay, "deliver", fail_after_first_batch)
        feeds.stream_upsert_patients(spark, awkward_dir, str(tmp_path))
    resumed = feeds.stream_upsert_patients(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, feeds_sql.STREAM_UPSERT_PATIENTS, awkward_dir)


def test_csv_ingest_handles_quotes_like_batch_reader(spark, tmp_path):
    files = {"patients/p.csv": 'patient_id,patient_name\n1,"A\nB"\n2,"cut\n3,C\n'}
    job = CsvIngestJob(spark, deliver(tmp_path / "inbox", files), f"{tmp_path}/job")
    job.catch_up()
    ingested = job.landing[PATIENTS].read().select("patient_id", "patient_name")
    assert rows_of(ingested) == [("1", "A\nB"), ("2", None), ("3", "C")]
    assert rows_of(job.broken.read()) == [("patients", "p.csv", 4, '2,"cut')]


def test_csv_files_are_ingested_once_regardless_of_age(spark, tmp_path):
    file_batches = [
        {"treatments/b.csv": "cost,treatment_id\n1.5,1\n\nNA,2\n"},
        {
            "treatments/a.csv": "treatment_id,cost\n3,2.5\n",
            "patients/p.csv": "patient_id\n",
        },
        {},
    ]
    for files in file_batches:
        job = CsvIngestJob(spark, deliver(tmp_path / "inbox", files), f"{tmp_path}/job")
        for late_file in tmp_path.glob("inbox/treatments/a.csv"):
            os.utime(late_file, (1, 1))
        job.catch_up()
    ingested = job.landing[TREATMENTS].read().orderBy("batch_id", LINE_NO)
    costs = ingested.select("treatment_id", "cost").collect()
    assert costs == [("1", "1.5"), ("2", None), ("3", "2.5")]
    assert rows_of(job.result()) == [
        ("patients", "p.csv", 0, 0),
        ("treatments", "a.csv", 1, 0),
        ("treatments", "b.csv", 2, 1),
    ]


@pytest.mark.parametrize(
    "values", [[], [4], [-(2**63), -1, 0, 2**63 - 1], list(range(10))]
)
def test_split_into_batches_covers_all_rows_in_order(spark, values):
    batches = split_into_batches(table(spark, "n bigint", zip(values)), F.col("n"), 3)
    assert [n for batch in batches for (n,) in rows_of(batch)] == values

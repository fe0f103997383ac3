"""Command-line interface: ``python -m wardbook <command>``.

Exits with status 1 if a load is rejected or an audit fails, so that schedulers can detect it.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analytics import audit, reports
from wardbook.etl import cleaning, history, quarantine, validation
from wardbook.etl.job import EtlRun
from wardbook.etl.policy import CleaningPolicy
from wardbook.operators.rows import count_rows
from wardbook.schemas import (
    APPOINTMENTS,
    PATIENTS,
    SOURCES,
    TREATMENTS,
    WAREHOUSE_TABLES,
    SourceSpec,
)
from wardbook.scratch import scratch_scope
from wardbook.session import start_session
from wardbook.sources.csv_files import read_delivery
from wardbook.sources.database import Database, DatabaseSettings
from wardbook.sources.extract import Extract, extract_csv, extract_parquet
from wardbook.sources.tables import Table
from wardbook.streaming.feed_job import FeedJob, create_file_stream_reader
from wardbook.streaming.landing import CsvIngestJob
from wardbook.streaming.loads import FactLoadJob, PatientUpsertJob, TreatmentDedupJob
from wardbook.streaming.monitors import (
    MonthlyVisitsJob,
    OverlapAlertJob,
    QualityMetricsJob,
)
from wardbook.warehouse import loading, upkeep
from wardbook.warehouse.star import Star
from wardbook.warehouse.store import Warehouse

_MAX_DISPLAY_ROWS = 100
_DATABASE_HELP = "the database named by the DB_* variables"
_FEED_JOBS = ("csv", "quality", "visits", "overlaps", "treatments", "patients", "facts")


def create(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Drop and recreate the warehouse tables, optionally restoring them from a copy."""
    backup = options.from_copy and Star.from_parquet(spark, options.from_copy)
    if options.database and backup:
        loading.restore_database(_open_database(spark), backup)
    elif options.database:
        _open_database(spark).reset(WAREHOUSE_TABLES)
    elif backup:
        Warehouse(spark, options.warehouse).restore(backup)
    else:
        Warehouse(spark, options.warehouse).create()
    return True


def validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate the sources, and save the quality report and the rows that cleaning would reject."""
    job = EtlRun(
        _extract_sources(spark, options),
        None,
        options.output,
        policy=_build_policy(options),
    )
    _show_quality(job)
    rejected_df = quarantine.save_rejected_rows(
        job.extract.sources, options.output, job.policy
    )
    _show(
        rejected_df.groupBy("table_name", "reason")
        .count()
        .orderBy("table_name", "reason")
    )
    if options.warehouse or options.database:
        _show(
            history.score_against_history(
                job.validate(), _load_star_schema(spark, options).audit_log
            )
        )
    return True


def preview(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show what loading the sources would insert and update, without writing."""
    valid_sources = cleaning.get_valid_rows(
        _extract_sources(spark, options).sources, _build_policy(options)
    )
    _show(loading.preview_load(_load_star_schema(spark, options), valid_sources))
    return True


def run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate, clean, export and load the sources, and log the run."""
    if not (options.warehouse or options.database):
        raise ValueError("Name a --warehouse, a --database or both")
    database = options.database and _open_database(spark)
    warehouse = (
        options.warehouse and Warehouse(spark, options.warehouse).create_if_absent()
    )
    job = EtlRun(
        _extract_sources(spark, options),
        warehouse,
        options.output,
        policy=_build_policy(options),
    )
    is_loaded = _run_load(job, options.repair) if warehouse else True
    if database and is_loaded:
        is_loaded = job.run_into(database)
    _show_quality(job)
    _show(job.compare()["row_counts"])
    _show(job.transform().summary_stats)
    for name, table in job.export().items():
        print(f"Processed {name}:", *table.folders)
    return is_loaded


def report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Save the ten standard reports."""
    saved_reports = reports.save_reports(
        _load_star_schema(spark, options, read_often=True), options.output
    )
    _show(count_rows(saved_reports, "report"))
    return True


def check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Audit the warehouse and reconcile it with the audit log."""
    audits = audit.save_audits(
        _load_star_schema(spark, options, read_often=True), options.output
    )
    _show(audits["audit_summary"].orderBy(F.desc("failing_row_count"), "check_name"))
    _show(audits["audit_reconciliation"])
    return audits["audit_summary"].filter(F.col("failing_row_count") > 0).isEmpty()


def sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show the first rows of a Spark SQL query on the warehouse tables."""
    _load_star_schema(spark, options).create_views()
    _show(spark.sql(options.query))
    return True


def tidy(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Purge stale facts of rescheduled appointments, and list unused table folders."""
    warehouse = Warehouse(spark, options.warehouse)
    stale_facts = upkeep.purge_stale_facts(warehouse, warehouse.star().appointments)
    _show(stale_facts.groupBy("is_deleted").agg(F.count("*").alias("stale_facts")))
    for spec in WAREHOUSE_TABLES:
        for folder in warehouse.table(spec).unused_folders():
            print("Unused:", folder)
    return True


def follow(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job on the files that have arrived since its last run."""
    job = _build_feed_job(spark, options)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    _show(job.result())
    return True


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    spark = start_session(options.master)
    with scratch_scope(spark):
        return 0 if options.command(spark, options) else 1


def _build_parser() -> argparse.ArgumentParser:
    source_parser, warehouse_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source_parser.add_argument(
        "--sources", required=True, help="folder with the three raw sources"
    )
    source_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    add_repeatable = partial(source_parser.add_argument, action="append", default=[])
    add_repeatable(
        "--time-notation", help='a further notation of times, e.g. "M/d/yyyy H:mm"'
    )
    add_repeatable(
        "--dob-notation", help='a further notation of dates of birth, e.g. "dd.MM.yyyy"'
    )
    add_repeatable(
        "--require", metavar="SOURCE=COLUMNS", help="the columns that a row must have"
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse tables"
    )
    output_parser.add_argument(
        "--output", required=True, help="folder for reports and exports"
    )

    def build_store_parser(required: bool) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        exclusive_group = parent.add_mutually_exclusive_group(required=required)
        exclusive_group.add_argument(
            "--warehouse", help="folder of the warehouse tables"
        )
        exclusive_group.add_argument(
            "--database", action="store_true", help=_DATABASE_HELP
        )
        return parent

    parser = argparse.ArgumentParser(prog="wardbook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add_command("create", create, build_store_parser(True)).add_argument(
        "--from-copy", help="folder with one <table>.parquet for each warehouse table"
    )
    add_command(
        "validate", validate, source_parser, build_store_parser(False), output_parser
    )
    add_command("preview", preview, source_parser, build_store_parser(True))
    run_parser = add_command("run", run, source_parser, output_parser)
    run_parser.add_argument("--warehouse", help="folder of the warehouse tables")
    exclusive_group = run_parser.add_mutually_exclusive_group()
    exclusive_group.add_argument("--database", action="store_true", help=_DATABASE_HELP)
    exclusive_group.add_argument(
        "--repair", action="store_true", help="set refused rows aside and go on"
    )
    add_command("report", report, build_store_parser(True), output_parser)
    add_command("audit", check, build_store_parser(True), output_parser)
    add_command("sql", sql, build_store_parser(True)).add_argument("query")
    add_command("tidy", tidy, warehouse_parser)
    follow_parser = add_command("follow", follow, warehouse_parser, output_parser)
    follow_parser.add_argument("job", choices=_FEED_JOBS)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each source"
    )
    follow_parser.add_argument(
        "--every", help='keep running, with a batch every e.g. "1 minute"'
    )
    return parser


def _extract_sources(spark: SparkSession, options: argparse.Namespace) -> Extract:
    if options.format == "parquet":
        return extract_parquet(spark, options.sources)
    delivery = read_delivery(spark, options.sources)
    for spec in SOURCES:
        if delivery.files.filter(F.col("source_name") == spec.name).isEmpty():
            raise FileNotFoundError(f"{options.sources} holds no file of {spec.name}")
    return extract_csv(delivery)


def _build_policy(options: argparse.Namespace) -> CleaningPolicy:
    settings = (setting.partition("=") for setting in options.require)
    required_columns = {
        source: names.replace(",", " ").split() for source, _, names in settings
    }
    return CleaningPolicy(options.time_notation, options.dob_notation, required_columns)


def _open_database(spark: SparkSession) -> Database:
    return Database(spark, DatabaseSettings.from_environment())


def _load_star_schema(
    spark: SparkSession, options: argparse.Namespace, read_often: bool = False
) -> Star:
    if not options.database:
        return Warehouse(spark, options.warehouse).star()
    star = Star(_open_database(spark).read)
    return star.snapshot() if read_often else star


def _run_load(job: EtlRun, repair: bool) -> bool:
    job.run()
    result = job.repair().load if repair and not job.load().succeeded else job.load()
    _show(result.report())
    job.warehouse.vacuum()
    return result.succeeded


def _show_quality(job: EtlRun) -> None:
    _show(validation.report(job.validate()))
    if job.extract.broken_records is not None:
        malformed_table = Table(job.spark, f"{job.output_dir}/broken_records")
        print(
            f"Broken records: {malformed_table.read().count()}, listed in {malformed_table.path}"
        )


def _build_feed_job(spark: SparkSession, options: argparse.Namespace) -> FeedJob:
    """Build a streaming job. The csv job reads CSV; the rest read Parquet with source schemas."""
    warehouse = Warehouse(spark, options.warehouse)
    output_dir = f"{options.output}/{options.job}"

    def read_stream(spec: SourceSpec) -> DataFrame:
        return (
            create_file_stream_reader(spark)
            .schema(spec.ddl)
            .parquet(f"{options.inbox}/{spec.name}")
        )

    match options.job:
        case "csv":
            return CsvIngestJob(spark, options.inbox, output_dir)
        case "quality":
            return QualityMetricsJob(read_stream(APPOINTMENTS), output_dir)
        case "visits":
            return MonthlyVisitsJob(
                read_stream(APPOINTMENTS), warehouse.star().patients, output_dir
            )
        case "overlaps":
            return OverlapAlertJob(
                cleaning.parse_values(read_stream(APPOINTMENTS)), output_dir
            )
        case "treatments":
            return TreatmentDedupJob(read_stream(TREATMENTS), output_dir)
        case "patients":
            return PatientUpsertJob(
                read_stream(PATIENTS), warehouse.create_if_absent(), output_dir
            )
        case _:
            return FactLoadJob(
                read_stream(APPOINTMENTS),
                read_stream(TREATMENTS),
                warehouse.star().patients,
                output_dir,
            )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)

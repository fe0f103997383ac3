"""End-to-end pipeline and CLI tests. All people and records are synthetic."""

import csv
import shutil

import pytest

from tests.support import deliver, rows_of, sources
from wardbook.cli import main
from wardbook.schemas import AUDIT_LOG
from wardbook.sources.tables import Table
from wardbook.warehouse.store import Warehouse

FILES = {
    "patients.csv": (
        "patient_id,patient_name,dob,gender\n1,ana VEK,1990-05-17,F\n2,Bo,invalid_date,M"
    ),
    "appointments.csv": (
        "appointment_id,patient_id,doctor_id,start_time,end_time\n"
        "10,1.0,7,2026-01-05 09:00:00,2026-01-05 09:30:00\n"
        "11,2.0,8,2026-01-05 09:00:00,2026-01-05 09:30:00\n"
    ),
    "treatments.csv": (
        "treatment_id,appointment_id,treatment_type,duration_minutes,cost\n"
        "100,10,Checkup,30.0,50.125\n100,10,Checkup,30.0,1.0\n101,11,Checkup,30.0,9.0\n"
    ),
}


def test_run_applies_cli_options_and_repair_quarantines_invalid_rows(spark, tmp_path):
    files = {
        "patients.csv": FILES["patients.csv"].replace(
            "invalid_date,M", "17.05.1990,undisclosed"
        ),
        "appointments.csv": FILES["appointments.csv"]
        + '12,1,7,1/5/2026 9:00,1/5/2026 9:45\n13,"1',
        "treatments.csv": FILES["treatments.csv"]
        + "102,12,Checkup,,\n103,12,Checkup,5.0,1e10\n",
    }
    path_args = ["--warehouse", f"{tmp_path}/w", "--output", f"{tmp_path}/out"]
    format_args = ["--time-notation", "M/d/yyyy H:mm", "--dob-notation", "dd.MM.yyyy"]
    source_args = [
        "--sources",
        deliver(tmp_path / "raw", files),
        "--require",
        "treatments=",
    ]
    assert main(["run", *source_args, *format_args, *path_args, "--repair"]) == 0

    def read_rows(name: str, *columns: str) -> list[tuple]:
        return rows_of(Table(spark, f"{tmp_path}/{name}").read().select(*columns))

    assert read_rows("w/fact_treatment", "treatment_id") == [(100,), (102,)]
    assert len(read_rows("w/etl_audit_log", "audit_id")) == 7
    quarantined = read_rows("out/set_aside/patients", "gender", "faults")
    assert quarantined == [("undisclosed", ["gender_length"])]
    quarantined = read_rows(
        "out/set_aside/treatments", "treatment_id", "cost", "faults"
    )
    assert quarantined == [
        (101, 9.0, ["parent_set_aside"]),
        (103, 1e10, ["cost_range"]),
    ]
    assert read_rows("out/broken_records", "raw_text") == [('13,"1',)]
    assert (
        read_rows("out/row_counts", "generated_at")
        == read_rows("w/etl_audit_log", "run_started_at")[:3]
    )


def test_data_errors_return_nonzero_exit_code(spark, data_dir, tmp_path):
    path_args = ["--warehouse", f"{tmp_path}/w", "--output", f"{tmp_path}/out"]
    assert main(["create", *path_args[:2], "--from-copy", data_dir]) == 0
    assert main(["audit", *path_args]) == 1

    audit_log = rows_of(Warehouse(spark, path_args[1]).read(AUDIT_LOG))
    null_id_files = {
        **FILES,
        "patients.csv": FILES["patients.csv"] + "\n,Cy,1990-05-17,X",
    }
    assert (
        main(["run", "--sources", deliver(tmp_path / "raw", null_id_files), *path_args])
        == 1
    )
    assert rows_of(Warehouse(spark, path_args[1]).read(AUDIT_LOG)) == audit_log


def test_missing_source_raises_file_not_found(spark, tmp_path):
    raw_dir = deliver(tmp_path / "raw", {"patients.csv": FILES["patients.csv"]})
    with pytest.raises(FileNotFoundError, match="appointments"):
        main(["validate", "--sources", raw_dir, "--output", f"{tmp_path}/out"])


def test_follow_command_runs_streaming_jobs(spark, tmp_path, capsys):
    times = "2026-01-05 09:00", "2026-01-05 10:00"
    visits = [
        (10, 1, 7, *times),
        (11, 1, 7, *times),
        (12, 1, 7, None, None),
        (12, 1, 7, *times),
    ]
    raw = sources(
        spark, [(1, "ana", "1990-05-17", "F")], visits, [(100, 10, "Checkup", 5.0, 2.5)]
    )
    for name, df in raw.by_name().items():
        df.write.parquet(f"{tmp_path}/parquet/{name}")
    deliver(tmp_path / "csv", FILES)
    expected_row_counts = {
        "csv": 3,
        "patients": 1,
        "quality": 7,
        "visits": 1,
        "overlaps": 1,
        "treatments": 1,
        "facts": 1,
    }
    path_args = ["--warehouse", f"{tmp_path}/w", "--output", f"{tmp_path}/out"]
    for job, count in expected_row_counts.items():
        inbox = tmp_path / ("csv" if job == "csv" else "parquet")
        assert main(["follow", job, "--inbox", str(inbox), *path_args]) == 0
        _, *printed_rows = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        assert len(printed_rows) == count

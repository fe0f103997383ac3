"""Generate a small edge-case dataset. All people, names and records are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardbook.schemas import SOURCES

BIGGEST, SMALLEST = 2**63 - 1, -(2**63)

EDGE_CASE_NAMES = [
    " o'KRAL-vek 3rd ",
    "　ana  MARÍA\xa0",
    "Ana  María",
    'tom "the cat", jr.',
    "line\nbreak\r\nand\rreturn",
    "back\\slash\\",
    "éLISE",
    "ИВАН петров",
    "カタ kana",
    "😀 smile",
    "x" * 255,
    " " * 300 + "padded",
    "NA",
    "null",
    "   ",
    "",
    None,
]
VALID_DATES = [
    "1990-05-17",
    "05/17/1990",
    " 2000-02-29 ",
    "1900-01-01",
    "2090-12-31",
    "0999-03-01",
]
INVALID_DATES = [
    "invalid_date",
    "invalid_date ",
    "2001-02-29",
    "1990-5-17",
    "0000-01-01",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "invalid_timestamp",
    "INVALID_TIMESTAMP",
    "2026-03-08 24:00",
    "2026-02-30",
    "",
    None,
]
PARTNER_TIMESTAMPS = 4 * [
    "3/8/2026 2:30",
    " 08.03.2026 03:15 ",
    "mAR 8, 2026 12:05 am",
    "03/04/2026",
]
PARTNER_TIMESTAMPS += [
    "3/8/2026  2:30",
    "8.03.2026 03:15",
    "Mar 8, 2026 0:05 AM",
    "2/30/2026 9:00",
]
PARTNER_TIMESTAMPS += INVALID_TIMESTAMPS[-2:]
TREATMENT_TYPES = [
    "Checkup",
    "Checkup",
    "checkup ",
    'Lab, "fast"',
    "É" * 50,
    "",
    "NA",
    None,
]
EDGE_CASE_NUMBERS = [
    2.675,
    -0.125,
    0.0,
    -0.0,
    30.0,
    30.0,
    1e-7,
    54.625,
    99999999.99,
    math.nan,
    None,
]
DURATIONS_SECONDS = [
    0,
    1e-6,
    0.3,
    900,
    1800,
    1800,
    3600,
    7200,
    86400 * 400,
    -1800,
    -86400,
]
# Daylight saving time starts on this date in New York: clocks skip from 02:00 to 03:00.
DST_TRANSITION = datetime(2026, 3, 8, 1)


def build(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table. Foreign keys are skewed: a third reference the same parent."""
    rng = random.Random(seed)

    def random_id(upper_bound: int) -> int:
        return rng.choice([*range(-2, upper_bound), BIGGEST, SMALLEST])

    def random_fk(upper_bound: int, nullable: bool = False) -> int | None:
        roll = rng.random()
        return (
            1
            if roll < 0.33
            else None if nullable and roll > 0.95 else random_id(upper_bound)
        )

    def random_interval(base_time: datetime) -> tuple[datetime, datetime]:
        start = base_time + timedelta(
            days=rng.choice([0, 0, 30, 150]), minutes=30 * rng.randrange(9)
        )
        return start, start + timedelta(seconds=rng.choice(DURATIONS_SECONDS))

    def to_raw_timestamp(ts: datetime) -> str | None:
        variants = [str(ts), ts.isoformat(), f" {ts:%m/%d/%Y %H:%M} ", f"{ts:%Y-%m-%d}"]
        return rng.choice(variants if rng.random() < 0.93 else INVALID_TIMESTAMPS)

    def maybe_null(value):
        return value if rng.random() < 0.93 else None

    def random_amount() -> Decimal:
        typical_cents = round(rng.lognormvariate(8, 1.5))
        return (
            Decimal(
                rng.choice([typical_cents, typical_cents, typical_cents, 5000, 0, -250])
            )
            / 100
        )

    patients = [(1, "walk in", VALID_DATES[0], "X")] + [
        (
            random_id(60),
            rng.choice(EDGE_CASE_NAMES),
            rng.choice(VALID_DATES * 5 + INVALID_DATES),
            maybe_null("F"),
        )
        for _ in range(90)
    ]
    appointments = [(1, 1, 1, "2026-03-08 02:30", "2026-03-08T03:15:00.000001")] + [
        (
            random_id(200),
            random_fk(65, True),
            random_fk(4),
            *map(to_raw_timestamp, random_interval(DST_TRANSITION)),
        )
        for _ in range(300)
    ]
    treatments = [
        (
            random_id(400),
            random_fk(210, True),
            rng.choice(TREATMENT_TYPES),
            *rng.choices(EDGE_CASE_NUMBERS, k=2),
        )
        for _ in range(500)
    ]
    raw_tables = dict(
        zip((spec.name for spec in SOURCES), (patients, appointments, treatments))
    )

    loaded_at = datetime(2025, 3, 9, 2, 30)
    months = [date(2025, 3, 1), date(2025, 10, 1), date(2026, 3, 1), date(1899, 12, 1)]
    birth_dates = [date(2000, 1, 1), date(2000, 2, 29), date(2030, 1, 2), None]
    warehouse_tables = {
        "dim_patient": [
            (
                key,
                rng.choice([*EDGE_CASE_NAMES, "y" * 400]),
                rng.choice(birth_dates),
                maybe_null("M"),
                loaded_at,
            )
            for key in [*range(-2, 40), BIGGEST]
        ],
        "dim_appointment": [
            (
                key,
                random_fk(45),
                random_fk(4),
                *map(maybe_null, random_interval(loaded_at)),
            )
            + (maybe_null(random_amount()), loaded_at)
            for key in [*range(-2, 150), BIGGEST, SMALLEST]
        ],
        "fact_treatment": [
            (
                key,
                random_fk(160),
                rng.choice(TREATMENT_TYPES),
                maybe_null(random_amount()),
                maybe_null(random_amount()),
            )
            + (month, loaded_at)
            for key in range(300)
            for month in rng.sample(months, rng.choice([1, 1, 2]))
        ],
    }
    audit_log = [
        (key, loaded_at, loaded_at, name, 9, rows_out, 1, "check", loaded_at)
        for key, name, rows_out in [
            (3, "patients", 5),
            (9, "patients", None),
            (4, "treatments", 7),
        ]
    ]
    return {
        **{name: _add_line_numbers(rows, rng) for name, rows in raw_tables.items()},
        "csv_lines": _add_line_numbers(_make_csv_lines(raw_tables, rng), rng),
        **{
            name: rows + rng.choices(rows[:9], k=12)
            for name, rows in warehouse_tables.items()
        },
        "dim_doctor": [(1, loaded_at), (2, loaded_at), (77, loaded_at)],
        "etl_audit_log": audit_log,
        "partner_appointments": _add_line_numbers(
            [
                (
                    random_id(210),
                    random_fk(65, True),
                    random_fk(4),
                    *rng.choices(PARTNER_TIMESTAMPS, k=2),
                )
                for _ in range(200)
            ],
            rng,
        ),
    }


def write(tables: dict[str, list[tuple]], output_dir: Path, reference_dir: str) -> str:
    """Write ``tables`` as Parquet, using the schemas of the tables in ``reference_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _add_line_numbers(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Prepend non-consecutive line numbers starting below zero, then randomise the row order."""
    numbered_rows = [(7 * n - 50, *row) for n, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _make_csv_lines(
    raw_tables: dict[str, list[tuple]], rng: random.Random
) -> list[tuple]:
    """Serialise raw rows as interleaved lines of CSV files with unusual names and varied headers."""
    lines = []
    for spec in SOURCES:
        columns = list(spec.columns)
        headers = {
            "plain.csv": columns,
            "_re versed/é+%41.csv": columns[::-1],
            "007": ["note, free", *columns, columns[1]],
            "": columns[:-1],
        }
        lines += [
            (spec.name, filename, _format_csv_line(header))
            for filename, header in headers.items()
        ]
        lines.append((spec.name, "header only.csv", _format_csv_line(columns)))
        for row in raw_tables[spec.name]:
            filename = rng.choice(list(headers))
            values = {
                column: _format_csv_value(value, rng)
                for column, value in zip(columns, row)
            }
            fields = [values.get(column, 'a "note"') for column in headers[filename]]
            if filename == "plain.csv":
                fields = rng.choice(
                    [fields] * 8 + [fields[:2], [*fields, "surplus"], []]
                )
            lines.append((spec.name, filename, _format_csv_line(fields)))
    return lines


def _format_csv_value(value, rng: random.Random) -> str:
    if value is None:
        return rng.choice(["", "NULL", "#N/A N/A"])
    if isinstance(value, int) and abs(value) < 1000:
        return rng.choice([f"{value}"] * 4 + [f"{value}.0", f" {value}e0 "])
    return str(value).replace("\n", " ")


def _format_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")

"""A read-only view of the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.rows import count_rows_per_key
from wardbook.schemas import (
    AUDIT_LOG,
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from wardbook.scratch import materialize
from wardbook.session import run_in_parallel


class Star:
    """The warehouse tables, each loaded lazily through ``read`` on first access.

    An export from another system may contain duplicate rows. Rows that share a key are
    always exact duplicates, equal in every column.
    """

    def __init__(self, read: Callable[[TableSpec], DataFrame]):
        self._read = read
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read tables from ``<data_dir>/<table>.parquet``. Missing columns use their defaults."""

        def read_table(spec: TableSpec) -> DataFrame:
            df = spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")
            defaults = {f.name: f.default for f in spec.fields if f.default is not None}
            return df.fillna(defaults) if defaults else df

        return cls(read_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Build a star schema from DataFrames passed by table name, e.g. from a catalog."""
        return cls(lambda spec: tables[spec.name])

    def snapshot(self) -> Star:
        """Return a copy materialized in scratch space, which avoids repeated database scans."""
        spark = self.audit_log.sparkSession
        tasks = (
            partial(materialize, self[spec], spec.name) for spec in WAREHOUSE_TABLES
        )
        return Star(dict(zip(WAREHOUSE_TABLES, run_in_parallel(spark, tasks))).get)

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = self._read(spec)
        return self._opened[spec.name]

    @property
    def patients(self) -> DataFrame:
        return self[DIM_PATIENT]

    @property
    def doctors(self) -> DataFrame:
        return self[DIM_DOCTOR]

    @property
    def appointments(self) -> DataFrame:
        return self[DIM_APPOINTMENT]

    @property
    def facts(self) -> DataFrame:
        return self[FACT_TREATMENT]

    @property
    def audit_log(self) -> DataFrame:
        return self[AUDIT_LOG]

    def unique(self, spec: TableSpec) -> DataFrame:
        """Return a table deduplicated by its primary key."""
        return self[spec].dropDuplicates(list(spec.key))

    def counted(self, spec: TableSpec) -> DataFrame:
        """Return a deduplicated table, with each key's original row count in ``copies``."""
        return count_rows_per_key(self[spec], *spec.key)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for spec in WAREHOUSE_TABLES:
            self[spec].createOrReplaceTempView(spec.name)

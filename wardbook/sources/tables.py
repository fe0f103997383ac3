"""Versioned tables with atomic commits.

Spark cannot overwrite a directory atomically, especially one that it is reading. Each write
therefore goes to a new directory and is committed by a version file listing the table's folders::

    fact_treatment/data/write=00000002-3fa85f64/treatment_month=2026-01-01/part-....parquet
    fact_treatment/versions/00000002.json

A job that fails before the commit leaves the table unchanged, and an existing DataFrame keeps its
snapshot until :meth:`Table.vacuum` deletes the files. Vacuum deletes only folders written by the
current process; :meth:`Table.unused_folders` also lists those left by earlier runs.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.functions.numbers import id_range_bucket
from wardbook.operators.skew import repartition_for_write, is_broadcastable
from wardbook.sources.filesystem import FilePath

# Partitions spread over more folders than this are eligible for compaction.
MAX_FOLDERS = 8
# Rows are shuffled before a write if their partition would average fewer rows per file than this.
MIN_ROWS_PER_FILE = 30_000

_ID_RANGE = "id_range"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_WRITE = re.compile(r"write=\d{8}-[0-9a-f]{8}")


class FileFormat(NamedTuple):
    """A Spark data source format and its read/write options."""

    name: str
    options: Mapping[str, str]


PARQUET = FileFormat("parquet", {})
# For large tables of ids and timestamps, which compress poorly with Spark's default codec.
DENSE_PARQUET = FileFormat("parquet", {"compression": "zstd"})


class ScanDistribution(NamedTuple):
    """The number of ``rows`` in a table partition and the number of ``tasks`` that scan them."""

    rows: int
    tasks: int


class WriteSizes(NamedTuple):
    """Per-partition write statistics: total ``rows`` and the distribution of ``scanned`` rows."""

    rows: Mapping[str, int]
    scanned: Mapping[str, ScanDistribution]


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table after this one opened it."""


class _Version(NamedTuple):
    """The contents of a version file. Version 0 represents a table with no commits."""

    number: int = 0
    schema: dict | None = None
    file_format: Sequence = PARQUET
    partition_by: str | None = None
    folders: Sequence[str] = ()
    last_batch_id: int = -1
    range_by: str | None = None


class Table:
    """The table at ``path``, pinned to the version that this instance opened or last committed.

    Layout arguments are needed only on creation. A table can be partitioned by ranges of the id
    column ``range_by``, or by a column whose values appear unescaped in directory names, such as
    dates and numbers. A write with an already committed streaming ``batch_id`` is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        range_by: str | None = None,
    ):
        self.spark = spark
        self.path = FilePath(spark, path)
        self._data = self.path / "data"
        self._versions = self.path / "versions"
        layout = {
            "partition_by": _ID_RANGE if range_by else partition_by,
            "range_by": range_by,
        }
        self._current = _Version(file_format=file_format, **layout)
        if filenames := self._versions.names():
            self._current = _Version(
                **json.loads((self._versions / filenames[-1]).read_text())
            )
        self._format = FileFormat(*self._current.file_format)
        self.partition_by = self._current.partition_by

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return StructType.fromJson(self._current.schema)

    @property
    def folders(self) -> list[str]:
        """The paths of the current version's data folders."""
        return [str(self._data / folder) for folder in self._current.folders]

    @property
    def partitions(self) -> set[str]:
        return {_parse_partition_value(folder) for folder in self._current.folders}

    @property
    def partition(self) -> Column:
        """The column expression for a row's partition value."""
        range_key = self._current.range_by
        return (
            id_range_bucket(F.col(range_key)) if range_key else F.col(self.partition_by)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given ``partitions``."""
        folders = self._current.folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read(folders)

    def reset(self, ddl: str) -> Table:
        """Create or replace the table with an empty one that has the given schema."""
        return self._next_version(StructType.fromDDL(ddl), []).publish(batch_id=-1)

    def create_if_absent(self, ddl: str) -> Table:
        return self if self.exists else self.reset(ddl)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> Table:
        return self if self._holds(batch_id) else self.stage(rows).publish(batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> Table:
        return self if self._holds(batch_id) else self.stage(rows, ()).publish(batch_id)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> Table:
        """Overwrite ``partitions`` with ``rows``, leaving other partitions' files in place."""
        return (
            self
            if self._holds(batch_id)
            else self.stage(rows, partitions).publish(batch_id)
        )

    def stage(
        self,
        rows: DataFrame,
        replacing: Collection[str] | None = None,
        sample_from: DataFrame | None = None,
        scanned: DataFrame | None = None,
        sizes: WriteSizes | None = None,
    ) -> StagedWrite:
        """Stage ``rows`` to overwrite the partitions in ``replacing``, or the whole table.

        Readers do not see the write until it is committed. ``sample_from`` is a DataFrame that is
        cheaper to read than ``rows`` and has a similar partition distribution.

        ``scanned`` holds additional rows to write that are cheap to rescan. They skip the shuffle
        where their existing distribution already yields large files. Passing precomputed
        ``sizes`` avoids the extra passes that count and sample the rows.
        """
        retained, unshuffled_df = [], None
        if scanned is not None:
            if self.partition_by and not is_broadcastable(scanned):
                distribution = sizes.scanned if sizes else self.spread_of(scanned)
                well_sized = self._filled_by(distribution)
                unshuffled_df = (
                    scanned.filter(self.is_in(well_sized)) if well_sized else None
                )
                # Listing the remaining partitions lets Spark prune files or skip the scan entirely.
                needs_shuffle = self.is_in(set(distribution) - well_sized - {None})
                if None in distribution:
                    needs_shuffle |= self.partition.isNull()
                scanned = scanned.filter(needs_shuffle)
            rows = rows.unionByName(scanned)
        if replacing is not None and self.exists:
            retained = [
                f
                for f in self._current.folders
                if _parse_partition_value(f) not in replacing
            ]
            rows = rows.to(self.schema)
        return self._next_version(
            rows.schema, retained + self._write(rows, sample_from, unshuffled_df, sizes)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``, one per output folder."""
        return set(self.measure_partitions(rows, F.count("*")))

    def spread_of(self, rows: DataFrame) -> dict[str, ScanDistribution]:
        """Return the row count and scan task count for each table partition in ``rows``."""
        task_df = rows.withColumn("_task", F.spark_partition_id())
        stats = self.measure_partitions(
            task_df, F.struct(F.count("*"), F.count_distinct("_task"))
        )
        return {
            partition: ScanDistribution(*counts) for partition, counts in stats.items()
        }

    def count_files(self, partitions: Collection[str]) -> Counter[str]:
        """Count the data files in each of ``partitions``."""
        files = self.read(partitions).inputFiles()
        return Counter(
            _parse_partition_value(file.rpartition("/")[0]) for file in files
        )

    def measure_partitions(self, rows: DataFrame, agg_expr: Column) -> dict[str, Any]:
        """Compute ``agg_expr`` over ``rows``, grouped by table partition."""
        agg_df = rows.groupBy(self.partition.alias("_partition")).agg(
            agg_expr.alias("_value")
        )
        return dict(
            agg_df.select(F.col("_partition").cast("string"), "_value").collect()
        )

    def is_in(self, partitions: Collection[str]) -> Column:
        """Build a predicate that matches rows in ``partitions``.

        Spark casts the literals once, which is far cheaper than casting each row's value to string.
        """
        return self.partition.isin(
            [name for name in partitions if name != _NULL_FOLDER]
        )

    def compact(self) -> Table:
        """Rewrite the table to merge the small files left by many appends."""
        df = self.read()
        return self.replace(df if self.partition_by else df.hint("rebalance"))

    def gather_small_folders(self) -> Table:
        """Compact the smaller folders of each partition that exceeds :data:`MAX_FOLDERS`.

        A folder is merged only with others whose combined size is at least its own. This bounds
        write amplification: each row is rewritten a logarithmic number of times over all appends.
        """
        folders_by_partition = defaultdict(list)
        to_compact = []
        for folder in self._current.folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        for folders in (
            f for f in folders_by_partition.values() if len(f) > MAX_FOLDERS
        ):
            sizes, folders = zip(*sorted(((self._data / f).size(), f) for f in folders))
            running_totals = enumerate(accumulate(sizes), 1)
            mergeable_counts = [
                n for n, total in running_totals if 2 * sizes[n - 1] <= total
            ]
            to_compact += folders[: max(mergeable_counts, default=0)]
        if not to_compact:
            return self
        df = self._read(to_compact)
        compacted = self._write(df if self.partition_by else df.hint("rebalance"))
        retained = sorted(set(self._current.folders) - set(to_compact))
        return self._next_version(self.schema, retained + compacted).publish()

    def unused_folders(self, keep: int = 0) -> list[str]:
        """List the folders not referenced by this version or the previous ``keep`` versions.

        Includes abandoned writes, but not writes that are still in progress.
        """
        return [str(self._data / folder) for folder in self._unused(keep)]

    def vacuum(self, keep: int = 0) -> Table:
        """Delete only those :meth:`unused_folders` that this process wrote."""
        for folder in self._unused(keep, own_only=True):
            write_path = self._data / folder.partition("/")[0]
            (self._data / folder).free()
            if write_path.is_own and not write_path.names():
                write_path.free()
        return self

    def archive_unused(self, archive_dir: str) -> Table:
        """Move the :meth:`unused_folders` to ``archive_dir`` without modifying their contents."""
        for folder in self._unused(keep=0):
            (self._data / folder).move(FilePath(self.spark, archive_dir) / folder)
        return self

    def _unused(self, keep: int, own_only: bool = False) -> list[str]:
        current_version = self._current.number
        referenced = set(self._current.folders)
        for version in range(max(current_version - keep, 1), current_version):
            referenced.update(
                json.loads(self._version_file(version).read_text())["folders"]
            )
        write_dirs = (
            w
            for w in self._data.names()
            if _WRITE.fullmatch(w) and w < self._next_write()
        )
        write_dirs = (w for w in write_dirs if not own_only or (self._data / w).is_own)
        return sorted(
            {f for w in write_dirs for f in self._folders_of(w) or [w]} - referenced
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols)
        reader = self.spark.read.format(self._format.name).options(
            **self._format.options
        )
        reader = reader.schema(schema).option("basePath", str(self._data))
        return reader.load([str(self._data / folder) for folder in folders]).select(
            schema.names
        )

    @staticmethod
    def _filled_by(distribution: Mapping[str, ScanDistribution]) -> set[str]:
        """Return the partitions that would get large enough files without a shuffle."""
        rows_per_file = {
            name: rows / tasks for name, (rows, tasks) in distribution.items() if tasks
        }
        return {
            name for name, avg in rows_per_file.items() if avg >= MIN_ROWS_PER_FILE
        } - {None}

    def _write(
        self,
        rows: DataFrame,
        sample_from: DataFrame | None = None,
        unshuffled_df: DataFrame | None = None,
        sizes: WriteSizes | None = None,
    ) -> list[str]:
        write_dir = f"{self._next_write()}-{uuid4().hex[:8]}"
        schema = rows.schema
        if self._current.range_by:
            rows = rows.withColumn(_ID_RANGE, self.partition).hint(
                "rebalance", _ID_RANGE
            )
        elif self.partition_by:
            rows = repartition_for_write(
                rows, self.partition_by, sample_from, sizes and sizes.rows
            )
        if unshuffled_df is not None:
            unshuffled_df = unshuffled_df.to(schema).withColumn(
                self.partition_by, self.partition
            )
            rows = unshuffled_df.unionByName(rows)
        writer = rows.write.format(self._format.name).options(**self._format.options)
        writer.save(
            str((self._data / write_dir).claim()), partitionBy=self.partition_by
        )
        return self._folders_of(write_dir)

    def _version_file(self, number: int) -> FilePath:
        return self._versions / f"{number:08d}.json"

    def _holds(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._current.last_batch_id

    def _next_write(self) -> str:
        return f"write={self._current.number + 1:08d}"

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition_by:
            return [f"{write_dir}/{name}" for name in (self._data / write_dir).names()]
        return [write_dir]

    def _next_version(self, schema: StructType, folders: list[str]) -> StagedWrite:
        version = self._current._replace(
            number=self._current.number + 1,
            schema=schema.toNullable().jsonValue(),
            folders=folders,
        )
        return StagedWrite(self, version)

    def _publish(self, version: _Version) -> Table:
        try:
            self._version_file(version.number).create_text(
                json.dumps(version._asdict())
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} has changed; run the job again"
            ) from exc
        self._current = version
        return self


class StagedWrite(NamedTuple):
    """A table's next version, written but not yet committed."""

    table: Table
    version: _Version

    def publish(self, batch_id: int | None = None) -> Table:
        batch_metadata = {} if batch_id is None else {"last_batch_id": batch_id}
        return self.table._publish(self.version._replace(**batch_metadata))


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read back the committed data."""
    return Table(rows.sparkSession, path).replace(rows).vacuum().read()


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]

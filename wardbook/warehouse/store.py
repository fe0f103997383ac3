"""Warehouse storage: five published Parquet tables under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.key_blocks import (
    build_key_blocks,
    decode_block_keys,
    shared_bits,
)
from wardbook.operators.rows import split_duplicate_candidates
from wardbook.operators.skew import is_broadcastable
from wardbook.operators.upsert import (
    find_new_rows,
    changed_rows,
    checksum,
    merge,
    collapse_batch,
    split_unmatched_rows,
)
from wardbook.schemas import WAREHOUSE_TABLES, TableSpec
from wardbook.scratch import materialize
from wardbook.session import run_in_parallel
from wardbook.sources.tables import (
    DENSE_PARQUET,
    ScanDistribution,
    StagedWrite,
    Table,
    WriteSizes,
)
from wardbook.warehouse.constraints import conform
from wardbook.warehouse.star import Star

_FEW_PARTITIONS = 16


class Warehouse:
    """Manages the tables under ``root``. Each change to a table is published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.name}"
        return Table(self.spark, path, spec.partition_by, DENSE_PARQUET, spec.range_by)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def star(self) -> Star:
        """Return a point-in-time view of the tables, unaffected by later loads."""
        tables = {spec.name: self.table(spec) for spec in WAREHOUSE_TABLES}
        return Star(lambda spec: tables[spec.name].read())

    def create(self) -> Warehouse:
        """Create all five tables as empty tables, dropping any existing data."""
        for spec in WAREHOUSE_TABLES:
            self.table(spec).reset(spec.ddl)
        return self.vacuum()

    def vacuum(self, specs: Sequence[TableSpec] = WAREHOUSE_TABLES) -> Warehouse:
        """Delete files written by this process that are no longer referenced by any table."""
        for spec in specs:
            self.table(spec).vacuum()
        return self

    def create_if_absent(self) -> Warehouse:
        for spec in WAREHOUSE_TABLES:
            self.table(spec).create_if_absent(spec.ddl)
        return self

    def restore(
        self, source: Star, specs: Sequence[TableSpec] = WAREHOUSE_TABLES
    ) -> Warehouse:
        """Recreate tables from their declared schemas and populate them from ``source``.

        Rows are deduplicated, and columns missing from the source use their defaults. Constraints
        are not enforced, so historical data is preserved as is for the audit.
        """

        def restore_table(spec: TableSpec) -> None:
            unique_rows, duplicate_candidates = split_duplicate_candidates(
                source[spec], *spec.key
            )
            apply_schema = partial(conform, spec=spec, loaded_at=datetime.now())
            deduplicated = apply_schema(
                duplicate_candidates.dropDuplicates(list(spec.key))
            )
            self.table(spec).stage(
                deduplicated,
                sample_from=source[spec],
                scanned=apply_schema(unique_rows),
            ).publish()

        run_in_parallel(self.spark, (partial(restore_table, spec) for spec in specs))
        return self.vacuum(specs)

    def upsert(
        self,
        spec: TableSpec,
        batch: DataFrame,
        loaded_at: datetime,
        update_columns: Sequence[str] | None = None,
        order: str | None = None,
    ) -> DataFrame:
        """Insert the batch's new keys, update existing ones, and return the published table.

        Matched rows are updated in ``update_columns`` (by default, all updatable columns in the
        batch) and keep their ``loaded_at``. The batch must have one row per key, unless ``order``
        names a column that defines the order in which rows are applied. A partition is rewritten
        only if it contains a batch key and its data would change; rows for other partitions are
        appended if new. Constraints are enforced by :mod:`wardbook.warehouse.loading`.
        """
        return (
            self.stage_upsert(spec, batch, loaded_at, update_columns, order)
            .publish()
            .read()
        )

    def stage_upsert(
        self,
        spec: TableSpec,
        batch: DataFrame,
        loaded_at: datetime,
        update_columns: Sequence[str] | None = None,
        order: str | None = None,
    ) -> StagedWrite:
        """Stage an :meth:`upsert` and return the write for the caller to publish."""
        supplied_columns = [name for name in spec.columns if name in batch.columns]
        if update_columns is None:
            update_columns = spec.updatable(supplied_columns)
        if missing_columns := sorted(
            {*spec.key, *update_columns} - set(supplied_columns)
        ):
            raise ValueError(f"The batch for {spec.name} lacks {missing_columns}")
        if order:
            batch = collapse_batch(
                batch.select(order, *supplied_columns), spec.key, update_columns, order
            )
        batch = conform(batch, spec, loaded_at)

        table = self.table(spec).gather_small_folders()
        get_batch_distribution = cache(partial(table.spread_of, batch))
        stored = _read_candidate_rows(table, get_batch_distribution)
        if not update_columns:
            return table.stage(find_new_rows(stored, batch, spec.key), replacing=())
        if not table.partition_by:
            return table.stage(merge(stored, batch, spec.key, update_columns))

        blocks = _compare_keys(table, stored, batch, spec.key)
        key_counts = _count_keys_by_partition(blocks) if table.partitions else {}
        matched_partitions, changed_partitions = _find_matched_and_changed_partitions(
            table, key_counts, batch, spec.key, update_columns
        )
        stored = table.read(changed_partitions)
        combined = stored.unionByName(batch)
        in_changed_partition = table.is_in(changed_partitions)
        in_unmatched_partition = ~table.is_in(matched_partitions)
        is_large = not is_broadcastable(combined)
        if changed_partitions and is_large:
            rows_to_write = batch.filter(in_changed_partition | in_unmatched_partition)
            blocks = blocks.filter(F.col("_partition").isin(changed_partitions))
            matched_keys = decode_block_keys(blocks, spec.key, shared_bits())
            unmatched, stored, batch = split_unmatched_rows(
                stored, rows_to_write, matched_keys, in_changed_partition
            )
        else:
            unmatched, batch = batch.filter(in_unmatched_partition), batch.filter(
                in_changed_partition
            )
        merged = merge(stored, batch, spec.key, update_columns)
        sizes = (
            _estimate_write_sizes(
                table,
                get_batch_distribution(),
                key_counts,
                matched_partitions,
                changed_partitions,
            )
            if is_large
            else None
        )
        return table.stage(
            merged,
            changed_partitions,
            sample_from=combined,
            scanned=unmatched,
            sizes=sizes,
        )


class _PartitionKeyCounts(NamedTuple):
    """A partition's key counts in the batch, in the table (``stored``), and in both (``known``)."""

    batch: int
    stored: int
    known: int


def _compare_keys(
    table: Table, stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build blocks of batch and stored keys by ``_partition``, excluding null stored keys.

    For large tables, the blocks are materialized in scratch space for reuse in later key lookups.
    """
    stored, batch = stored.dropna(subset=list(key)), batch.filter(
        table.is_in(table.partitions)
    )
    batch, stored = (
        df.withColumn("_partition", table.partition) for df in (batch, stored)
    )
    blocks = build_key_blocks(batch, [*key, "_partition"], stored).drop(
        "_surplus", "_may_repeat"
    )
    if not table.partitions or is_broadcastable(stored.unionByName(batch)):
        return blocks
    return materialize(blocks, "blocks", **DENSE_PARQUET.options)


def _count_keys_by_partition(blocks: DataFrame) -> dict[str, _PartitionKeyCounts]:
    """Count the batch, stored and matched keys in each partition of ``blocks``."""
    count_exprs = (
        F.sum(F.bit_count(bits)) for bits in ("_own", "_other", shared_bits())
    )
    rows = (
        blocks.groupBy(F.col("_partition").cast("string")).agg(*count_exprs).collect()
    )
    return {partition: _PartitionKeyCounts(*counts) for partition, *counts in rows}


def _find_matched_and_changed_partitions(
    table: Table,
    key_counts: Mapping[str, _PartitionKeyCounts],
    batch: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> tuple[set[str], set[str]]:
    """Return the partitions that contain a key from ``batch``, and the subset that it changes.

    Key counts alone detect inserts. Checksums detect changes where the batch has exactly the same
    keys as a stored partition. Only partitions still unresolved are compared row by row.
    """
    matched = {name for name, counts in key_counts.items() if counts.known}
    without_inserts = {
        name for name in matched if key_counts[name].known == key_counts[name].batch
    }
    fully_matched = {
        name
        for name in without_inserts
        if key_counts[name].known == key_counts[name].stored
    }
    changed = matched - without_inserts
    if to_compare := (without_inserts - fully_matched) | _find_checksum_mismatches(
        table, batch, fully_matched, [*key, *columns]
    ):
        candidate_updates = batch.filter(table.is_in(to_compare))
        changed |= table.partitions_of(
            changed_rows(table.read(to_compare), candidate_updates, key, columns)
        )
    return matched, changed


def _estimate_write_sizes(
    table: Table,
    batch_distribution: Mapping[str, ScanDistribution],
    key_counts: Mapping[str, _PartitionKeyCounts],
    matched_partitions: set[str],
    changed_partitions: set[str],
) -> WriteSizes:
    """Estimate an upsert's write sizes. Unmatched rows from either side count as ``scanned``."""
    row_counts = {
        partition: stats.rows for partition, stats in batch_distribution.items()
    }
    scanned = {
        partition: stats
        for partition, stats in batch_distribution.items()
        if partition not in matched_partitions
    }
    file_counts = table.count_files(changed_partitions)
    for partition in changed_partitions:
        counts = key_counts[partition]
        num_inserted = counts.batch - counts.known
        num_retained = counts.stored - counts.known
        num_tasks = min(num_inserted, batch_distribution[partition].tasks) + min(
            num_retained, file_counts[partition]
        )
        scanned[partition] = ScanDistribution(num_inserted + num_retained, num_tasks)
        row_counts[partition] += counts.stored
    return WriteSizes(row_counts, scanned)


def _find_checksum_mismatches(
    table: Table, batch: DataFrame, partitions: set[str], columns: Sequence[str]
) -> set[str]:
    """Return the ``partitions`` where the stored and batch checksums of ``columns`` differ.

    For inputs small enough to broadcast, skip the checksums and return all ``partitions``.
    """
    if not partitions or is_broadcastable(
        (stored := table.read(partitions)).unionByName(batch)
    ):
        return partitions
    inputs = stored, batch.filter(table.is_in(partitions))
    tasks = (partial(table.measure_partitions, df, checksum(columns)) for df in inputs)
    stored_checksums, batch_checksums = run_in_parallel(table.spark, tasks)
    return {
        partition
        for partition in partitions
        if stored_checksums[partition] != batch_checksums[partition]
    }


def _read_candidate_rows(
    table: Table, get_batch_partitions: Callable[[], Collection[str]]
) -> DataFrame:
    """Read the stored rows that may match a batch key. Small tables are not worth pruning."""
    if not table.partition_by:
        return table.read()
    if len(table.partitions) <= _FEW_PARTITIONS and is_broadcastable(
        all_rows := table.read()
    ):
        return all_rows
    return table.read(get_batch_partitions())

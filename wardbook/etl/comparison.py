"""Compare each source's row and null counts before and after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.numbers import exact_quotient
from wardbook.operators.rows import (
    create_literal_df,
    normalize_nulls,
    union_with_labels,
    total,
)
from wardbook.schemas import SourceSpec
from wardbook.sources.extract import Sources


def count_rows_and_nulls(sources: Sources) -> DataFrame:
    """Count the ``rows`` and per-column ``nulls`` of each source ``table_name`` in one pass."""
    counts = {}
    for spec, df in sources.with_specs():
        null_counts = _null_counts(spec, df)
        null_map = F.map_from_arrays(
            F.lit(list(null_counts)), F.array(*null_counts.values())
        ).alias("nulls")
        counts[spec.name] = normalize_nulls(df).agg(
            F.count("*").alias("rows"), null_map
        )
    return union_with_labels(counts, "table_name")


class RowAndNullCounter:
    """Collects the :func:`count_rows_and_nulls` metrics during writes, avoiding an extra pass."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._observations: dict[str, Observation] = {}

    def watch(self, spec: SourceSpec, df: DataFrame) -> DataFrame:
        """Replace NaN with null and observe ``df``. Write the result before calling :meth:`counts`."""
        observation = self._observations[spec.name] = Observation()
        null_counts = (
            count.alias(name) for name, count in _null_counts(spec, df).items()
        )
        return normalize_nulls(df).observe(
            observation, F.count("*").alias("rows"), *null_counts
        )

    def counts(self) -> DataFrame:
        rows = []
        for name, observation in self._observations.items():
            metrics = dict(observation.get)
            rows.append(
                {"table_name": name, "rows": metrics.pop("rows"), "nulls": metrics}
            )
        ddl = "table_name string, rows bigint, nulls map<string, bigint>"
        return create_literal_df(self._spark, ddl, rows)


def compare_row_counts(raw_counts: DataFrame, processed_counts: DataFrame) -> DataFrame:
    """Compare two :func:`count_rows_and_nulls` results by row count and percentage removed."""
    counts = [
        df.withColumnRenamed("rows", "n") for df in (raw_counts, processed_counts)
    ]
    rows_removed = F.col("raw_rows") - F.col("processed_rows")
    pct_removed = F.bround(exact_quotient(rows_removed * 100, F.col("raw_rows")), 1)
    return _join_counts(*counts, ["table_name"], "rows").select(
        "*",
        rows_removed.alias("rows_removed"),
        F.coalesce(pct_removed, F.lit(0)).cast("decimal(4,1)").alias("pct_removed"),
    )


def compare_null_counts(
    raw_counts: DataFrame, processed_counts: DataFrame
) -> DataFrame:
    """Compare two :func:`count_rows_and_nulls` results for columns with nulls in either."""
    exploded_nulls = F.explode("nulls").alias("column_name", "n")
    counts = [
        df.select("table_name", exploded_nulls).filter("n > 0")
        for df in (raw_counts, processed_counts)
    ]
    return _join_counts(*counts, ["table_name", "column_name"], "nulls")


def _null_counts(spec: SourceSpec, df: DataFrame) -> dict[str, Column]:
    columns = (name for name in spec.columns if name in df.columns)
    return {name: F.count(F.when(F.col(name).isNull(), 1)) for name in columns}


def _join_counts(
    raw_counts: DataFrame, processed_counts: DataFrame, keys: list[str], suffix: str
) -> DataFrame:
    """Pivot the counts ``n`` into ``raw_<suffix>`` and ``processed_<suffix>``, defaulting to 0."""
    sides = {"raw": raw_counts, "processed": processed_counts}
    counts = [
        total(F.when(F.col("side") == side, F.col("n"))).alias(f"{side}_{suffix}")
        for side in sides
    ]
    return union_with_labels(sides, "side").coalesce(1).groupBy(keys).agg(*counts)

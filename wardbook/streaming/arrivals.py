"""Stateful deduplication across micro-batches."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.schemas import LINE_NO
from wardbook.streaming.feed_job import FeedJob

_BATCH_TIME = "_batch_time"
_IS_NEW = "_is_new"


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark checkpoints and reuses on replay."""
    return stream_df.withColumn(_BATCH_TIME, F.current_timestamp())


def is_new() -> Column:
    """Build an aggregate that is true if an updated group first appeared in the current batch.

    Requires the column added by :func:`with_batch_time`.
    """
    return F.min(_BATCH_TIME) == F.max(_BATCH_TIME)


class StreamingDedupJob(FeedJob):
    """Emits the first row for each key exactly once, in the batch where it arrives.

    The state store holds only the ``keys`` and when they were seen, not full rows. The stream adds
    a marker row for each new key, and the batch keeps that key's row with the lowest ``line_no``.
    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all of them;
    both aggregations here combine duplicates before the shuffle. There is no watermark, because
    duplicates can arrive arbitrarily late.
    """

    keys: tuple[str, ...]

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the input stream, including duplicates, with a ``line_no`` column."""

    def stream(self) -> DataFrame:
        input_df = self.rows()
        markers_df = (
            with_batch_time(input_df).groupBy(*self.keys).agg(is_new().alias(_IS_NEW))
        )
        return input_df.unionByName(
            markers_df.filter(F.col(_IS_NEW)), allowMissingColumns=True
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        value_cols = batch_df.drop(*self.keys, _IS_NEW).columns
        # Marker rows have a null line number, so min_by never selects them.
        first_row = F.min_by(F.struct(value_cols), LINE_NO).alias("first")
        deduped_df = batch_df.groupBy(*self.keys).agg(
            first_row, F.bool_or(_IS_NEW).alias(_IS_NEW)
        )
        return deduped_df.filter(F.col(_IS_NEW)).select(*self.keys, "first.*")

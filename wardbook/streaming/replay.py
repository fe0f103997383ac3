"""Utilities for backfilling a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.scratch import scratch_path
from wardbook.sources.filesystem import FilePath
from wardbook.streaming.feed_job import FeedJob

DEFAULT_NUM_DELIVERIES = 2


def split_into_batches(
    df: DataFrame, order: Column, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split all of ``df`` into contiguous ranges of the non-null integer column ``order``."""
    low, high = (bound or 0 for bound in df.agg(F.min(order), F.max(order)).first())
    boundaries = sorted(
        {low + (high + 1 - low) * i // deliveries for i in range(deliveries + 1)}
    )
    return [
        df.filter(order.between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]


class Inbox:
    """A stream input directory in which each numbered batch appears atomically and only once."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._folder = FilePath(spark, folder or scratch_path(spark, "inbox"))
        self._folder.make_folder()

    def __str__(self) -> str:
        return str(self._folder)

    def receive(self, batch_index: int, write_fn: Callable[[str], None]) -> None:
        """Stage a batch with ``write_fn`` and rename it into place, unless it already exists."""
        batch_dir = f"portion-{batch_index:05d}"
        if not (self._folder / batch_dir).exists():
            staging_path = self._folder / f"_draft-{uuid4().hex}"
            write_fn(str(staging_path))
            staging_path.rename(batch_dir)


class Replay:
    """Replays a stored table through the ``feed`` stream, in batches ordered by ``order``."""

    def __init__(
        self,
        df: DataFrame,
        order: str,
        deliveries: int = DEFAULT_NUM_DELIVERIES,
        inbox: str | None = None,
    ):
        self._inbox = Inbox(df.sparkSession, inbox)
        self._portions = list(
            enumerate(split_into_batches(df, F.col(order), deliveries))
        )
        reader = df.sparkSession.readStream.schema(df.schema)
        self.feed = reader.parquet(str(self._inbox), recursiveFileLookup=True)

    def deliver(self) -> bool:
        """Write the next batch to the inbox. Return ``False`` if no batches remain."""
        if not self._portions:
            return False
        batch_index, batch_df = self._portions.pop(0)
        self._inbox.receive(batch_index, batch_df.write.parquet)
        return True


def backfill(job: FeedJob, replays: Sequence[Replay]) -> DataFrame:
    """Run ``job`` from its checkpoint after each delivery and return the final result."""
    while any([replay.deliver() for replay in replays]):
        job.catch_up()
    return job.result()

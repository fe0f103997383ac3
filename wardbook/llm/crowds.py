"""Link a dense group of near-duplicates (a "crowd") without all-pairs comparison.

A crowd's centre is the set of shingles present in a majority of a small sample of its members.
Suppose the centre has ``c`` shingles, and a set is missing ``m`` of them and has ``e`` extra. Two
sets then share at least ``c - m1 - m2`` of at most ``c + e1 + e2`` shingles, and that ratio lies
between the two sets' values of ``(c - 2m) / (c + 2e)``. The sets whose value meets the threshold
form the crowd's *core* and are all linked to each other. The bound holds for any centre, so an
unrepresentative sample only leaves more sets to compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import split_text_batches
from wardbook.llm.corpus import map_batches
from wardbook.llm.words import hash_words, hash_shingles
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize

CORES_SCHEMA = "set_id long, doc_id long, copies long, crowd long"
_CENTRE_SAMPLE_SIZE = 15


def find_cores(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return the members that belong to their crowd's core.

    ``members`` must have the columns of :data:`CORES_SCHEMA` plus ``text``.
    """
    sample_bucket = F.pmod(F.xxhash64("doc_id"), _CENTRE_SAMPLE_SIZE)
    sample_ids = members.groupBy("crowd", sample_bucket).agg(
        F.min_by("set_id", "doc_id").alias("set_id")
    )
    samples = members.join(
        materialize(sample_ids.select("set_id"), "voters"), "set_id", "semi"
    )
    samples = samples.groupBy("crowd").agg(F.collect_list("text").alias("texts"))
    centres = map_batches(
        samples, partial(_compute_centres, width=width), "crowd long, centre binary"
    )
    members = skew_join(
        members, materialize(centres, "centres"), ["crowd"], spread_by=["set_id"]
    )
    return map_batches(
        members,
        partial(_filter_near_centre, width=width, threshold=threshold),
        CORES_SCHEMA,
    )


def count_core_links(cores: DataFrame) -> DataFrame:
    """Return each set's ``set_id``, ``doc_id``, in-core ``links`` and its core's minimum id."""
    aggregates = F.sum("copies").alias("rows"), F.min("doc_id").alias("linked_id")
    core_stats = materialize(cores.groupBy("crowd").agg(*aggregates), "crowds")
    joined = skew_join(cores, core_stats, ["crowd"], spread_by=["set_id"])
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return joined.select("set_id", "doc_id", link_count, "linked_id")


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    values, offsets = hash_shingles(hash_words(texts), width)
    return [np.unique(row) for row in np.split(values, offsets[1:-1])]


def _compute_centres(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    def compute_centre(texts: pa.ListScalar) -> bytes:
        sets = _shingle_sets(texts.values, width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        return shingles[2 * counts > len(sets)].tobytes()

    for batch in batches:
        centres = pa.array(map(compute_centre, batch["texts"]), pa.binary())
        yield pa.record_batch({"crowd": batch["crowd"], "centre": centres})


def _filter_near_centre(
    batches: Iterable[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    def is_near_centre(shingles: np.ndarray, centre_bytes: bytes) -> bool:
        centre = np.frombuffer(centre_bytes, np.uint64)
        shared = len(np.intersect1d(shingles, centre, assume_unique=True))
        missing = len(centre) - shared
        extra = len(shingles) - shared
        return (len(centre) - 2 * missing) / (len(centre) + 2 * extra) >= threshold

    for batch in split_text_batches(batches):
        core_mask = map(
            is_near_centre,
            _shingle_sets(batch["text"], width),
            batch["centre"].to_pylist(),
        )
        yield batch.select(["set_id", "doc_id", "copies", "crowd"]).filter(
            list(core_mask)
        )

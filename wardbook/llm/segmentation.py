"""Sample distinct SentencePiece segmentations of each text, and decode token ids back to text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.llm.arrays import RaggedArray, split_text_batches
from wardbook.llm.corpus import ROW_KEY, map_batches, texts
from wardbook.llm.gumbel_search import log_inclusion, sample_paths
from wardbook.llm.lattice import build_lattice
from wardbook.llm.vocabulary import Vocabulary

_SEGMENTATIONS_SCHEMA = (
    "doc_id long, rank int, ids array<int>, n_pieces long, log_probability double, "
    "gumbel_key double, log_inclusion double, round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample ``samples`` segmentations per text without replacement, or all if it has fewer.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to ``alpha``: 0 samples uniformly, and higher values favour the most likely. Sampling depends
    only on the seed, id and text, so duplicate rows get identical results, and increasing
    ``samples`` preserves the earlier samples.

    Returns ``doc_id``, a 1-based ``rank``, ``ids``, ``n_pieces``, ``log_probability``, the
    perturbed ``gumbel_key``, and ``log_inclusion``, the log inclusion probability. Weighting
    samples by probability / inclusion probability gives unbiased estimates. ``round_trip`` is true
    if the ids decode to the original text. Empty text has one segmentation with no ids. Columns of
    ``docs`` listed in ``keep`` are appended to the output.
    """
    if samples < 1 or not 0 <= alpha <= 100:
        raise ValueError(
            "At least one sample is needed, and alpha must lie between 0 and 100"
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    passthrough_cols = {f"kept_{n}": name for n, name in enumerate(keep)}

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*broadcast_vocab.value)
        for batch in split_text_batches(batches):
            lattice = build_lattice(batch["text"], vocab, alpha)
            seeds = batch["seed"].to_numpy().view(np.uint64)
            paths_by_rank, thresholds = sample_paths(lattice, seeds, samples)
            for rank, (rows, pieces, log_probabilities, gumbel_keys) in enumerate(
                paths_by_rank, 1
            ):
                original_texts = batch["text"].cast(pa.binary()).take(rows)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "rank": np.full(len(rows), rank, np.int32),
                        "ids": pieces.to_lists(),
                        "n_pieces": pieces.lengths,
                        "log_probability": log_probabilities,
                        "gumbel_key": gumbel_keys,
                        "log_inclusion": log_inclusion(
                            log_probabilities, thresholds[rows]
                        ),
                        "round_trip": pc.equal(
                            vocab.decode(pieces).to_binary(), original_texts
                        ),
                        **{
                            alias: batch[alias].take(rows) for alias in passthrough_cols
                        },
                    }
                )

    texts_df = texts(
        docs, *(F.col(name).alias(alias) for alias, name in passthrough_cols.items())
    )
    seeded_df = texts_df.withColumn("seed", F.xxhash64(F.lit(seed), *ROW_KEY)).drop(
        "text_hash"
    )
    schema = StructType(
        [
            *StructType.fromDDL(_SEGMENTATIONS_SCHEMA),
            *texts_df.select(*passthrough_cols).schema,
        ]
    )
    return map_batches(seeded_df, encode_batches, schema).withColumnsRenamed(
        passthrough_cols
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null array decodes to an empty string. Null, special and out-of-range ids are skipped,
    and invalid UTF-8 bytes become replacement characters.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return (
            Vocabulary(*broadcast_vocab.value)
            .decode(RaggedArray.of_lists(ids))
            .to_binary()
        )

    max_id = len(vocabulary.log_probabilities) - 1
    ids = F.filter(F.coalesce(F.col("ids"), F.array()), lambda i: i.between(0, max_id))
    return encoded.withColumn("text", F.make_valid_utf8(decode_ids(ids).cast("string")))

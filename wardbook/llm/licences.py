"""Detect licences by matching digests of normalised text.

Normalisation follows the SPDX matching guidelines. It ignores case, whitespace, punctuation,
comment markers, clause numbering, copyright lines and spelling variants. Any other change in
wording produces a different digest, so matches are exact.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.arrays import RaggedArray, lengths_to_offsets, split_text_batches
from wardbook.llm.corpus import map_batches, texts, text_or_empty
from wardbook.llm.licence_texts import get_known_licence_texts
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize

# Spelling variants and their canonical forms, with whitespace and punctuation removed.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_SPELLING_VARIANT_PATTERN = re.compile("|".join(_SPELLINGS))
_COPYRIGHT_LINE_PATTERN = (
    r"^[^\pL\pN]*(?:(?:portions )?copyright[\s:]*(?:\(c\)|©|\d{4}|[<\[{])"
    r"|©|\(c\)\s*(?:\d{4}|copyright)|all rights reserved[^\pL\pN]*$)"
)
_CLAUSE_NUMBER_PATTERN = r"^[^\pL\pN]*(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s+(\S)"
_DIGESTS_SCHEMA = "digests array<binary>"
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN\n]"
_ASCII_PUNCTUATION = bytes(
    c for c in range(128) if not chr(c).isalnum() and chr(c) != "\n"
)


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences and notices as ``licence`` and ``text`` columns."""
    licences, licence_texts = zip(*get_known_licence_texts())
    return spark.createDataFrame(pa.table({"licence": licences, "text": licence_texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of licence texts, using each file name as the licence identifier."""
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(directory, wholetext=True)
        .select(name, "value")
        .toDF("licence", "text")
    )


def scan_licences(
    docs: DataFrame, catalogue: DataFrame, max_broadcast: int = 100_000
) -> DataFrame:
    """Match each document and each of its lines against a catalogue of ``licence`` and ``text``.

    Returns ``doc_id``, ``line``, ``digest`` and ``licence``. Every row of ``docs``, including
    duplicates, produces a row with line 0 for its full text. Its licence is null if the text is
    unmatched or empty. Each line that matches a known notice adds a row with its 1-based line
    number. If several licences share a digest, the first by name is reported. Catalogues with more
    than ``max_broadcast`` distinct digests use a salted shuffle join instead of a broadcast join.
    """
    lookup_df = catalogue.select(
        F.col("licence").cast("string"), text_or_empty().alias("text")
    ).dropna()
    lookup_df = map_batches(lookup_df, _digests, f"licence string, {_DIGESTS_SCHEMA}")
    lookup_df = lookup_df.select(F.col("digests")[0].alias("digest"), "licence")
    lookup_df = lookup_df.filter(F.col("digest") != F.lit(xxhash.xxh3_128_digest(b"")))
    lookup_df = materialize(
        lookup_df.groupBy("digest").agg(F.min("licence").alias("licence")), "licences"
    )

    digests_df = map_batches(
        texts(docs).drop("text_hash"), _digests, f"doc_id long, {_DIGESTS_SCHEMA}"
    )
    digests_df = digests_df.select(
        "doc_id", F.posexplode("digests").alias("line", "digest")
    )
    if lookup_df.count() <= max_broadcast:
        digests_df = digests_df.join(F.broadcast(lookup_df), "digest", "left")
    else:
        digests_df = skew_join(
            digests_df, lookup_df, ["digest"], "left", spread_by=["doc_id", "line"]
        )
    digests_df = digests_df.filter((F.col("line") == 0) | F.col("licence").isNotNull())
    return digests_df.select(
        "doc_id", "line", F.lower(F.hex("digest")).alias("digest"), "licence"
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with 128-bit digests: one for the full text, followed by one per line."""
    for batch in split_text_batches(batches):
        normalised = [
            unicodedata.normalize("NFKC", t).casefold()
            for t in batch["text"].to_pylist()
        ]
        doc_lines = pc.split_pattern(pa.array(normalised, pa.string()), "\n")
        lines = _strip_non_alphanumeric(
            pc.replace_substring_regex(
                doc_lines.flatten(), _CLAUSE_NUMBER_PATTERN, r"\1"
            )
        )

        # Exclude copyright lines from the full-text digest unless they are the only content.
        is_copyright = pc.match_substring_regex(
            doc_lines.flatten(), _COPYRIGHT_LINE_PATTERN
        )
        is_content = ~np.asarray(is_copyright) & (
            pc.binary_length(lines).to_numpy() > 0
        )
        content_masks = RaggedArray(is_content, doc_lines.offsets.to_numpy())
        has_content = np.logical_or.reduceat(is_content, content_masks.offsets[:-1])
        included_lines = pc.if_else(
            is_content | ~has_content[content_masks.owners], lines, ""
        )
        full_texts = pc.binary_join(
            pa.ListArray.from_arrays(doc_lines.offsets, included_lines), ""
        )

        full_text_indices = len(lines) + np.arange(len(full_texts))
        order = np.insert(
            np.arange(len(lines)), content_masks.offsets[:-1], full_text_indices
        )
        digests = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(content_masks.lengths + 1), pa.int32()),
            _digest(pa.concat_arrays([lines, full_texts])).take(order),
        )
        yield batch.drop_columns("text").append_column("digests", digests)


def _strip_non_alphanumeric(lines: pa.Array) -> pa.Array:
    """Keep only letters and digits, using ``bytes.translate`` as a fast path for ASCII."""
    joined = b"\n".join(lines.cast(pa.binary()).to_pylist()).replace(b"&", b"and")
    lines = pa.array(
        joined.translate(None, _ASCII_PUNCTUATION).split(b"\n"), pa.string()
    )
    return pc.replace_substring_regex(lines, _NON_ALPHANUMERIC_PATTERN, "")


def _digest(stripped_texts: pa.Array) -> pa.Array:
    encoded = stripped_texts.cast(pa.binary()).to_pylist()
    for i in np.flatnonzero(
        pc.match_substring_regex(stripped_texts, _SPELLING_VARIANT_PATTERN.pattern)
    ):
        encoded[i] = _SPELLING_VARIANT_PATTERN.sub(
            lambda match: _SPELLINGS[match[0]], encoded[i].decode()
        ).encode()
    return pa.array(map(xxhash.xxh3_128_digest, encoded), pa.binary())

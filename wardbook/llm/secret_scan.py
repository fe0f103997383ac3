"""Detect credentials in text by pattern matching and structural validation.

Three kinds are reported on a regex match alone: a long value assigned to a name such as
``password`` (``assign``), an AWS access key id (``access``) and a long hex string
(``hex``). The others are reported only after the candidate has been decoded and parsed:

* ``signed_token``: a JWT whose header algorithm is consistent with its signature;
* ``private_key``: PKCS #1, PKCS #8, SEC 1, DSA or OpenSSH, encoded as PEM, raw base64 or hex;
* ``wrapped_secret``: base64- or hex-encoded text that contains one of these.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardbook.llm.corpus import map_batches, texts
from wardbook.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_format,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "signed_token", "private_key", "wrapped_secret")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(e[wy][\w-]{16,})\.[\w-]*\.([\w-]{43,})", re.ASCII
)
_PEM_PATTERN = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----([^-]*)-----END \1-----")
# Whitespace, plus the quotes and escaped line breaks found in string literals.
_PEM_FORMATTING_PATTERN = re.compile(r"""\\+[nr]|[\s"']""")
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{43,}={0,2}")
_HEX_BYTES_PATTERN = re.compile(r"(?:0x)?([0-9a-fA-F]+)")
_MAX_DECODE_DEPTH = 2
# Prefilter: every finding matches one of these, so Arrow skips most texts without calling Python.
_CANDIDATE_PATTERN = "|".join(
    [
        "-----BEGIN",
        *(
            p.pattern
            for p in (
                _ASSIGNMENT_PATTERN,
                _AWS_ACCESS_KEY_PATTERN,
                _HEX_PATTERN,
                _BASE64_PATTERN,
            )
        ),
    ]
)


class Span(NamedTuple):
    """A finding at zero-based code point offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    format: str | None = None


_SPAN_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.string()))
)
_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, format: string>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of suspected secrets for each row, including duplicates.

    Spans are sorted by start, then kind, and cover the full match, including an assignment's name.
    Spans of different kinds may overlap. Validated spans include the detected ``format``. Empty
    text has no spans.
    """
    return map_batches(texts(docs).drop("text_hash"), _scan_batches, _FINDINGS_SCHEMA)


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans: list[list[Span]] = [[]] * len(batch)
        for row in np.flatnonzero(
            pc.match_substring_regex(batch["text"], _CANDIDATE_PATTERN)
        ):
            text = batch["text"][row].as_py()
            findings = [
                *_find_pattern_spans(text),
                *_find_structured_spans(text, _MAX_DECODE_DEPTH),
            ]
            spans[row] = sorted(
                findings, key=lambda span: (span.start, KINDS.index(span.kind))
            )
        spans_array = pa.array(spans, pa.list_(_SPAN_TYPE))
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans_array})


def _find_pattern_spans(text: str) -> Iterator[Span]:
    assignments = (
        m
        for m in _ASSIGNMENT_PATTERN.finditer(text)
        if len(m[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    for kind, matches in zip(
        KINDS,
        (
            assignments,
            _AWS_ACCESS_KEY_PATTERN.finditer(text),
            _HEX_PATTERN.finditer(text),
        ),
    ):
        yield from (Span(kind, *match.span()) for match in matches)


def _find_structured_spans(text: str, remaining_depth: int) -> list[Span]:
    """Find structurally valid secrets, masking matches so their parts are not reported again."""
    spans = []

    def record_and_mask(match: re.Match, kind: str, detected_format: str | None) -> str:
        if not detected_format:
            return match[0]
        spans.append(Span(kind, *match.span(), detected_format))
        return " " * len(match[0])

    def handle_pem(match: re.Match) -> str:
        data = decode_base64(_PEM_FORMATTING_PATTERN.sub("", match[2]))
        return record_and_mask(match, "private_key", detect_private_key_format(data))

    def handle_jwt(match: re.Match) -> str:
        return record_and_mask(
            match, "signed_token", "jws" if is_signed_token(*match.groups()) else None
        )

    for match in _BASE64_PATTERN.finditer(
        _JWT_PATTERN.sub(handle_jwt, _PEM_PATTERN.sub(handle_pem, text))
    ):
        hex_match = _HEX_BYTES_PATTERN.fullmatch(match[0])
        is_hex = hex_match and len(hex_match[1]) % 2 == 0
        data = bytes.fromhex(hex_match[1]) if is_hex else decode_base64(match[0])
        if key_format := detect_private_key_format(data):
            record_and_mask(match, "private_key", key_format)
        elif remaining_depth and (
            nested_spans := _find_structured_spans(
                data.decode("latin-1"), remaining_depth - 1
            )
        ):
            record_and_mask(match, "wrapped_secret", nested_spans[0].format)
    return spans

"""CSV quote handling: split fields, merge multiline records and detect malformed quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.ordered import SkewAwareWindow
from wardbook.operators.skew import skew_join
from wardbook.schemas import LINE_NO
from wardbook.scratch import materialize

# A quoted field that spans more lines than this is treated as malformed.
MAX_RECORD_LINES = 10_000

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA_PATTERN = f'({_OPEN_QUOTE_PATTERN}"|[^,]*+),'
_VALID_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,\n]*+)'
_VALID_PREFIX_PATTERN = rf"\A(?:{_VALID_FIELD_PATTERN},)*+"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, unescaped fields."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    simple_split = F.split(line, ",")
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        simple_split
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_malformed_quotes(record: Column) -> Column:
    """Return whether any quoted field is not closed directly before a comma or the record's end."""
    return record.contains('"') & ~record.rlike(
        rf"{_VALID_PREFIX_PATTERN}{_VALID_FIELD_PATTERN}\z"
    )


def extract_valid_prefix(record: Column) -> Column:
    """Return the text of a malformed record up to its first invalid field."""
    return F.regexp_extract(record, _VALID_PREFIX_PATTERN, 0)


def merge_multiline_records(lines: DataFrame, field_counts: DataFrame) -> DataFrame:
    """Merge each multiline record into its first line and drop the continuation lines.

    ``lines`` has ``path``, consecutive ``line_no`` and ``line_text`` columns; ``field_counts`` has
    the number of header fields for each path as ``width``. Lines are merged only if the result is
    correctly quoted and has that many fields, so a line truncated inside a quoted field does not
    consume the lines after it.

    A multiline record runs from one line with an odd number of quotes to the next such line, so
    files need not be read sequentially. Only those boundary lines are windowed, and only the lines
    in each span are aggregated.
    """
    text = F.col("line_text")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    opens_quote = text.rlike(rf"{_VALID_PREFIX_PATTERN}{_OPEN_QUOTE_PATTERN}\z").alias(
        "opens"
    )
    boundaries = materialize(
        lines.filter(quote_count % 2 == 1).select("path", LINE_NO, opens_quote),
        "odd-lines",
    )
    if boundaries.isEmpty():
        return lines

    window = SkewAwareWindow.of(boundaries, ["path"], [LINE_NO])
    spans = window.last_before("from", F.struct(LINE_NO, "opens")).rows.filter(
        "from.opens"
    )
    spans = spans.select("path", f"from.{LINE_NO}", LINE_NO).toDF(
        "path", "first", "last"
    )
    spans = spans.filter(F.col("last") - F.col("first") < MAX_RECORD_LINES)
    spans = skew_join(
        spans, field_counts, ["path"], spread_by=["first"], sample_from=boundaries
    )
    span_line_no = F.explode(F.sequence("first", "last"))
    spans = materialize(spans.withColumn(LINE_NO, span_line_no), "spans")

    sorted_texts = F.sort_array(F.collect_list(F.struct(LINE_NO, "line_text")))[
        "line_text"
    ]
    span_lines = spans.join(lines.select(LINE_NO, "line_text"), LINE_NO)
    candidates = span_lines.groupBy("path", "first", "last", "width").agg(
        F.array_join(sorted_texts, "\n").alias("joined")
    )
    record = strip_carriage_return(F.col("joined"))
    valid_df = candidates.filter(
        ~has_malformed_quotes(record) & (F.size(split_fields(record)) == F.col("width"))
    )
    records = _drop_overlapping_records(materialize(valid_df, "records")).withColumn(
        LINE_NO, span_line_no
    )

    is_first = F.col(LINE_NO) == F.col("first")
    merged_text = F.when(is_first, F.col("joined")).alias("joined")
    changes = records.select(LINE_NO, is_first.alias("stays"), merged_text)
    merged_df = lines.join(materialize(changes, "changes"), LINE_NO, "left")
    merged_df = merged_df.filter(F.coalesce("stays", F.lit(True)))
    return merged_df.withColumn("line_text", F.coalesce("joined", text)).select(
        lines.columns
    )


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Keep every other record in each chain of overlapping candidates, starting with the first.

    A line that ends one record cannot also start the next.
    """
    window = SkewAwareWindow.of(records, ["path"], ["first"]).sum_before(
        "number", F.lit(1)
    )
    window = window.last_before("previous_end", F.col("last"))
    chain_start = F.when(
        ~F.col("previous_end").eqNullSafe(F.col("first")), F.col("number")
    )
    chains = window.last_before("chain", chain_start).rows
    return chains.filter(
        (F.col("number") - F.coalesce(chain_start, F.col("chain"))) % 2 == 0
    )

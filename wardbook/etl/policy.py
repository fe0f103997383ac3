"""Configurable cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.notations import parse_with_format
from wardbook.functions.numbers import nan_to_null
from wardbook.functions.times import parse_date, parse_time
from wardbook.schemas import SOURCES, SourceSpec


@dataclass(frozen=True)
class CleaningPolicy:
    """Job-level cleaning configuration.

    Fallback formats, as accepted by :func:`~wardbook.functions.notations.parse_with_format`, are
    tried in order when the default formats fail, so they never change a value that already parses.
    ``required`` overrides the required columns of each source it lists.
    """

    time_notations: Sequence[str] = ()
    dob_notations: Sequence[str] = ()
    required: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        columns_by_source = {spec.name: set(spec.columns) for spec in SOURCES}
        for source, names in self.required.items():
            if (
                source not in columns_by_source
                or set(names) - columns_by_source[source]
            ):
                raise ValueError(f"No source {source!r} has the columns {list(names)}")

    def required_of(self, spec: SourceSpec) -> Sequence[str]:
        return self.required.get(spec.name, spec.required)

    def read(self, column_name: str) -> Column:
        """Parse a raw column. Unparseable strings and NaN become null."""
        raw_col = F.col(column_name)
        match column_name:
            case "dob":
                fallbacks = (
                    parse_with_format(raw_col, fmt).cast("date")
                    for fmt in self.dob_notations
                )
                return F.coalesce(parse_date(raw_col), *fallbacks)
            case "start_time" | "end_time":
                fallbacks = (
                    parse_with_format(raw_col, fmt) for fmt in self.time_notations
                )
                return F.coalesce(parse_time(raw_col), *fallbacks)
            case "duration_minutes" | "cost":
                return nan_to_null(raw_col)
        return raw_col


DEFAULT_POLICY = CleaningPolicy()

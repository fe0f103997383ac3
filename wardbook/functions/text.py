"""Normalization of personal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

_CASED_RUN_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}&&[^\p{M}]]+"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit("".join(map(chr, WHITESPACE_CODE_POINTS))))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters, so ``o'KRAL-vek`` becomes ``O'Kral-Vek``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before
    each run and removed afterwards. Existing spaces are escaped the same way to preserve them.
    """
    padded = F.regexp_replace(text, f"{_CASED_RUN_PATTERN}| ", " $0")
    return F.regexp_replace(F.initcap(padded), " (.)", "$1")


def tidy_name(name: Column) -> Column:
    """Strip and title-case a name. A blank name becomes empty, and null stays null."""
    return title_case(strip(name))

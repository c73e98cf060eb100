"""White-space handling and name normalization as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode white space as Python's str.isspace() sees it (Java's (?U)\s plus
# the four information separators U+001C..U+001F).
_WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_INNER_WS = rf"(?U){_WS_CLASS}+"


# Every character Python's str.isspace() accepts, for plain (non-regex) trims.
WS_CHARS = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WS_CHARS))


def normalize_name(c: Column) -> Column:
    """Trim a key and collapse each inner white-space run to one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


def is_blank(c: Column) -> Column:
    """True for an empty or all-white-space text (null stays null)."""
    return strip_ws(c) == F.lit("")

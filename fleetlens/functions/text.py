"""Text cleaning and number parsing for the raw feeds.

Parsers are written as staged projections (trim, then split, then convert, then
validate), each stage reading the previous stage's columns, so that Catalyst
computes every intermediate value once instead of inlining a growing tree of
repeated sub-expressions into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the feeds: optional sign, digits with an
# optional fraction, optional exponent.  Words such as NaN or Infinity are not
# numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
INFINITY = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, CR, LF), unlike ``trim``."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def decimal_or_null(trimmed) -> Column:
    """Double of already-trimmed text that is a decimal number, else null (may be infinite)."""
    t = _col(trimmed)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def finite_or_null(value) -> Column:
    v = _col(value)
    return F.when(F.abs(v) < F.lit(INFINITY), v)


def parse_int(c) -> Column:
    """32-bit integer from text with surrounding white space, else null."""
    return F.regexp_extract(_col(c), r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("int")


def blank_to_null(c) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(strip_ws(_col(c)), F.lit(""))

"""Parsing of rating scores from raw feed values.

A score is a double.  Feeds deliver it either as a double that may be NaN, or as
free text such as ``8.7``, `` 8 ``, ``N/A``, ``NaN`` or ``8,4``.  Anything that is
not a decimal number becomes null so it ranks after every real score instead of
failing the job or sorting as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  ASCII digits only.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Surrounding blanks removed before a text score is read: spaces and tabs.
_EDGE_BLANKS = r"\A[ \t]+|[ \t]+\z"


def strip_blanks(c: Column, pattern: str = _EDGE_BLANKS) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` only removes spaces)."""
    return F.regexp_replace(c, pattern, "")


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null; null stays null."""
    return F.when(~F.isnan(c), c)


def parse_decimal(c: Column) -> Column:
    """Read text as a decimal number after stripping blanks; null when it is not one.

    ``N/A``, empty text, ``NaN`` and ``8,4`` give null.  There is no range check,
    so ``12.5`` stays ``12.5``.
    """
    s = strip_blanks(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))

"""Safe references to columns whose names are not plain identifiers.

Feeds carry names such as ``S.no.`` or ``Name of the show``.  ``F.col`` parses
dots as struct access, so every user-supplied name goes through ``quote_name``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Backtick-quote a column name, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A column reference that treats ``name`` literally (dots, spaces, backticks)."""
    return F.col(quote_name(name))

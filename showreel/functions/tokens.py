"""Tokens of a text line: the pieces between single spaces.

A line is split at every U+0020 and empty pieces are kept, so a line with ``s``
spaces has ``s + 1`` tokens: an empty line is one empty token and two adjacent
spaces make an empty token.  Tabs do not split; case and punctuation are kept.
A *word* is a non-empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(c: Column) -> Column:
    """``array<string>`` of the space-separated pieces of ``c``, empty ones kept."""
    return F.split(c, " ", -1)


def words(c: Column) -> Column:
    """``array<string>`` of the non-empty tokens of ``c``.

    ``array_remove`` needs no lambda, so it stays in generated code.
    """
    return F.array_remove(split_tokens(c), "")


def n_tokens(c: Column) -> Column:
    """Token count of a line as an int: its number of spaces plus one.

    Counted from byte lengths rather than by building the token array: a space
    is one byte in UTF-8, so the byte-length difference with the spaces removed
    is the number of spaces, and a byte length is known without scanning the
    string, as a character length would need.
    """
    no_spaces = F.replace(c, F.lit(" "), F.lit(""))
    return (F.octet_length(c) - F.octet_length(no_spaces) + 1).cast("int")


def n_words(c: Column) -> Column:
    """Number of non-empty tokens of a line as an int."""
    return F.size(words(c)).cast("int")

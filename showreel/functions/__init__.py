"""Column expressions shared by the operators."""

from showreel.functions.names import column, quote_name
from showreel.functions.scores import (
    DECIMAL_PATTERN,
    nan_to_null,
    parse_decimal,
    strip_blanks,
)
from showreel.functions.tokens import (
    n_tokens,
    n_words,
    split_tokens,
    words,
)

__all__ = [
    "DECIMAL_PATTERN",
    "column",
    "n_tokens",
    "n_words",
    "nan_to_null",
    "parse_decimal",
    "quote_name",
    "split_tokens",
    "strip_blanks",
    "words",
]

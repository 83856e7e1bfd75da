"""Parsing numbers out of free-text results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number with optional sign and exponent, surrounding spaces allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

#: A result is censored when it carries a comparison sign.
CENSORED_PATTERN = r"[<>]"


def parse_number(c: str | Column) -> Column:
    """The double a text spells, or NULL for censored, textual, empty or NULL text.

    A regular expression guards the cast, because Spark's cast also accepts
    forms such as ``1d`` or ``NaN`` that are not lab values.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).cast("double"))


def is_censored(c: str | Column) -> Column:
    """True if the text holds ``<`` or ``>``, False otherwise, NULL for NULL."""
    text = F.col(c) if isinstance(c, str) else c
    return text.rlike(CENSORED_PATTERN)


def blank_to_null(c: str | Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text != "", text)

"""Reading published estimate text: numbers, notes and margins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, after blanks and thousands
# separators are removed.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A number followed by a top-coding ('+') or bottom-coding ('-') mark.
_CODED = r"^([0-9]+\.?[0-9]*|\.[0-9]+)[+-]$"


def trim_blanks(text: Column) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(trim_blanks(text), ",", "")


def parse_published(text: Column) -> Column:
    """The number a published cell holds, or null.

    Blanks and thousands separators are ignored; a top- or bottom-coded value
    such as ``250,000+`` reads as its bound. Symbols such as ``-``, ``N`` or
    runs of asterisks give null.
    """
    digits = _digits(text)
    bound = F.regexp_extract(digits, r"^(.*)[+-]$", 1)
    return (F.when(digits.rlike(_NUMBER), digits.cast("double"))
            .when(digits.rlike(_CODED), bound.cast("double")))


def published_note(text: Column) -> Column:
    """Why a published cell is not a plain number, or null when it is.

    A missing cell gives ``missing``; symbols and coded bounds keep their
    trimmed text.
    """
    digits = _digits(text)
    return (F.when(text.isNull(), F.lit("missing"))
            .when(digits.rlike(_NUMBER), F.lit(None).cast("string"))
            .otherwise(trim_blanks(text)))

"""Text built from values for labels and map pop-ups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "NA"


def fixed_decimals(x: Column, digits: int = 1) -> Column:
    """``x`` printed with exactly ``digits`` decimals and no grouping.

    Half-way cases are decided on the exact binary value, as C's ``%.1f``
    does: 0.25 prints as 0.2 and 0.35 as 0.3.
    """
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", x, F.lit(pattern))


def rounded_text(x: Column, digits: int = 2) -> Column:
    """``x`` rounded half-to-even to ``digits`` decimals, printed without trailing zeros."""
    pattern = "0" if digits == 0 else "0." + "#" * digits
    return F.call_function("format_number", F.bround(x, digits), F.lit(pattern))


def or_missing(text: Column) -> Column:
    """The text, or ``NA`` for a missing value, as labels print it."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def label(*parts: Column | str) -> Column:
    """Concatenate parts with no separator, printing a missing part as ``NA``."""
    cols = [F.lit(p) if isinstance(p, str) else or_missing(p.cast("string")) for p in parts]
    return F.concat(*cols)

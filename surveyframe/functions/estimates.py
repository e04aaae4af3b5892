"""Comparisons of estimates that carry a margin of error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyframe.functions.rules import if_else, rule_cascade

SIG_GAIN = "gain"
SIG_LOSS = "loss"
SIG_NONE = "no sig change"


def significant_gain(old: Column, old_moe: Column, new: Column, new_moe: Column) -> Column:
    """The new interval lies wholly above the old one (touching is not enough)."""
    return (new - new_moe) > (old + old_moe)


def significant_loss(old: Column, old_moe: Column, new: Column, new_moe: Column) -> Column:
    """The new interval lies wholly below the old one."""
    return (new + new_moe) < (old - old_moe)


def significance_flags(old: Column, old_moe: Column, new: Column, new_moe: Column) -> dict[str, Column]:
    """0/1 flags ``siggain``, ``sigloss``, ``sig`` and the label ``sigs``.

    Significance is non-overlap of the two estimate-plus-margin intervals.
    Every output is null when any of the four inputs is null.
    """
    gain = significant_gain(old, old_moe, new, new_moe)
    loss = significant_loss(old, old_moe, new, new_moe)
    return {
        "siggain": if_else(gain, 1, 0).cast("int"),
        "sigloss": if_else(loss, 1, 0).cast("int"),
        "sig": if_else(gain | loss, 1, 0).cast("int"),
        "sigs": significance_label(old, old_moe, new, new_moe),
    }


def significance_label(old: Column, old_moe: Column, new: Column, new_moe: Column) -> Column:
    """``gain``, ``loss`` or ``no sig change``; null when any input is null."""
    return rule_cascade([
        (significant_gain(old, old_moe, new, new_moe), SIG_GAIN),
        (significant_loss(old, old_moe, new, new_moe), SIG_LOSS),
    ], SIG_NONE)


def relative_change(new: Column, old: Column, offset: float = 0.0) -> Column:
    """``(new - old) / old + offset``; null for a missing value or a zero base."""
    change = F.try_divide(new - old, old)
    return change + F.lit(offset) if offset else change

"""Binning numbers into labelled intervals and labelling codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(x: Column, breaks: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``x`` by the interval ``(breaks[i], breaks[i+1]]`` it falls in.

    Intervals are open on the left and closed on the right, so the lowest edge
    itself is outside every bin; values outside all bins and nulls give null.
    """
    if len(labels) != len(breaks) - 1:
        raise ValueError("cut needs exactly one label per interval")
    expr = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        test = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def code_labels(x: Column, labels: Mapping[Any, str]) -> Column:
    """Label each code by an explicit map; unknown codes and nulls give null."""
    expr = None
    for code, label in labels.items():
        test = x == F.lit(code)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def to_number(x: Column) -> Column:
    """Read a value as a double; text that is not a number gives null."""
    return x.try_cast("double")


def level_order(x: Column, levels: Sequence[Any]) -> Column:
    """1-based position of ``x`` among ``levels``; values outside them and nulls sort last."""
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), x).cast("int")
    return F.when(position > 0, position).otherwise(F.lit(len(levels) + 1))

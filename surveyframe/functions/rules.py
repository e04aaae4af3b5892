"""Conditional expressions with the null behaviour survey tabulations need."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: Any) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def if_else(test: Column, yes: Any, no: Any) -> Column:
    """Two-way choice where an unknown (null) test gives null, not ``no``."""
    return F.when(test, _as_column(yes)).when(~test, _as_column(no))


def rule_cascade(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First rule whose test holds gives its value.

    Tests use three-valued logic: a test that is unknown (null) when it is
    reached gives null, and later rules are not consulted. When no rule holds,
    ``default`` is returned. This is the meaning of nested two-way choices in
    which each choice propagates an unknown test.
    """
    if not rules:
        return _as_column(default)
    expr = None
    for test, value in rules:
        value_col = _as_column(value)
        if expr is None:
            expr = F.when(test.isNull(), F.lit(None)).when(test, value_col)
        else:
            expr = expr.when(test.isNull(), F.lit(None)).when(test, value_col)
    return expr.otherwise(_as_column(default))


def is_in(col: Column, values: Sequence[Any]) -> Column:
    """Membership test that is false, never null, for a missing value."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def matches(col: Column, pattern: str) -> Column:
    """Case-sensitive unanchored regular-expression test; false for a missing value."""
    return F.coalesce(col.rlike(pattern), F.lit(False))

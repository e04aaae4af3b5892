"""Weighted totals, shares and rates over survey weights.

A weighted sum here follows the survey convention that one missing weight
makes the whole sum unknown: :func:`strict_sum` is null when any weight in
the group is null. Shares are built from one grouped aggregate of
conditional sums (partial aggregation happens before the shuffle, so a hot
group is combined map-side) and reshaped to long form afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strict_sum(weight: Column) -> Column:
    """Sum of ``weight``; null when any weight is null or there are no rows."""
    return F.when(F.count_if(weight.isNull()) == 0, F.sum(weight))


def strict_sum_where(test: Column, weight: Column) -> Column:
    """Sum of ``weight`` over rows where ``test`` holds; null if none or any such weight is null."""
    return F.when(F.count_if(test & weight.isNull()) == 0, F.sum(F.when(test, weight)))


def weighted_total(df: DataFrame, keys: Sequence[str], weight: str = "perwt",
                   name: str = "total") -> DataFrame:
    """Summed weight per group of ``keys``, null keys forming their own groups."""
    return df.groupBy(*keys).agg(strict_sum(F.col(weight)).alias(name))


def category_sums(df: DataFrame, keys: Sequence[str], category: str, categories: Sequence[str],
                  weight: str = "perwt") -> DataFrame:
    """One row per group with a strict weight sum per category (null when absent)."""
    cat = F.col(category)
    return df.groupBy(*keys).agg(*[
        strict_sum_where(cat == F.lit(c), F.col(weight)).alias(c) for c in categories
    ])


def row_shares(sums: DataFrame, categories: Sequence[str], keep: Sequence[str] | None = None,
               pooled: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Divide each category by the row total of ``categories``.

    A missing category sum makes the total, and so every share in the row,
    null; a zero total gives null shares. ``pooled`` maps an output name to
    the categories added together before dividing.
    """
    total = None
    for c in categories:
        total = F.col(c) if total is None else total + F.col(c)
    pooled = dict(pooled or {})
    keep = list(keep) if keep is not None else [c for c in categories]
    outputs = []
    for name in keep:
        parts = pooled.get(name, [name])
        numerator = None
        for p in parts:
            numerator = F.col(p) if numerator is None else numerator + F.col(p)
        outputs.append(F.try_divide(numerator, total).alias(name))
    key_cols = [c for c in sums.columns if c not in categories]
    return sums.select(*key_cols, *outputs)


def to_long(wide: DataFrame, keys: Sequence[str], values: Sequence[str],
            name: str = "arrangement", value: str = "value") -> DataFrame:
    """Wide to long over ``values``, keeping null cells."""
    return wide.unpivot(list(keys), list(values), name, value)


def category_shares(df: DataFrame, keys: Sequence[str], category: str = "arrangement",
                    categories: Sequence[str] = ("Home", "Married", "Alone", "Other"),
                    keep: Sequence[str] = ("Home", "Married"), weight: str = "perwt",
                    value: str = "value") -> DataFrame:
    """Weighted share of each kept category within each group, in long form.

    Shares are taken over all ``categories`` before the unkept ones are
    dropped; rows whose category is null or not listed are outside the
    total. Output: ``keys``, ``category``, ``value``.
    """
    sums = category_sums(df, keys, category, categories, weight)
    shares = row_shares(sums, categories, keep)
    return to_long(shares, keys, keep, category, value)


def weighted_rate(test: Column, weight: Column, where: Column | None = None) -> Column:
    """Weighted share of rows meeting ``test`` among rows meeting ``where`` (default: all rows).

    Rows where ``test`` is unknown count in the divisor only. Null when any
    considered weight is null, when no row is considered, or when the
    weights sum to zero.
    """
    if where is None:
        where = F.lit(True)
    numerator = F.sum(F.when(where, F.when(test, weight).otherwise(F.lit(0.0))))
    divisor = F.sum(F.when(where, weight))
    return F.when((F.count_if(where & weight.isNull()) == 0) & (F.count_if(where) > 0),
                  F.try_divide(numerator, divisor))


def share_of_total(df: DataFrame, value: str, by: Sequence[str] = (), nulls: str | None = None,
                   name: str = "share") -> DataFrame:
    """Divide ``value`` by its total over rows with equal ``by`` keys.

    Meant for aggregated rows: with no ``by`` keys the total is taken in one
    task. When ``nulls`` names a column counting missing inputs per row, a
    missing input anywhere makes every share null.
    """
    window = Window.partitionBy(*by)
    total = F.sum(F.col(value)).over(window)
    share = F.try_divide(F.col(value), total)
    if nulls is not None:
        share = F.when(F.sum(F.col(nulls)).over(window) == 0, share)
    return df.withColumn(name, share)


# Part of a group's weight by which sums taken in another order may differ.
ROUNDING = 1e-12


def weighted_quantiles(df: DataFrame, keys: Sequence[str], value: str, weight: str, shares: Mapping[str, float],
                       width: int = 4096) -> DataFrame:
    """Per group of ``keys``, one column for each of ``shares``: the smallest ``value`` up to which rows hold that share of the weight.

    Exact for whole-number values and weights above 0; rows without either
    are ignored. No group is sorted whole: weights are first summed over
    ranges of ``width`` values, which tells the range each quantile lies in,
    and only the values inside these few ranges are then put in order.
    """
    known = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    part = F.floor(F.col(value) / width)
    per_range = known.groupBy(*keys, part.alias("_range")).agg(F.sum(weight).alias("_weight"))
    group = Window.partitionBy(*keys)
    running = per_range.withColumn("_upto", F.sum("_weight").over(group.orderBy("_range"))).select(
        "*", F.sum("_weight").over(group).alias("_total"),
        F.coalesce(F.lag("_upto").over(group.orderBy("_range")), F.lit(0.0)).alias("_below"))
    target = {name: F.col("_total") * share * (1 - ROUNDING) for name, share in shares.items()}
    holds = {name: (F.col("_upto") >= target[name]) & (F.col("_below") < target[name]) for name in shares}
    chosen = running.where(reduce(or_, holds.values())).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_range").alias("_chosen"), "_below", "_total",
        *[test.alias(f"_holds_{name}") for name, test in holds.items()])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    values = (known.join(chosen, same & (part == F.col("_chosen")))
              .groupBy(*keys, value, "_chosen", "_below", "_total", *[f"_holds_{name}" for name in shares])
              .agg(F.sum(weight).alias("_weight")))
    upto = F.col("_below") + F.sum("_weight").over(Window.partitionBy(*keys, "_chosen").orderBy(value))
    reached = values.withColumn("_upto", upto)
    # The last value of a range reaches its target even where sums round differently.
    return reached.groupBy(*keys).agg(*[
        F.coalesce(F.min(F.when(F.col(f"_holds_{name}") & (F.col("_upto") >= target[name]), F.col(value))),
                   F.max(F.when(F.col(f"_holds_{name}"), F.col(value)))).alias(name) for name in shares])

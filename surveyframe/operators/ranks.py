"""Ranks of uncertain values: where a value stands, and how far its margin of error could move it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_with_margins(df: DataFrame, keys: Sequence[str], name: str, value: str, margin: str, width: int = 4096) -> DataFrame:
    """Rank rows by ``value``, highest first, within each group of ``keys``; ``name`` tells the rows of a group apart.

    Returns the four kinds of columns with ``areas`` (rows in the group), ``rank``, ``best_rank`` and
    ``worst_rank``. A row is surely above another if its value less its margin exceeds the other's value
    plus margin; rows without a margin are sure of nothing. The keys must not be null; rows without a value
    are left out.

    No group is sorted whole. Each row gives three points, its value and both ends of its interval. Points
    are counted in ranges of ``width`` values, and only the points of one range are put in order together.
    """
    low, high = F.col(value) - F.col(margin), F.col(value) + F.col(margin)
    kinds = {"value": F.col(value), "low": low, "high": high}
    points = (df.where(F.col(value).isNotNull())
              .select(*keys, name, value, margin, F.explode(F.array(*[
                  F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in kinds.items()])).alias("_point"))
              .select(*keys, name, value, margin, "_point.*").where(F.col("at").isNotNull())
              .withColumn("_range", F.floor(F.col("at") / width)))
    one = {kind: F.when(F.col("kind") == kind, 1).otherwise(0) for kind in kinds}
    group = Window.partitionBy(*keys)
    ranges = points.groupBy(*keys, "_range").agg(*[F.sum(one[kind]).alias(f"_{kind}s") for kind in kinds])
    before = ranges.select(*keys, "_range", F.sum("_values").over(group).alias("areas"), *[
        column for kind in kinds for column in (
            F.sum(f"_{kind}s").over(group.orderBy(F.desc("_range"))).alias(f"_{kind}s_from"),
            F.sum(f"_{kind}s").over(group.orderBy("_range")).alias(f"_{kind}s_upto"))])
    inside = Window.partitionBy(*keys, "_range")
    upward, downward = inside.orderBy("at"), inside.orderBy(F.desc("at"))
    # Points from this range up, less those in the range that are not above the row's own; and the same downwards.
    above = {kind: F.col(f"_{kind}s_from") - F.col(f"_{kind}s_not_above") for kind in ("value", "low")}
    below = F.col("_highs_upto") - F.col("_highs_not_below")
    placed = (points.select("*", F.sum(one["value"]).over(upward).alias("_values_not_above"), F.sum(one["low"]).over(upward).alias("_lows_not_above"),
                            F.sum(one["high"]).over(downward).alias("_highs_not_below"))
              .join(before, [*keys, "_range"]))
    # With a negative margin a row's own interval is turned round and would count as surely above itself.
    itself = F.when(F.col(margin) < 0, 1).otherwise(0)
    return placed.groupBy(*keys, name, value, margin, "areas").agg(
        (1 + F.max(F.when(F.col("kind") == "value", above["value"]))).alias("rank"),
        F.coalesce(1 + F.max(F.when(F.col("kind") == "high", above["low"] - itself)), F.lit(1)).alias("best_rank"),
        (F.col("areas") - F.coalesce(F.max(F.when(F.col("kind") == "low", below - itself)), F.lit(0))).alias("worst_rank"))

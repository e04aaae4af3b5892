"""Placing a column on its own range and colouring it, for map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.colors import scale_position, with_palette_colour


def colour_scale(df: DataFrame, value: str, palette: str = "Greens") -> DataFrame:
    """Add ``lo``, ``hi`` (range of non-null ``value``), ``position`` and ``fill``.

    The range is computed once, as one scalar subquery (a distributed
    min/max, partially aggregated), so no row is moved to a single task and
    no join is needed to attach it.
    """
    bounds = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    positioned = df.withColumn("_range", bounds).select(
        "*", F.col("_range.lo").alias("lo"), F.col("_range.hi").alias("hi")).drop("_range").withColumn(
        "position", scale_position(F.col(value), F.col("lo"), F.col("hi")))
    return with_palette_colour(positioned, "position", "fill", palette)

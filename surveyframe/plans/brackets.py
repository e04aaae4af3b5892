"""Household income distribution: top-bracket shares and bracket distributions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.areas import county_key
from surveyframe.sources.brackets import (
    POSITIONS, TOP_POSITION, TOTAL_POSITION, at_position, flatten, load_brackets,
)
from surveyframe.sources.tables import read_table


def _share(rich, total):
    return F.try_divide(F.lit(100.0) * rich, total)


def _columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _total_and_rich() -> dict[str, Column]:
    return {"total": at_position(F.col("estimates"), TOTAL_POSITION), "rich": at_position(F.col("estimates"), TOP_POSITION)}


def bracket_share(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of households in the top bracket per area, end year and span."""
    rows = load_brackets(spark, root, {**_columns("geoid", "endyear", "span"), **_total_and_rich()})
    return rows.withColumn("share", _share(F.col("rich"), F.col("total")))


def bracket_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Each bracket's share of all households, for rows holding the full distribution."""
    rows = load_brackets(spark, root).where(F.size("estimates") == POSITIONS)
    # The total sits in the same row as the brackets, so no join is needed.
    exploded = rows.select("geoid", "endyear", "span", "labels",
                           at_position(F.col("estimates"), TOTAL_POSITION).alias("_total"),
                           F.posexplode("estimates").alias("_pos", "_estimate"))
    position = (F.col("_pos") + 1).cast("int")
    return (exploded.where(position >= 2)
            .select("geoid", "endyear", "span",
                    F.try_element_at(F.col("labels"), position).alias("label"),
                    F.try_divide(F.col("_estimate"), F.col("_total")).alias("share")))


def summary_table_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per area, end year, span and position with its label, estimate and margin."""
    return flatten(load_brackets(spark, root))


def top_bracket_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Household-weighted top-bracket share per state, end year and span, from full county rows.

    A county without one of its two counts makes both sums of its group unknown.
    """
    counties = load_brackets(
        spark, root, {"state": F.col("geography.state"), **_columns("endyear", "span"), **_total_and_rich()},
        where=F.col("geography.tract").isNull() & (F.size("estimates") == POSITIONS))
    known = F.count_if(F.col("total").isNull() | F.col("rich").isNull()) == 0
    sums = counties.groupBy("state", "endyear", "span").agg(
        F.when(known, F.sum("total")).alias("total"), F.when(known, F.sum("rich")).alias("rich"))
    return sums.withColumn("share", _share(F.col("rich"), F.col("total")))


# First dollar of each income bracket, positions 2 to 17; each ends where the next begins.
BRACKET_STARTS = (0, 10000, 15000, 20000, 25000, 30000, 35000, 40000, 45000, 50000, 60000, 75000, 100000, 125000, 150000, 200000)


def interpolated_median(counts: Sequence[Column], starts: Sequence[int] = BRACKET_STARTS) -> Column:
    """The median of values counted in brackets, taken as evenly spread inside the bracket that holds it.

    The start of the last bracket, which is open, if the median lies there; null if all counts are 0.
    """
    half = sum(counts[1:], counts[0]) / 2
    median, below = F.when(half == 0, F.lit(None).cast("double")), F.lit(0.0)
    for count, start, end in zip(counts[:-1], starts, starts[1:]):
        inside = F.lit(float(start)) + F.lit(float(end - start)) * F.try_divide(half - below, count)
        below = below + count
        median = median.when(below >= half, inside)
    return median.when(half.isNotNull(), F.lit(float(starts[-1])))


def state_median_income(spark: SparkSession, root: str) -> DataFrame:
    """Median household income per state, end year and span, from the pooled income brackets of its counties.

    County medians cannot be averaged, but their households can be added up
    bracket by bracket. ``left_out`` counts the counties without a full list
    of brackets, which are not in ``households``.
    """
    positions = [f"_{p}" for p in range(TOTAL_POSITION + 1, POSITIONS + 1)]
    full = F.size("estimates") == POSITIONS
    counties = load_brackets(
        spark, root, {"state": F.col("geography.state"), **_columns("endyear", "span"),
                      **{f"_{p}": F.when(full, at_position(F.col("estimates"), p)) for p in range(TOTAL_POSITION + 1, POSITIONS + 1)}},
        where=F.col("geography.tract").isNull())
    usable = reduce(and_, [F.col(p).isNotNull() for p in positions])
    sums = counties.groupBy("state", "endyear", "span").agg(
        *[F.coalesce(F.sum(F.when(usable, F.col(p))), F.lit(0.0)).alias(p) for p in positions],
        F.count_if(~usable).alias("left_out"))
    counts = [F.col(p) for p in positions]
    return sums.select("state", "endyear", "span", sum(counts[1:], counts[0]).alias("households"),
                       interpolated_median(counts).alias("median"), "left_out")


def area_key_build(spark: SparkSession, root: str) -> DataFrame:
    """The county key built from unpadded state and county codes, checked against the stored key."""
    rows = (read_table(spark, root, "income_brackets")
            .select("geoid", F.col("geography.state").alias("state"), F.col("geography.county").alias("county"))
            .dropDuplicates())
    built = county_key(F.col("state"), F.col("county"))
    return rows.select("geoid", "state", "county", built.alias("built"),
                       F.when(built.isNotNull(), built == F.substring("geoid", 1, 5)).alias("matches"))

"""Household weights adjusted to published household counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.survey import HEAD
from surveyframe.plans.brackets import BRACKET_STARTS
from surveyframe.sources.brackets import POSITIONS, TOTAL_POSITION, load_brackets
from surveyframe.sources.extracts import load_current_persons

NO_INCOME = 9999999
FIRST_BRACKET = TOTAL_POSITION + 1


def income_bracket(income: Column) -> Column:
    """Position (2 to 17) of the published bracket that holds a household income; losses are in the lowest."""
    return sum([(income >= start).cast("int") for start in BRACKET_STARTS[1:]], F.lit(FIRST_BRACKET))


def published_households(spark: SparkSession, root: str) -> DataFrame:
    """Households per year and state in each income bracket (``counts``), from counties with a full 5-year list."""
    brackets = F.slice("estimates", FIRST_BRACKET, POSITIONS - TOTAL_POSITION)
    counties = load_brackets(
        spark, root, {"year": F.col("endyear"), "statefip": F.col("geography.state"), "counts": brackets},
        where=F.col("geography.tract").isNull() & (F.col("span") == 5) & (F.size("estimates") == POSITIONS)
        & ~F.exists(brackets, lambda n: n.isNull()))
    places = range(POSITIONS - TOTAL_POSITION)
    return counties.groupBy("year", "statefip").agg(F.array(*[F.sum(F.col("counts")[i]) for i in places]).alias("counts"))


def raking_factors(cells: DataFrame, rounds: int) -> DataFrame:
    """The factor for each year, state and bracket that brings summed weights to the published counts.

    ``cells`` hold the summed ``hhwt`` and the state's ``counts``. A year is one
    small matrix of states by brackets, however many households it stands for.
    """
    def rake(year: pd.DataFrame) -> pd.DataFrame:
        states, row = np.unique(year["statefip"], return_inverse=True)
        column = year["bracket"].to_numpy() - FIRST_BRACKET
        targets = np.zeros((len(states), len(BRACKET_STARTS)))
        targets[row] = np.stack(year["counts"].to_numpy())
        start = np.zeros_like(targets)
        start[row, column] = year["hhwt"]
        weights = start.copy()
        for _ in range(rounds):
            for axis in (1, 0):
                sums, wanted = weights.sum(axis, keepdims=True), targets.sum(axis, keepdims=True)
                weights *= np.divide(wanted, sums, out=np.ones_like(sums), where=sums > 0)
        return year[["year", "statefip", "bracket"]].assign(factor=weights[row, column] / start[row, column])

    return cells.groupBy("year").applyInPandas(rake, "year int, statefip int, bracket int, factor double")


def household_weight_raking(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Household weights that agree with the published household counts by state and by income bracket.

    Starting from ``hhwt``, each of ``rounds`` rounds scales the weights of
    every state, then of every bracket, to their published sums. Households
    with a head, a positive weight and a known income take part, in states
    that have published 5-year counts for the year. All households of a year,
    state and bracket share one factor, so rounds only touch summed weights.
    """
    income = F.col("hhincome")
    heads = load_current_persons(
        spark, root, ["year", "serial", "pernum", "statefip", "hhincome", "hhwt"],
        (F.col("relate") == HEAD) & (F.col("hhwt") > 0) & income.isNotNull() & (income != NO_INCOME))
    households = heads.select("year", "serial", "pernum", "statefip", income_bracket(income).alias("bracket"), "hhwt")
    cells = (households.groupBy("year", "statefip", "bracket").agg(F.sum("hhwt").alias("hhwt"))
             .join(published_households(spark, root), ["year", "statefip"]))
    # At most 16 rows per published year and state.
    factors = F.broadcast(raking_factors(cells, rounds))
    return (households.join(factors, ["year", "statefip", "bracket"])
            .select("year", "serial", "pernum", "statefip", "bracket", "hhwt", (F.col("hhwt") * F.col("factor")).alias("weight")))

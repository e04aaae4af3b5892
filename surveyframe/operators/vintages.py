"""Aligning published estimates of several vintages per area, and price rebasing.

:func:`align_vintages` puts several (vintage, span, variable) selections of
one area side by side with a single grouped aggregate: each selection's
latest release is a conditional ``max_by`` over ``released_at``. One
shuffle on the area key replaces a latest-release aggregate followed by a
join per vintage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.areas import key_after_marker, level_of_key
from surveyframe.functions.published import parse_published


@dataclass(frozen=True)
class Selection:
    """One published series: a variable at a vintage and span."""

    variable: str
    vintage: int
    span: int = 1

    def test(self) -> Column:
        return ((F.col("variable") == self.variable) & (F.col("vintage") == self.vintage)
                & (F.col("span") == self.span))


def align_vintages(published: DataFrame, selections: Mapping[str, Selection],
                   level: str = "county") -> DataFrame:
    """Per area of ``level``: for each named selection, its parsed latest estimate and margin.

    Output columns per name ``n``: ``n`` (estimate), ``n_moe``, ``n_label``
    (the area's display label in that release) and ``has_n`` (a release
    exists, even with an unreadable value).
    """
    keyed = published.withColumn("geoid", key_after_marker(F.col("geo_id")))
    wanted = None
    for sel in selections.values():
        wanted = sel.test() if wanted is None else wanted | sel.test()
    rows = keyed.where(wanted & (level_of_key(F.col("geoid")) == level))
    payload = F.struct("estimate", "moe", "display_label")
    aggs = [F.max_by(payload, F.when(sel.test(), F.col("released_at"))).alias(f"_{name}")
            for name, sel in selections.items()]
    grouped = rows.groupBy("geoid").agg(*aggs)
    columns = [F.col("geoid")]
    for name in selections:
        columns += [
            parse_published(F.col(f"_{name}.estimate")).alias(name),
            parse_published(F.col(f"_{name}.moe")).alias(f"{name}_moe"),
            F.col(f"_{name}.display_label").alias(f"{name}_label"),
            F.col(f"_{name}").isNotNull().alias(f"has_{name}"),
        ]
    return grouped.select(*columns)


def base_price(prices: DataFrame, base_year: int) -> Column:
    """The index value of ``base_year`` as a scalar; the job fails unless exactly one row has it."""
    one_row = prices.where(F.col("year") == base_year).select(
        F.when(F.count(F.lit(1)) == 1, F.max("cpi_rs"))
        .otherwise(F.raise_error(F.lit(f"price index must hold exactly one row for {base_year}")))
        .alias("base"))
    return one_row.scalar()


def price_factor(prices: DataFrame, year: int, base_year: int = 2016) -> Column:
    """Scalar factor turning ``year`` dollars into ``base_year`` dollars."""
    return F.try_divide(base_price(prices, base_year), base_price(prices, year))


def rebase(prices: DataFrame, base_year: int = 2016) -> DataFrame:
    """Every index row with ``adj``: base-year index over the row's index."""
    return prices.select("year", "cpi_rs", F.try_divide(base_price(prices, base_year), F.col("cpi_rs")).alias("adj"))

"""Median household income between vintages: change, significance and inflation adjustment.

Significance is non-overlap of the estimate-plus-margin intervals of the two
vintages (see :mod:`surveyframe.functions.estimates`). The older vintage of
the real-terms comparison is restated in base-year dollars with the
research price index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.estimates import relative_change, significance_flags, significance_label
from surveyframe.operators.ranks import rank_with_margins
from surveyframe.operators.vintages import Selection, align_vintages, price_factor, rebase
from surveyframe.sources import estimates as published
from surveyframe.sources.tables import read_table

MEDIAN_INCOME = "B19013_001"
# The same median for one population group, the series requested for 2012.
GROUP_MEDIAN_INCOME = "B19013E_001"
BASE_YEAR = 2016


def estimates_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Latest release per area, vintage, span and variable, with parsed numbers and notes."""
    return published.estimate_table(published.load_estimates(spark, root))


def estimate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Latest releases whose estimate or margin could not be read, with the published texts."""
    return published.quarantined_estimates(published.load_estimates(spark, root))


def area_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every area's rank among those of its level on each published figure, and the ranks that the margins of error leave open."""
    estimates = published.estimate_table(published.load_estimates(spark, root))
    ranked = rank_with_margins(estimates.withColumn("level", F.coalesce("level", F.lit(""))),
                               ["level", "vintage", "span", "variable"], "geoid", "estimate", "moe")
    return ranked.select("geoid", F.nullif("level", F.lit("")).alias("level"), "vintage", "span", "variable", "estimate", "moe",
                         "areas", "rank", "best_rank", "worst_rank")


def _nominal_pair(spark: SparkSession, root: str, old_vintage: int = 2015, new_vintage: int = 2016,
                  extra: dict[str, Selection] | None = None) -> DataFrame:
    selections = {"old": Selection(MEDIAN_INCOME, old_vintage), "new": Selection(MEDIAN_INCOME, new_vintage)}
    selections.update(extra or {})
    aligned = align_vintages(read_table(spark, root, "area_estimates"), selections)
    return aligned.where(F.col("has_old") & F.col("has_new"))


def income_change_table(spark: SparkSession, root: str) -> DataFrame:
    """Per county with both vintages: medians, margins, change and significance flags."""
    pair = _nominal_pair(spark, root)
    old, old_moe, new, new_moe = (F.col(c) for c in ("old", "old_moe", "new", "new_moe"))
    flags = significance_flags(old, old_moe, new, new_moe)
    return pair.select(
        "geoid", F.col("new_label").alias("display_label"), "old", "old_moe", "new", "new_moe",
        (new - old).alias("change"), *[flags[c].alias(c) for c in ("siggain", "sigloss", "sig", "sigs")])


def write_income_change_table(spark: SparkSession, root: str, path: str) -> None:
    """Store the comparison table keyed by county: range-partitioned and sorted by ``geoid``."""
    (income_change_table(spark, root).repartitionByRange("geoid").sortWithinPartitions("geoid")
     .write.mode("overwrite").parquet(path))


def income_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counties by significance of the nominal change in median income, 2015 to 2016."""
    return (income_change_table(spark, root).groupBy("sigs")
            .agg(F.count(F.lit(1)).alias("total")))


def income_change_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Counties by significance of the 2015-2016 change, per state."""
    table = income_change_table(spark, root).withColumn("state", F.substring("geoid", 1, 2))
    return table.groupBy("state", "sigs").agg(F.count(F.lit(1)).alias("total"))


def price_rebase(spark: SparkSession, root: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Factor per index year converting that year's dollars into ``base_year`` dollars."""
    return rebase(read_table(spark, root, "price_index"), base_year)


def inflation_adjusted_estimates(spark: SparkSession, root: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Every latest estimate and margin restated in ``base_year`` dollars.

    The price index has one row per year, so it is broadcast to the estimates.
    """
    factors = price_rebase(spark, root, base_year).select(F.col("year").alias("_year"), "adj")
    rows = published.load_estimates(spark, root)
    joined = rows.join(F.broadcast(factors), rows["vintage"] == factors["_year"], "left")
    return joined.select("geoid", "vintage", "span", "variable",
                         (F.col("estimate") * F.col("adj")).alias("estimate_2016"),
                         (F.col("moe") * F.col("adj")).alias("moe_2016"))


def real_income_change(spark: SparkSession, root: str, old_vintage: int = 2012,
                       base_year: int = BASE_YEAR) -> DataFrame:
    """Counties with both 2015 and 2016 medians: 2016 against ``old_vintage`` in ``base_year`` dollars.

    Counties without an ``old_vintage`` value keep a null old value.
    """
    pair = _nominal_pair(spark, root, extra={"base": Selection(GROUP_MEDIAN_INCOME, old_vintage)})
    factor = price_factor(read_table(spark, root, "price_index"), old_vintage, base_year)
    return pair.select("geoid", (F.col("base") * factor).alias("old"),
                       (F.col("base_moe") * factor).alias("old_moe"), "new", "new_moe")


def real_income_change_table(spark: SparkSession, root: str) -> DataFrame:
    """Per county of the 2015-2016 comparison: 2012 median in 2016 dollars, 2016 median, change and flags."""
    change = real_income_change(spark, root)
    old, old_moe, new, new_moe = (F.col(c) for c in ("old", "old_moe", "new", "new_moe"))
    flags = significance_flags(old, old_moe, new, new_moe)
    return change.select("geoid", "old", "old_moe", "new", "new_moe", (new - old).alias("change"),
                         relative_change(new, old).alias("relative_change"),
                         *[flags[c].alias(c) for c in ("siggain", "sigloss", "sig", "sigs")])


def real_income_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counties by significance of the real change in median income, 2012 to 2016."""
    change = real_income_change(spark, root)
    sigs = significance_label(F.col("old"), F.col("old_moe"), F.col("new"), F.col("new_moe"))
    return change.groupBy(sigs.alias("sigs")).agg(F.count(F.lit(1)).alias("total"))


def tract_income_change_counts(spark: SparkSession, root: str, old_vintage: int = 2010,
                               new_vintage: int = 2015) -> DataFrame:
    """Per county, tracts by significance of the change between two non-overlapping 5-year vintages."""
    selections = {"old": Selection(MEDIAN_INCOME, old_vintage, 5), "new": Selection(MEDIAN_INCOME, new_vintage, 5)}
    tracts = (align_vintages(read_table(spark, root, "area_estimates"), selections, level="tract")
              .where(F.col("has_old") & F.col("has_new")))
    sigs = significance_label(F.col("old"), F.col("old_moe"), F.col("new"), F.col("new_moe"))
    return (tracts.select(F.substring("geoid", 1, 5).alias("county"), sigs.alias("sigs"))
            .groupBy("county", "sigs").agg(F.count(F.lit(1)).alias("total")))


def income_change_by_area(spark: SparkSession, root: str, offset: float = 0.0) -> DataFrame:
    """Every county outline with the relative change in real median income.

    ``offset=-1`` reproduces tabulations that subtract one from a ratio
    that is already a change (a 6% rise then reads -0.94).
    """
    change = real_income_change(spark, root).select(
        F.col("geoid").alias("_geoid"), relative_change(F.col("new"), F.col("old"), offset).alias("value"))
    shapes = read_table(spark, root, "area_shapes").select("geoid", "name", "geometry")
    return (shapes.join(change, shapes["geoid"] == change["_geoid"], "left")
            .select("geoid", "name", "geometry", "value"))

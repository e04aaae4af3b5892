"""The published variable catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.rules import matches
from surveyframe.sources.tables import read_table

CATALOG_KEY = ["name", "vintage"]


def variable_catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All vintages' variables as one distinct table; concept text kept exactly as published."""
    catalog = read_table(spark, root, "variable_catalog")
    return catalog.dropDuplicates(CATALOG_KEY).select("name", "vintage", "label", "concept", "group_id")


def variable_search(spark: SparkSession, root: str, *phrases: str) -> DataFrame:
    """Variables whose concept contains every phrase (case-sensitive, anywhere, blanks as given).

    The default phrases find median household income tables. The test runs
    before deduplication so it reaches the scan.
    """
    phrases = phrases or ("Median", "Household Income")
    test = None
    for phrase in phrases:
        found = F.col("concept").contains(phrase)
        test = found if test is None else test & found
    rows = read_table(spark, root, "variable_catalog").where(test)
    return rows.dropDuplicates(CATALOG_KEY).select("name", "vintage", "label", "concept")


# The words with white space only between them, in any case.
MEDIAN_HOUSEHOLD_INCOME = r"(?i)median\s+household\s+income"


def variable_vintage_crosswalk(spark: SparkSession, root: str, pattern: str = MEDIAN_HOUSEHOLD_INCOME) -> DataFrame:
    """Variables whose concept matches ``pattern`` in some vintage, and whether all vintages of the catalog can be compared.

    They can if each lists the variable with the same label and, but for case
    and white space, the same concept. ``pattern`` is a regular expression
    found anywhere in the concept; a missing concept never matches.
    """
    catalog = read_table(spark, root, "variable_catalog")
    all_vintages = catalog.select(F.collect_set("vintage")).scalar()
    concept = F.lower(F.trim(F.regexp_replace("concept", r"\s+", " ")))
    found = catalog.groupBy("name").agg(
        F.max(matches(F.col("concept"), pattern)).alias("_found"), F.sort_array(F.collect_set("vintage")).alias("vintages"),
        F.size(F.collect_set("label")).cast("bigint").alias("labels"), F.size(F.collect_set(concept)).cast("bigint").alias("concepts"))
    missing = F.sort_array(F.array_except(all_vintages, F.col("vintages")))
    return found.where("_found").select("name", "vintages", missing.alias("missing_vintages"), "labels", "concepts").withColumn(
        "comparable", (F.size("missing_vintages") == 0) & (F.col("labels") == 1) & (F.col("concepts") == 1))

"""The living-arrangement chart book: persons and their summary stored once, every chart drawn from them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.binning import to_number
from surveyframe.functions.survey import (
    ARRANGEMENTS, age_group, college, employment_label, job_status, selected_year, sex_label,
)
from surveyframe.operators.cohort import summarise_cohort
from surveyframe.operators.weighted import category_shares, strict_sum, weighted_rate
from surveyframe.plans.persons import person_batch_ingest
from surveyframe.sources.sinks import save_new_table

SPLITS = ["agegroup", "sex", "college", "employment", "job"]
CHART_COLUMNS = ["chart", "year", *SPLITS, "arrangement", "value"]

# What the charts without a split by sex, education, employment or job read.
TOTALS_SQL = """
    SELECT year, arrangement, agegroup, CASE WHEN count(total) = count(*) THEN sum(total) END AS total
    FROM {cells} GROUP BY year, arrangement, agegroup
"""


def store_summaries(persons: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Store current ``persons`` as table ``name`` and, from that table, their weights as ``name_cells`` and ``name_totals``.

    Cells are weights by year, arrangement and everything that a chart splits
    by; totals add them up by year, arrangement and age group. If any of the
    three names is taken, the job fails before anything is written.
    """
    spark = persons.sparkSession
    names = [name, f"{name}_cells", f"{name}_totals"]
    if taken := [n for n in names if spark.catalog.tableExists(n)]:
        raise ValueError(f"table {taken[0]} exists already")
    stored = save_new_table(persons, names[0], partition_by=["year"])
    age, employment = F.col("age"), F.col("empstat")
    summed = summarise_cohort(
        stored, None, ["age", "sex", "educ", "empstat", "wkswork2", "uhrswork", "perwt"],
        facets={"agegroup": age_group(age), "at_25": age == 25, "sex": F.col("sex"), "college": college(to_number(F.col("educ"))),
                "employment": employment_label(employment), "job": job_status(employment, F.col("wkswork2"), F.col("uhrswork"))},
        measures={"total": strict_sum(F.col("perwt"))})
    cells = summed.groupBy(*[c for c in summed.columns if c != "total"]).agg(strict_sum(F.col("total")).alias("total"))
    cells = save_new_table(cells, names[1])
    return cells, save_new_table(spark.sql(TOTALS_SQL, cells=cells), names[2])


def charts(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """The rows of all ten charts, from the stored summaries alone."""
    year, labelled = F.col("year"), cells.withColumn("sex", sex_label(F.col("sex")))

    def shares(source: DataFrame, *split: str, keep: tuple[str, ...] = ("Home", "Married")) -> DataFrame:
        return category_shares(source, ["year", *split], keep=keep, weight="total")

    selected = selected_year(year)
    found = {
        "home_vs_married": shares(totals.where(selected)),
        "home_vs_married_by_age": shares(totals.where(selected), "agegroup"),
        "home_by_age_all_years": shares(totals, "agegroup", keep=("Home",)),
        "home_vs_married_recent": shares(totals.where(year >= 2000), "agegroup"),
        "all_arrangement_shares": shares(totals, keep=ARRANGEMENTS),
        "home_vs_married_by_sex": shares(cells.where(selected).withColumn("sex", F.col("sex").cast("string")), "sex"),
        "older_by_education": shares(cells.where("agegroup = 'Older'"), "college").where("college is not null"),
        "younger_by_employment": shares(labelled.where("agegroup = 'Younger'"), "employment", "sex"),
        "home_vs_married_by_job": shares(labelled.where(year >= 1980), "job", "sex"),
        "home_rate_at_25_by_sex": labelled.where("at_25").groupBy("year", "sex").agg(
            F.lit("Home").alias("arrangement"), weighted_rate(F.col("arrangement") == "Home", F.col("total")).alias("value")),
    }

    def row(chart: str, data: DataFrame) -> DataFrame:
        def column(name: str) -> Column:
            return F.col(name) if name in data.columns else F.lit(None).cast("string")
        return data.select(F.lit(chart).alias("chart"), "year", *[column(c).alias(c) for c in SPLITS], "arrangement", "value")

    return reduce(DataFrame.union, [row(chart, data) for chart, data in found.items()])


def arrangement_chart_book(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Data of every living-arrangement chart as one table, with ``chart`` naming the analysis that each row belongs to.

    The current person rows are stored as catalog table ``table`` (default: a
    new name for each run) and their summaries beside it; see
    :func:`store_summaries`. Persons are read once from there, and the charts
    only read summaries, so they agree with each other. The tables stay for
    later work.
    """
    return charts(*store_summaries(person_batch_ingest(spark, root), table or f"persons_{uuid.uuid4().hex}"))

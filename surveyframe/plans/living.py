"""Living arrangements of young adults: who lives with parents, who is married or partnered.

Every analysis starts from the cohort (distinct current person rows aged
18-34 from 1960 on, each classified as Home, Married, Alone or Other; see
:mod:`surveyframe.operators.cohort`) and reduces it with one grouped
aggregate of conditional weight sums. Analyses that only sum weights use
the weighted cohort, where the heads whose class depends on the household
partner flag are summed per household before they meet the partner rows,
so no person row is shuffled by household. Year restrictions are passed
into the cohort so they reach the Parquet scan; households never span
years, so the partner flag is unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.functions.binning import level_order
from surveyframe.functions.survey import (
    AGE_LABELS, ARRANGEMENTS, CHILD, age_group, college, employment_label, job_status,
    living_arrangement, selected_year, sex_label,
)
from surveyframe.operators.cohort import (
    COHORT_COLUMNS, cohort_filter, load_cohort, load_weighted_cohort, summarise_cohort, write_cohort,
)
from surveyframe.operators.households import household_partner_flags as partner_flags
from surveyframe.operators.weighted import (
    category_shares, category_sums, row_shares, share_of_total, strict_sum, weighted_quantiles, weighted_rate,
)
from surveyframe.plans.incomes import price_rebase
from surveyframe.sources.extracts import load_current_persons
from surveyframe.sources.tables import read_table

HOME_AND_MARRIED = ("Home", "Married")


def _selected() -> Column:
    return selected_year(F.col("year"))


def _by_age_group(spark: SparkSession, root: str, **options) -> DataFrame:
    return load_weighted_cohort(spark, root, labels={"agegroup": age_group(F.col("age"))}, reads=["age"], **options)


def young_adult_cohort(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Every cohort row with its household ``partner`` flag and ``arrangement``.

    With ``output_path`` the cohort is also written there, partitioned by year.
    """
    cohort = load_cohort(spark, root).select(*COHORT_COLUMNS, "partner", "arrangement")
    if output_path:
        write_cohort(cohort, output_path)
    return cohort


def arrangement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weighted population by year, arrangement and age group."""
    return (_by_age_group(spark, root).groupBy("year", "arrangement", "agegroup")
            .agg(strict_sum(F.col("perwt")).alias("total")))


def arrangement_totals_ordered(spark: SparkSession, root: str) -> DataFrame:
    """:func:`arrangement_totals` with a 1-based display ``position``.

    Order: year, then Home, Married, Alone, Other and unknown arrangement,
    then Younger before Older. The rank is taken over the aggregated rows
    (a few per year), in one task.
    """
    totals = arrangement_totals(spark, root)
    order = Window.orderBy(F.col("year").asc_nulls_last(), level_order(F.col("arrangement"), ARRANGEMENTS),
                           level_order(F.col("agegroup"), AGE_LABELS))
    return totals.withColumn("position", F.row_number().over(order).cast("int"))


def _shares(cohort: DataFrame, keys: Sequence[str], keep: Sequence[str] = HOME_AND_MARRIED) -> DataFrame:
    return category_shares(cohort, keys, "arrangement", ARRANGEMENTS, keep, "perwt", "value")


def home_vs_married(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: Home and Married shares of the cohort in each selected census year."""
    cohort = load_weighted_cohort(spark, root, columns=["year", "perwt"], year_filter=_selected())
    return _shares(cohort, ["year"])


def home_vs_married_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Flagship shares with each person counted once per partner in the household.

    This reproduces tabulations that join persons to partner rows without
    first making partner households distinct.
    """
    cohort = load_cohort(spark, root, columns=["year", "perwt"], year_filter=_selected())
    repeated = cohort.withColumn("perwt", F.col("perwt") * F.greatest(F.col("partners"), F.lit(1)))
    return _shares(repeated, ["year"])


def home_vs_married_any_age_partner(spark: SparkSession, root: str) -> DataFrame:
    """Flagship shares with a household's partner found among members of any age."""
    cohort = load_weighted_cohort(spark, root, columns=["year", "perwt"], year_filter=_selected(),
                         partner_scope="household")
    return _shares(cohort, ["year"])


def home_vs_married_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Home and Married shares per selected year and raw sex code."""
    cohort = load_weighted_cohort(spark, root, columns=["year", "sex", "perwt"], year_filter=_selected())
    return _shares(cohort, ["year", "sex"])


def home_vs_married_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Home and Married shares per selected year and age group."""
    return _shares(_by_age_group(spark, root, year_filter=_selected()), ["year", "agegroup"])


def home_by_age_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Home share per year and age group, every year of the cohort."""
    return _shares(_by_age_group(spark, root), ["year", "agegroup"], keep=("Home",))


def home_vs_married_recent(spark: SparkSession, root: str, first_year: int = 2000) -> DataFrame:
    """Home and Married shares per year from ``first_year`` and age group."""
    cohort = _by_age_group(spark, root, year_filter=F.col("year") >= first_year)
    return _shares(cohort, ["year", "agegroup"])


def all_arrangement_shares(spark: SparkSession, root: str) -> DataFrame:
    """All four arrangement shares for every cohort year."""
    cohort = load_weighted_cohort(spark, root, columns=["year", "perwt"])
    return _shares(cohort, ["year"], keep=ARRANGEMENTS)


def arrangement_by_state(spark: SparkSession, root: str, year_filter: Column | None = None) -> DataFrame:
    """Home and Married shares per year and state, for mapping the flagship by area."""
    cohort = load_weighted_cohort(spark, root, columns=["year", "statefip", "perwt"], year_filter=year_filter)
    return _shares(cohort, ["year", "statefip"])


def older_by_education(spark: SparkSession, root: str) -> DataFrame:
    """Home and Married shares of 25-34-year-olds per year and education level.

    Shares are taken with unknown education as its own group, which is then dropped.
    """
    older = load_weighted_cohort(spark, root, labels={"college": college(F.col("educ"))}, reads=["age", "educ"],
                                 where=F.col("age") >= 25)
    return _shares(older, ["year", "college"]).where(F.col("college").isNotNull())


def younger_by_employment(spark: SparkSession, root: str) -> DataFrame:
    """Home and Married shares of 18-24-year-olds per year, employment status and sex; unknown ones are groups too."""
    labels = {"employment": employment_label(F.col("empstat")), "sex": sex_label(F.col("sex"))}
    younger = load_weighted_cohort(spark, root, labels=labels, reads=["age", "empstat", "sex"], where=F.col("age") <= 24)
    return _shares(younger, ["year", "employment", "sex"])


def home_vs_married_by_job(spark: SparkSession, root: str, first_year: int = 1980) -> DataFrame:
    """Home and Married shares per year from ``first_year`` by job status and sex."""
    labels = {"job": job_status(F.col("empstat"), F.col("wkswork2"), F.col("uhrswork")), "sex": sex_label(F.col("sex"))}
    cohort = load_weighted_cohort(spark, root, labels=labels, reads=["empstat", "wkswork2", "uhrswork", "sex"],
                                  year_filter=F.col("year") >= first_year)
    return _shares(cohort, ["year", "job", "sex"])


def _at_age(spark: SparkSession, root: str, age: int, columns: Sequence[str]) -> DataFrame:
    """Cohort rows of one age; children of the head are at Home whoever else lives there, so no partner is looked up."""
    return load_current_persons(spark, root, ["year", "relate", "perwt", *columns], cohort_filter() & (F.col("age") == age))


def _home_rate() -> Column:
    return weighted_rate(F.col("relate") == CHILD, F.col("perwt"))


def home_rate_at_25(spark: SparkSession, root: str, age: int = 25) -> DataFrame:
    """Weighted share of people aged ``age`` living with parents, per year.

    A person whose arrangement is unknown may or may not live with parents, so the year's rate is null.
    """
    people = _at_age(spark, root, age, ["related", "marst"])
    # Whether an arrangement is known does not depend on the household's partners.
    unknown = living_arrangement(F.col("relate"), F.col("related"), F.col("marst"), F.lit(0)).isNull()
    return people.groupBy("year").agg(F.when(F.count_if(unknown) == 0, _home_rate()).alias("home_rate"))


def home_rate_at_25_by_sex(spark: SparkSession, root: str, age: int = 25) -> DataFrame:
    """Home rate at ``age`` per year and sex (Men, Women; other codes form a null group)."""
    people = _at_age(spark, root, age, ["sex"]).withColumn("sex", sex_label(F.col("sex")))
    return people.groupBy("year", "sex").agg(_home_rate().alias("home_rate"))


def home_rate_at_25_wide(spark: SparkSession, root: str, age: int = 25) -> DataFrame:
    """Home rate at ``age`` per year with one column per sex, from one grouped aggregate."""
    people = _at_age(spark, root, age, ["sex"])
    home = F.col("relate") == CHILD
    return people.groupBy("year").agg(*[
        weighted_rate(home, F.col("perwt"), where=F.col("sex") == code).alias(name)
        for code, name in ((1, "Men"), (2, "Women"))])


def pooled_partner_shares(spark: SparkSession, root: str, first_year: int = 1980) -> DataFrame:
    """Shares per year with partnerships split out, then pooled into Married; lone heads as Head."""
    cohort = load_weighted_cohort(spark, root, columns=["year", "perwt"], split_partners=True,
                         year_filter=F.col("year") >= first_year)
    categories = ("Home", "Married", "Partner", "Head", "Other")
    sums = category_sums(cohort, ["year"], "arrangement", categories)
    return row_shares(sums, categories, keep=("Head", "Home", "Married", "Other"),
                      pooled={"Married": ("Married", "Partner")})


def strict_married_shares(spark: SparkSession, root: str, year: int = 2014) -> DataFrame:
    """Arrangement shares in ``year`` when only a head with spouse present counts as married.

    The divisor is every cohort row of the year, unknown arrangement included.
    """
    cohort = load_weighted_cohort(spark, root, columns=["year", "perwt"], married_codes=(1,),
                         year_filter=F.col("year") == year)
    per_group = cohort.groupBy("arrangement").agg(
        F.sum("perwt").alias("_weight"), F.count_if(F.col("perwt").isNull()).alias("_nulls"))
    return (share_of_total(per_group, "_weight", nulls="_nulls", name="share")
            .select("arrangement", "share"))


NOT_APPLICABLE = 9999999


def income_by_arrangement(spark: SparkSession, root: str) -> DataFrame:
    """Weighted quartiles of personal income per year and living arrangement, and the median in 2016 dollars.

    ``persons`` counts those with a stated income and a weight above 0; only
    they enter the quartiles, each of which is an income that occurs.
    """
    income, weight = F.col("inctot"), F.col("perwt")
    used = F.coalesce((income != NOT_APPLICABLE) & (weight > 0), F.lit(False))
    summed = summarise_cohort(
        read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches"), ["inctot", "perwt"],
        facets={"income": F.when(used, income)}, measures={"weight": F.sum(F.when(used, weight)), "used": F.count_if(used)})
    group = ["year", "arrangement"]
    per_income = summed.groupBy(*group, "income").agg(F.sum("weight").alias("weight"), F.sum("used").alias("used"))
    quartiles = weighted_quantiles(per_income, group, "income", "weight", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    counts = per_income.groupBy(*group).agg(F.sum("used").alias("persons")).toDF("_year", "_arrangement", "persons")
    factors = F.broadcast(price_rebase(spark, root).select(F.col("year").alias("_price_year"), "adj"))  # one row a year
    return (counts.join(quartiles, (F.col("_year") == F.col("year")) & F.col("_arrangement").eqNullSafe(F.col("arrangement")), "left")
            .join(factors, F.col("_year") == F.col("_price_year"), "left")
            .select(F.col("_year").alias("year"), F.col("_arrangement").alias("arrangement"), "persons", "q25", "median", "q75",
                    (F.col("median") * F.col("adj")).alias("median_2016")))


def home_share_change(spark: SparkSession, root: str) -> DataFrame:
    """Home share per selected year and age group, and its change since the previous selected year."""
    cohort = _by_age_group(spark, root, year_filter=_selected())
    shares = (_shares(cohort, ["year", "agegroup"], keep=("Home",))
              .select("year", "agegroup", F.col("value").alias("home_share")))
    previous = F.lag("home_share").over(Window.partitionBy("agegroup").orderBy("year"))
    return shares.withColumn("change", F.col("home_share") - previous)


def home_share_change_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Home share per selected year and state, and its change since the state's previous selected year.

    The state-level series behind a map of where living with parents grew or
    fell. The change is a lag over the aggregated shares (a few rows per
    state), partitioned by state.
    """
    cohort = load_weighted_cohort(spark, root, columns=["year", "statefip", "perwt"], year_filter=_selected())
    shares = (_shares(cohort, ["year", "statefip"], keep=("Home",))
              .select("year", "statefip", F.col("value").alias("home_share")))
    previous = F.lag("home_share").over(Window.partitionBy("statefip").orderBy("year"))
    return shares.withColumn("change", F.col("home_share") - previous)


def cohort_sample_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted cohort rows and distinct households per year and arrangement."""
    cohort = load_cohort(spark, root, columns=["serial", "year"])
    return cohort.groupBy("year", "arrangement").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_distinct("serial").cast("bigint").alias("households"))


def household_partner_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per household with cohort members: partner flag and partner count.

    Grouped straight from the distinct current cohort rows; no person row is
    joined or classified.
    """
    cohort = load_current_persons(spark, root, ["serial", "year", "related"], cohort_filter())
    return partner_flags(cohort)

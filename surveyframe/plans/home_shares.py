"""The share of young adults living with parents: how sure it is, why it changed, and what housing costs there.

All read the persons once, without looking up household
partners: whether someone lives with parents does not depend on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.functions.areas import county_key
from surveyframe.functions.estimates import significance_label
from surveyframe.functions.survey import CHILD, HEAD, SPOUSE, UNMARRIED_PARTNER, age_group, college, selected_year
from surveyframe.operators.cohort import cohort_filter, load_home_status
from surveyframe.plans.incomes import MEDIAN_INCOME
from surveyframe.plans.living import NOT_APPLICABLE
from surveyframe.sources.estimates import parsed_estimates
from surveyframe.sources.extracts import current_person_rows
from surveyframe.sources.tables import read_table

MEDIAN_RENT = "B25064_001"
# Standard errors on each side of a 90% interval.
CRITICAL_VALUE = 1.645


def _weight_at_home() -> Column:
    return F.sum(F.when(F.col("home"), F.col("perwt")).otherwise(0.0))


def home_share_significance(spark: SparkSession, root: str) -> DataFrame:
    """Home share per selected year and age group, its 90% margin of error, and whether it changed significantly.

    Households are the sampling units, since their members' answers go
    together. Persons are summed per household first (combined map-side), and
    a household's deviation is taken from its group's share, of which there
    are two a year. With one household there is no margin.
    """
    persons = load_home_status(spark, root, ["serial", "year", "age", "perwt"],
                               selected_year(F.col("year")) & F.col("perwt").isNotNull())
    group = ["year", "agegroup"]
    households = (persons.groupBy("serial", "year", age_group(F.col("age")).alias("agegroup"))
                  .agg(F.sum("perwt").alias("_weight"), _weight_at_home().alias("_home")))
    shares = (households.groupBy(*group).agg(F.sum("_weight").alias("_total"), F.sum("_home").alias("_at_home"))
              .where("_total > 0").select(*group, "_total", (F.col("_at_home") / F.col("_total")).alias("home_share")))
    deviation = F.col("_home") - F.col("home_share") * F.col("_weight")
    n = F.col("_n")
    margins = (households.join(F.broadcast(shares), group)
               .groupBy(*group, "home_share", "_total").agg(F.count("*").alias("_n"), F.sum(deviation * deviation).alias("_squares"))
               .select(*group, "home_share", F.when(n > 1, CRITICAL_VALUE * F.sqrt(n / (n - 1) * F.col("_squares")) / F.col("_total")).alias("moe")))
    order = Window.partitionBy("agegroup").orderBy("year")
    old, old_moe = F.lag("home_share").over(order), F.lag("moe").over(order)
    return margins.select(*group, "home_share", "moe", (F.col("home_share") - old).alias("change"),
                          significance_label(old, old_moe, F.col("home_share"), F.col("moe")).alias("sigs"))


def home_share_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """The change in the Home share since the previous selected year, split by cell of age group, sex and education.

    ``mix_effect`` is what a cell adds because its part of the population
    changed, ``rate_effect`` because its members live with parents more or
    less often. A cell that one of the two years lacks counts there with no
    population and the other year's rate. Both effects of all cells add up to
    the change in the whole cohort's share.
    """
    persons = load_home_status(spark, root, ["year", "age", "sex", "educ", "perwt"],
                               selected_year(F.col("year")) & F.col("perwt").isNotNull())
    cell = ["agegroup", "sex", "college"]
    cells = (persons.groupBy("year", age_group(F.col("age")).alias("agegroup"), "sex", college(F.col("educ")).alias("college"))
             .agg(F.sum("perwt").alias("_weight"), _weight_at_home().alias("_home")))
    by_year = Window.orderBy("year")
    # One row a year: its total, the year before it and the year after it.
    years = (cells.groupBy("year").agg(F.sum("_weight").alias("_total"))
             .select("year", "_total", F.lag("year").over(by_year).alias("_before"), F.lead("year").over(by_year).alias("_after")))
    found = cells.join(F.broadcast(years), "year").select(
        *cell, F.try_divide("_weight", "_total").alias("p"), F.try_divide("_home", "_weight").alias("r"), "_weight", "year", "_before", "_after")
    # Each cell is the new side of its own year's comparison and the old side of the next one's.
    sides = F.explode(F.array(F.struct(F.col("year").alias("year"), F.col("_before").alias("previous_year"), F.lit(True).alias("new")),
                              F.struct(F.col("_after").alias("year"), F.col("year").alias("previous_year"), F.lit(False).alias("new"))))
    compared = (found.withColumn("_side", sides).select(*cell, "p", "r", "_weight", "_side.*")
                .where("year is not null and previous_year is not null"))
    pair = compared.groupBy("year", "previous_year", *cell).agg(
        F.max("_weight").alias("_most"),
        *[F.max(F.when(F.col("new") == new, F.col(c))).alias(f"{name}_{c}") for new, name in ((True, "new"), (False, "old")) for c in ("p", "r")])
    new_p, old_p = F.coalesce("new_p", F.lit(0.0)), F.coalesce("old_p", F.lit(0.0))
    new_r, old_r = F.coalesce("new_r", "old_r"), F.coalesce("old_r", "new_r")
    return pair.where("_most > 0").select(
        "year", "previous_year", *cell, ((new_p - old_p) * (new_r + old_r) / 2).alias("mix_effect"),
        ((new_r - old_r) * (new_p + old_p) / 2).alias("rate_effect"))


def parents_of_adults_at_home(spark: SparkSession, root: str) -> DataFrame:
    """Per year and number of parents in the household: young adults at home, their share, and how often they earn most.

    An adult earns most if the own income is above the parents' together. Incomes that do not apply count as
    nothing; where one is unknown, the adult is left out of that column. Persons are read once. Parents are
    summed to one row per household and adults to one per household and income, so that a very large
    household is small before both meet.
    """
    persons = current_person_rows(
        read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches"),
        ["serial", "year", "age", "perwt", "relate", "related", "inctot"])
    income = F.when(F.col("inctot") == NOT_APPLICABLE, 0).otherwise(F.col("inctot"))
    is_parent = F.col("relate").isin(HEAD, SPOUSE) | (F.col("related") == UNMARRIED_PARTNER)
    parents = persons.where(is_parent).groupBy("serial", "year").agg(
        F.count("*").alias("parents"), F.sum(income).alias("_theirs"), F.count_if(F.col("inctot").isNull()).alias("_unknown"))
    adults = (persons.where(cohort_filter() & (F.col("relate") == CHILD) & F.col("perwt").isNotNull())
              .groupBy("serial", "year", income.alias("_own")).agg(F.count("*").alias("_persons"), F.sum("perwt").alias("_weight")))
    known = F.col("_own").isNotNull() & (F.coalesce("_unknown", F.lit(0)) == 0)
    earns_most = F.col("_own") > F.coalesce("_theirs", F.lit(0))
    found = (adults.join(parents, ["serial", "year"], "left").groupBy("year", F.coalesce("parents", F.lit(0)).alias("parents"))
             .agg(F.sum("_persons").alias("persons"), F.sum("_weight").alias("_weight"), F.sum(F.when(known, F.col("_weight"))).alias("_known"),
                  F.sum(F.when(known, F.when(earns_most, F.col("_weight")).otherwise(0.0))).alias("_most")))
    return found.select("year", "parents", "persons", F.try_divide("_weight", F.sum("_weight").over(Window.partitionBy("year"))).alias("share"),
                        F.try_divide("_most", "_known").alias("main_earner_share"))


def home_share_and_rent(spark: SparkSession, root: str) -> DataFrame:
    """Per county and year with a published median rent: the Home share beside rent, income and rent's part of income.

    Survey persons are summed by county before they meet the published
    five-year figures, of which only rent and median income are parsed.
    """
    persons = load_home_status(spark, root, ["year", "statefip", "countyfip", "perwt"],
                               F.col("perwt").isNotNull() & (F.col("countyfip") != 0))
    counties = (persons.groupBy("year", county_key(F.col("statefip"), F.col("countyfip")).alias("geoid"))
                .agg(F.count("*").alias("persons"), F.sum("perwt").alias("_weight"), _weight_at_home().alias("_home"))
                .where("_weight > 0"))
    published = read_table(spark, root, "area_estimates").where(F.col("variable").isin(MEDIAN_RENT, MEDIAN_INCOME) & (F.col("span") == 5))
    is_rent = F.col("variable") == MEDIAN_RENT
    costs = (parsed_estimates(published).where("level = 'county'").groupBy(F.col("vintage").alias("year"), "geoid")
             .agg(F.count_if(is_rent).alias("_rents"), F.max(F.when(is_rent, F.col("estimate"))).alias("rent"),
                  F.max(F.when(~is_rent, F.col("estimate"))).alias("income")).where("_rents > 0"))
    return counties.join(costs, ["year", "geoid"]).select(
        "year", "geoid", "persons", (F.col("_home") / F.col("_weight")).alias("home_share"), "rent", "income",
        F.try_divide(12 * F.col("rent"), F.col("income")).alias("rent_burden"))

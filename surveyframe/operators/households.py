"""Household-level operations: a household is ``(serial, year)``.

Person rows are never shuffled to build a per-household list. Household
facts are computed with grouped aggregates (combined map-side, so one very
large household does not overload a task) and, where person rows need
them, attached with an equi-join on the household key and a salt, so no
household sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.survey import CHILD, HEAD, SPOUSE, UNMARRIED_PARTNER

HOUSEHOLD = ["serial", "year"]


def partner_households(people: DataFrame, partner_code: int = UNMARRIED_PARTNER,
                       count_name: str = "partners") -> DataFrame:
    """Households with at least one unmarried partner, and how many they have."""
    return (people.where(F.col("related") == partner_code)
            .groupBy(*HOUSEHOLD).agg(F.count(F.lit(1)).alias(count_name)))


# Join keys that one household's person rows are spread over.
HOUSEHOLD_SALTS = 16


def flag_partner_households(people: DataFrame, members: DataFrame | None = None,
                            partner_code: int = UNMARRIED_PARTNER, salts: int = HOUSEHOLD_SALTS) -> DataFrame:
    """Add ``partner`` (1 if the household has an unmarried partner, else 0) and ``partners``.

    Partners are looked for among ``members`` (default: ``people`` itself).
    The partner side holds one row per household, so the join never
    multiplies person rows. It is repeated once per salt, and a person takes
    the salt its row hashes to, so a household with a large share of all
    rows is spread over ``salts`` tasks. ``salts=1`` is for ``people`` that
    already hold about one row per household.
    """
    source = people if members is None else members
    found = partner_households(source, partner_code, "_partners").toDF("_serial", "_year", "_partners")
    same = (F.col("serial") == F.col("_serial")) & (F.col("year") == F.col("_year"))
    if salts > 1:
        found = found.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        same = same & (F.pmod(F.xxhash64(*people.columns), F.lit(salts)) == F.col("_salt"))
    partners = F.coalesce(F.col("_partners"), F.lit(0)).cast("bigint")
    return people.join(found, same, "left").select(
        *people.columns, (partners > 0).cast("int").alias("partner"), partners.alias("partners"))


def household_partner_flags(people: DataFrame, partner_code: int = UNMARRIED_PARTNER) -> DataFrame:
    """One row per household with people: ``partner`` flag and ``partners`` count."""
    return (people.groupBy(*HOUSEHOLD)
            .agg(F.count_if(F.col("related") == partner_code).alias("partners"))
            .select(*HOUSEHOLD, (F.col("partners") > 0).cast("int").alias("partner"),
                    F.col("partners").cast("bigint")))


def household_rollup(people: DataFrame) -> DataFrame:
    """One row per household: size, relation counts, household weight and state."""
    relate, related = F.col("relate"), F.col("related")
    return people.groupBy(*HOUSEHOLD).agg(
        F.count_distinct("pernum").cast("bigint").alias("persons"),
        F.count_if(relate == HEAD).cast("bigint").alias("heads"),
        F.count_if(relate == SPOUSE).cast("bigint").alias("spouses"),
        F.count_if(related == UNMARRIED_PARTNER).cast("bigint").alias("partners"),
        F.count_if(relate == CHILD).cast("bigint").alias("children"),
        F.max("hhwt").alias("hhwt"),
        F.max("statefip").alias("statefip"),
    )


def household_structure_problems(people: DataFrame) -> DataFrame:
    """Households without exactly one head, or with more than one spouse."""
    counts = people.groupBy(*HOUSEHOLD).agg(
        F.count_if(F.col("relate") == HEAD).cast("bigint").alias("heads"),
        F.count_if(F.col("relate") == SPOUSE).cast("bigint").alias("spouses"),
    )
    problem = (F.when(F.col("heads") == 0, F.lit("no_head"))
               .when(F.col("heads") > 1, F.lit("many_heads"))
               .when(F.col("spouses") > 1, F.lit("many_spouses")))
    return (counts.withColumn("problem", problem)
            .where(F.col("problem").isNotNull()))

"""What bears on living with parents: a weighted logistic regression over all young adults."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.survey import college, employment_label, sex_label
from surveyframe.operators.cohort import MIN_AGE, load_home_status
from surveyframe.session import checkpoint_root

# Groups with a coefficient of their own; those left out (men, high school or less, employed) are what they are compared with.
GROUPS = {"Women": "sex", "Some college": "college", "BA+": "college", "Unemployed": "employment", "Not in labor force": "employment"}


def home_odds_model(spark: SparkSession, root: str, penalty: float = 0.00005) -> DataFrame:
    """How age, sex, education, work and the year each change the odds of living with parents, the others held equal.

    ``odds_ratio`` is per year of age over 18, or for a group against the one
    left out; years are compared with the earliest. ``penalty`` times the sum of
    squared coefficients (without the intercept's) is added to the weighted
    mean loss. ``persons`` counts the rows in the group. Without any persons,
    ``intercept``, ``age`` and the fixed groups have no odds ratio.

    Persons who are alike in all of this are summed first, so the regression
    reads a few thousand rows whatever the number of persons.
    """
    checkpoint_root(spark)
    labels = {"sex": sex_label(F.col("sex")), "college": college(F.col("educ")), "employment": employment_label(F.col("empstat"))}
    people = load_home_status(spark, root, ["year", "age", "sex", "educ", "empstat", "perwt"], F.col("perwt") > 0)
    alike = (people.select("year", "age", *[label.alias(name) for name, label in labels.items()], F.col("home").cast("double"), "perwt")
             .dropna().groupBy("year", "age", *labels, "home")
             .agg(F.sum("perwt").alias("weight"), F.count("*").alias("persons")).checkpoint())
    years = sorted(r.year for r in alike.select("year").distinct().collect())

    belongs = {**{term: F.col(column) == term for term, column in GROUPS.items()}, **{str(y): F.col("year") == y for y in years[1:]}}
    everyone = F.lit(True)
    persons = alike.agg(*[F.coalesce(F.sum(F.when(test, F.col("persons"))), F.lit(0)).alias(term)
                          for term, test in {"intercept": everyone, "age": everyone, **belongs}.items()]).first().asDict()
    odds = dict.fromkeys(persons)
    if years:
        features = array_to_vector(F.array((F.col("age") - MIN_AGE).cast("double"), *[test.cast("double") for test in belongs.values()]))
        # The regression halves its penalty.
        fitted = LogisticRegression(labelCol="home", weightCol="weight", regParam=2 * penalty, standardization=False,
                                    tol=1e-10, maxIter=500).fit(alike.withColumn("features", features))
        odds = {term: math.exp(c) for term, c in zip(persons, [fitted.intercept, *fitted.coefficients.toArray()])}
    return spark.createDataFrame([(term, odds[term], n) for term, n in persons.items()], "term string, odds_ratio double, persons bigint")

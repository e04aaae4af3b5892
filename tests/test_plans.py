"""Physical plans: filters and projections reach the scan, and no Python runs in the hot path."""

from surveyframe.plans import incomes, living, persons


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    """The formatted plan, which prints each scan's pushed filters in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_flagship_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(living.home_vs_married(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), IsNotNull(year), GreaterThanOrEqual(age,18), LessThan(age,35)" in plan
    # The census-year selection reaches every scan of the person table.
    sections = _formatted(living.home_vs_married(spark, sf001)).split("Scan parquet")[1:]
    person_scans = [s for s in sections if "person_records.parquet" in s.split("ReadSchema")[0]]
    assert len(person_scans) >= 2
    assert all("In(year, [1960,1970,1980,1990,2000,2010,2014])" in s.split("ReadSchema")[0] for s in person_scans)
    assert "hhincome" not in plan and "ingested_at" not in plan
    for python_stage in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_stage not in plan


def test_estimate_selection_reaches_scan(spark, sf001):
    plan = _plan(incomes.income_change_counts(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(span,1)" in plan
    assert "Python" not in plan


def test_distinct_households_can_use_a_sketch(spark, sf001):
    plan = _plan(persons.approx_households(spark, sf001, method="sketch"))
    assert "approx_count_distinct" in plan or "HyperLogLogPlusPlus" in plan

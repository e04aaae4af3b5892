"""Properties of the weighted analyses on the stored tables."""

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.cohort import build_cohort
from surveyframe.operators.weighted import category_shares, strict_sum
from surveyframe.plans import living
from surveyframe.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "person_records"), read_table(spark, sf001, "extract_batches")


def _as_dict(rows, *keys):
    return {tuple(r[k] for k in keys): r["value"] for r in rows}


def test_shares_sum_to_one(spark, sf001):
    per_year = {}
    for r in living.all_arrangement_shares(spark, sf001).collect():
        if r.value is not None:
            per_year[r.year] = per_year.get(r.year, 0.0) + r.value
    assert per_year and all(v == pytest.approx(1.0) for v in per_year.values())


def test_scaling_weights_changes_no_share(tables):
    persons, batches = tables
    base = build_cohort(persons, batches, columns=["year", "perwt"])
    scaled = build_cohort(persons.withColumn("perwt", F.col("perwt") * 3.5), batches, columns=["year", "perwt"])
    a = _as_dict(category_shares(base, ["year"]).collect(), "year", "arrangement")
    b = _as_dict(category_shares(scaled, ["year"]).collect(), "year", "arrangement")
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k])


def test_reaggregation_equals_direct(spark, sf001):
    totals = living.arrangement_totals(spark, sf001)
    rolled = {(r.year, r.arrangement): r.t for r in
              totals.groupBy("year", "arrangement").agg(strict_sum(F.col("total")).alias("t")).collect()}
    cohort = living.young_adult_cohort(spark, sf001)
    direct = {(r.year, r.arrangement): r.t for r in
              cohort.groupBy("year", "arrangement").agg(strict_sum(F.col("perwt")).alias("t")).collect()}
    assert rolled.keys() == direct.keys()
    for k in direct:
        assert (rolled[k] is None and direct[k] is None) or rolled[k] == pytest.approx(direct[k])


def test_partition_count_does_not_change_results(tables):
    persons, batches = tables
    one = build_cohort(persons.coalesce(1), batches, columns=["year", "perwt"])
    many = build_cohort(persons.repartition(13), batches, columns=["year", "perwt"])
    a = _as_dict(category_shares(one, ["year"]).collect(), "year", "arrangement")
    b = _as_dict(category_shares(many, ["year"]).collect(), "year", "arrangement")
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k])


def test_partner_flag_keeps_row_count(tables):
    persons, batches = tables
    from surveyframe.sources.extracts import current_person_rows
    from surveyframe.operators.cohort import cohort_filter
    plain = current_person_rows(persons, batches, ["serial", "year", "pernum"], cohort_filter()).count()
    assert build_cohort(persons, batches).count() == plain


def test_swapping_vintages_swaps_gain_and_loss(spark):
    from surveyframe.functions.estimates import significance_label
    df = spark.createDataFrame([(50000.0, 1000.0, 53000.0, 1000.0), (50000.0, 1000.0, 47000.0, 900.0)],
                               "o double, om double, n double, nm double")
    forward = [r[0] for r in df.select(significance_label(F.col("o"), F.col("om"), F.col("n"), F.col("nm"))).collect()]
    backward = [r[0] for r in df.select(significance_label(F.col("n"), F.col("nm"), F.col("o"), F.col("om"))).collect()]
    swap = {"gain": "loss", "loss": "gain"}
    assert backward == [swap[s] for s in forward]


def test_approximate_households_within_five_percent(spark, sf001):
    from surveyframe.plans import persons
    from surveyframe.sources.extracts import load_current_persons
    approx = {(r.year, r.statefip): r.households for r in persons.approx_households(spark, sf001).collect()}
    exact_df = (load_current_persons(spark, sf001, ["serial", "year", "statefip"])
                .groupBy("year", "statefip").agg(F.count_distinct("serial").alias("n")))
    exact = {(r.year, r.statefip): r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

"""The weighted cohort gives the same weight sums as the person-level cohort.

Households are made up for the test, with the awkward cases: several heads
waiting for the partner flag in one household, missing weights, unknown
relations, exact copies, partners outside the age range and one household
much larger than the rest.
"""

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.cohort import build_cohort, build_weighted_cohort
from surveyframe.operators.households import flag_partner_households
from surveyframe.operators.weighted import strict_sum
from surveyframe.sources.tables import read_table
from tests.tables import batch, numbered, person, write_tables

ROWS = [
    # (year, serial, age, relate, related, marst, perwt, sex)
    (2014, 1, 30, 1, 101, 6, 10.0, 1),      # head with a partner
    (2014, 1, 29, 11, 1114, 6, 9.0, 2),     # the partner
    (2014, 1, 31, 1, 101, 4, 8.0, 2),       # a second head in the same household
    (2014, 2, 25, 1, 101, 6, None, 1),      # waiting head with a missing weight and a partner
    (2014, 2, 26, 11, 1114, 6, 4.0, 2),
    (2014, 3, 25, 1, None, 6, 5.0, 1),      # unknown related: unknown arrangement
    (2014, 4, 25, None, 101, 6, 6.0, 1),    # unknown relate
    (2014, 5, 33, 1, 101, 1, 7.0, 1),       # married head, partner flag not needed
    (2014, 5, 34, 1, 101, 2, 3.0, 2),       # spouse absent: married unless only code 1 counts
    (2014, 6, 34, 1, 101, 6, 2.0, 1),       # partner aged 40, outside the cohort
    (2014, 6, 40, 11, 1114, 6, 2.0, 2),
    (2010, 1, 22, 1, 101, 6, 1.5, 1),       # same serial, another year, no partner
    (2010, 8, 22, 3, 301, 6, 2.5, 2),       # a child
]
# One large household: forty waiting heads of both sexes and one partner.
BIG = [(2010, 9, 20 + i % 10, 1, 101, 6, 1.0 + i, 1 + i % 2) for i in range(40)] + [(2010, 9, 24, 11, 1114, 6, 1.0, 1)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = numbered([person(y, s, a, r, rd, m, w, sex=sx) for y, s, a, r, rd, m, w, sx in ROWS + BIG])
    rows.append(dict(rows[0]))  # an exact copy of the first row
    root = write_tables(spark, str(tmp_path_factory.mktemp("weighted")), person_records=rows,
                        extract_batches=[batch(2010, 2010), batch(2014, 2014)])
    return read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches")


def _sums(df, keys):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys, "arrangement")
            .agg(strict_sum(F.col("perwt")).alias("w")).collect()}


@pytest.mark.parametrize("options", [
    {}, {"married_codes": (1,)}, {"split_partners": True}, {"partner_scope": "household"},
    {"year_filter": 2010},
])
@pytest.mark.parametrize("facets", [["year"], ["year", "sex"], ["year", "age"]])
def test_weighted_sums_match_person_level(spark, tables, options, facets):
    persons, batches = tables
    columns = [*facets, "perwt"]
    if "year_filter" in options:
        options = {"year_filter": F.col("year") == options["year_filter"]}
    expected = _sums(build_cohort(persons, batches, columns=columns, **options), facets)
    got = _sums(build_weighted_cohort(persons, batches, columns=columns, **options), facets)
    assert got.keys() == expected.keys()
    for key, weight in expected.items():
        assert (got[key] is None) == (weight is None), key
        if weight is not None:
            assert got[key] == pytest.approx(weight), key


def test_large_household_is_one_group_per_value(spark, tables):
    persons, batches = tables
    weighted = build_weighted_cohort(persons, batches, columns=["year", "sex", "perwt"],
                                     year_filter=F.col("year") == 2010)
    # 43 person rows in 2010: the partner and the child are settled groups; the
    # waiting heads form one group per household and sex (one, and two for the large one).
    assert weighted.count() == 5
    married = {r.sex: r.w for r in weighted.where("arrangement = 'Married'")
               .groupBy("sex").agg(F.sum("perwt").alias("w")).collect()}
    assert married == {1: pytest.approx(1.0 + sum(1.0 + i for i in range(0, 40, 2))),
                       2: pytest.approx(sum(1.0 + i for i in range(1, 40, 2)))}


def test_serial_cannot_be_kept(spark, tables):
    with pytest.raises(ValueError):
        build_weighted_cohort(*tables, columns=["serial", "year", "perwt"])


def test_large_household_rows_get_the_same_flags(spark, tables):
    persons, _ = tables
    people = persons.select("serial", "year", "pernum", "related").dropDuplicates()
    # The forty-one members of one household are spread over the salts.
    spread = sorted(tuple(r) for r in flag_partner_households(people).collect())
    direct = sorted(tuple(r) for r in flag_partner_households(people, salts=1).collect())
    assert spread == direct
    assert {r[-2] for r in spread if r[0] == 9} == {1}

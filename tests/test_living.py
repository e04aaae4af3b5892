"""Living-arrangement rules and shares on hand-worked households."""

import pytest

from surveyframe.plans import living
from tests.tables import batch, numbered, person, write_tables

# (year, serial, age, relate, related, marst, perwt) -> expected arrangement; None means dropped.
HOUSEHOLDS = [
    ((2014, 1, 25, 3, 301, 1, 10.0), "Home"),      # a child of the head, even when married
    ((2014, 2, 30, 1, 101, 1, 20.0), "Married"),   # married head
    ((2014, 2, 29, 2, 201, 1, 20.0), "Married"),   # spouse
    ((2014, 3, 24, 1, 101, 6, 5.0), "Married"),    # head with an unmarried partner
    ((2014, 3, 18, 11, 1114, 6, 5.0), "Married"),  # partner at the lower age limit
    ((2014, 3, 22, 11, 1114, 6, 5.0), "Married"),  # a second partner
    ((2014, 4, 34, 1, 101, 6, 15.0), "Alone"),     # the partner is outside the age range
    ((2014, 4, 35, 11, 1114, 6, 15.0), None),      # upper age limit
    ((2014, 5, 28, 1, 101, 2, 12.0), "Married"),   # spouse absent still counts as married
    ((2014, 6, 27, 11, 1115, 6, 8.0), "Other"),    # no rule matches
    ((2010, 3, 25, 1, 101, None, 7.0), "Alone"),   # serial reused in another year; unknown marst
    ((2010, 7, 25, None, 1115, 6, 3.0), "unknown"),  # unknown relate: null arrangement
    ((1950, 1, 25, 3, 301, 6, 9.0), None),         # before 1960
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("households"))
    people = numbered([person(*values) for values, _ in HOUSEHOLDS])
    return write_tables(spark, folder, person_records=people,
                        extract_batches=[batch(1950, 1950), batch(2010, 2010), batch(2014, 2014)])


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_each_rule(spark, root):
    got = _by(living.young_adult_cohort(spark, root).collect(), "year", "serial", "age")
    for (year, serial, age, *_), expected in HOUSEHOLDS:
        if expected is None:
            assert (year, serial, age) not in got
        elif expected == "unknown":
            assert got[(year, serial, age)]["arrangement"] is None
        else:
            assert got[(year, serial, age)]["arrangement"] == expected, (year, serial, age)


def test_partner_flag_does_not_multiply_rows(spark, root):
    cohort = living.young_adult_cohort(spark, root)
    assert cohort.count() == 11
    flags = _by(living.household_partner_flags(spark, root).collect(), "year", "serial")
    assert flags[(2014, 3)]["partners"] == 2 and flags[(2014, 3)]["partner"] == 1
    assert flags[(2014, 4)]["partner"] == 0


def test_all_shares_2014(spark, root):
    got = _by(living.all_arrangement_shares(spark, root).collect(), "year", "arrangement")
    assert got[(2014, "Home")]["value"] == pytest.approx(0.10)
    assert got[(2014, "Married")]["value"] == pytest.approx(0.67)
    assert got[(2014, "Alone")]["value"] == pytest.approx(0.15)
    assert got[(2014, "Other")]["value"] == pytest.approx(0.08)
    # 2010 lacks Home, Married and Other, so every share of the year is unknown.
    assert all(got[(2010, a)]["value"] is None for a in ("Home", "Married", "Alone", "Other"))


def test_fanout_counts_members_once_per_partner(spark, root):
    got = _by(living.home_vs_married_fanout(spark, root).collect(), "year", "arrangement")
    assert got[(2014, "Married")]["value"] == pytest.approx(82 / 115)


def test_any_age_partner(spark, root):
    got = _by(living.home_vs_married_any_age_partner(spark, root).collect(), "year", "arrangement")
    # The 34-year-old head becomes Married, so no one is Alone and the shares are unknown.
    assert got[(2014, "Married")]["value"] is None


def test_strict_married(spark, root):
    got = _by(living.strict_married_shares(spark, root).collect(), "arrangement")
    assert got[("Married",)]["share"] == pytest.approx(0.55)
    assert got[("Alone",)]["share"] == pytest.approx(0.27)
    assert sum(r["share"] for r in got.values()) == pytest.approx(1.0)


def test_unknown_arrangement_makes_the_home_rate_unknown(spark, root, tmp_path):
    got = _by(living.home_rate_at_25(spark, root).collect(), "year")
    assert got[(2014,)]["home_rate"] == pytest.approx(10 / 10)
    assert got[(2010,)]["home_rate"] is None  # one person's relation to the head is missing
    # A missing detailed relation matters only where the relation and marital status do not settle the arrangement.
    people = numbered([person(2001, 1, 25, 3, None, 6, 1.0), person(2001, 2, 25, 1, None, 1, 3.0),
                       person(2002, 1, 25, 3, 301, 6, 1.0), person(2002, 2, 25, 1, None, 6, 0.0)])
    other = write_tables(spark, str(tmp_path), person_records=people, extract_batches=[batch(2001, 2001), batch(2002, 2002)])
    rates = {r.year: r.home_rate for r in living.home_rate_at_25(spark, other).collect()}
    assert rates == {2001: 0.25, 2002: None}


def test_unknown_employment_and_sex_are_groups(spark, tmp_path):
    kinds = [(3, 301), (2, 201), (1, 101), (12, 1260)]  # Home, Married, Alone, Other
    people = numbered([person(2014, 10 * i + k, 20, relate, related, 6, 1.0 + k, empstat=empstat, sex=sex)
                       for i, (empstat, sex) in enumerate([(3, 1), (None, 2), (0, 2), (1, None)])
                       for k, (relate, related) in enumerate(kinds)])
    root = write_tables(spark, str(tmp_path), person_records=people, extract_batches=[batch(2014, 2014)])
    got = {(r.employment, r.sex, r.arrangement): r.value for r in living.younger_by_employment(spark, root).collect()}
    groups = {("Not in labor force", "Men"), (None, "Women"), ("Employed", None)}
    assert got == {(*g, a): share for g in groups for a, share in (("Home", 0.1), ("Married", 0.2))}


def test_pooled_partner_shares(spark, root):
    got = _by(living.pooled_partner_shares(spark, root).collect(), "year")
    row = got[(2014,)]
    assert row["Married"] == pytest.approx(0.67)
    assert row["Head"] == pytest.approx(0.15)
    assert row["Home"] + row["Married"] + row["Head"] + row["Other"] == pytest.approx(1.0)


def test_ordered_totals(spark, root):
    rows = sorted(living.arrangement_totals_ordered(spark, root).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["year"] == 2014 and rows[-1]["arrangement"] == "Other"
    first_2010 = [r for r in rows if r["year"] == 2010]
    assert first_2010[-1]["arrangement"] is None


def test_missing_weight_makes_sums_unknown(spark, tmp_path):
    people = numbered([person(2014, 1, 25, 3, 301, 1, None), person(2014, 2, 30, 1, 101, 1, 5.0),
                       person(2014, 3, 30, 1, 101, 6, 5.0), person(2014, 4, 30, 12, 1260, 6, 5.0)])
    root = write_tables(spark, str(tmp_path), person_records=people, extract_batches=[batch(2014, 2014)])
    assert all(r["value"] is None for r in living.home_vs_married(spark, root).collect())
    assert living.home_rate_at_25(spark, root).collect()[0]["home_rate"] is None

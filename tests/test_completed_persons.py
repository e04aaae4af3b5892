"""Filling answers from donors, raking household weights, the odds model and map files, against plain restatements."""

import json
import math
import os
from collections import defaultdict
from operator import itemgetter

import numpy as np
import pytest

from surveyframe.operators.donors import ANSWERS, fill_from_donors
from surveyframe.plans import brackets, living, maps, odds, persons, weights
from surveyframe.sources.shapes import coordinates, geojson_geometry
from tests.tables import batch, person, write_tables

# Five persons alike but for their answers; all made up for the test.
ALIKE = dict(year=2010, age=30, relate=1, related=101, perwt=1.0, pernum=1)


def _filled(spark, rows, **options):
    people = spark.createDataFrame(
        [(r["serial"], r["year"], r["pernum"], *[r[c] for c in ("age", "sex", "educ", "empstat", "inctot", "marst", "uhrswork", "wkswork2")])
         for r in rows],
        "serial long, year int, pernum int, age int, sex int, educ int, empstat int, inctot long, marst int, uhrswork int, wkswork2 int")
    return {r.serial: r for r in fill_from_donors(people, **options).collect()}


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_answers_come_from_the_nearest_donor_before(spark, block):
    rows = [
        person(serial=1, marst=None, inctot=5, **ALIKE),                      # no donor before: the first after
        person(serial=3, marst=1, inctot=100, **ALIKE),
        person(serial=5, marst=2, inctot=200, empstat=2, **ALIKE),
        person(serial=6, marst=None, inctot=None, **ALIKE),                   # same employment status only
        person(serial=8, marst=6, inctot=7, educ=99, empstat=None, **ALIKE),  # unknown status: any donor will do
        person(serial=9, marst=6, inctot=9999999, **{**ALIKE, "age": 31}),
        person(serial=10, marst=None, inctot=1, **{**ALIKE, "age": None}),
        person(serial=11, marst=4, inctot=1, **{**ALIKE, "age": None}),
        person(serial=12, marst=None, inctot=1, sex=2, **ALIKE),
    ]
    for r in rows:
        r.setdefault("sex", 1)
    got = _filled(spark, rows, block=block)
    assert len(got) == len(rows)
    assert (got[1].marst, got[1].inctot, got[1].filled, got[1].donor_serial) == (1, 5, ["marst"], 3)
    assert (got[6].marst, got[6].inctot, got[6].filled, got[6].donor_serial) == (1, 100, ["inctot", "marst"], 3)
    assert (got[8].educ, got[8].empstat, got[8].marst, got[8].filled, got[8].donor_serial) == (7, 2, 6, ["educ", "empstat"], 5)
    for serial in (3, 5, 9, 10, 11, 12):
        assert (got[serial].filled, got[serial].donor_serial, got[serial].donor_pernum) == ([], None, None)
    assert got[10].marst is None and got[12].marst is None


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_last_donors_may_come_from_rows_with_copies(spark, block):
    rows = [person(serial=n, sex=1, marst=n % 4 or None, inctot=n, empstat=n % 3 or None, **ALIKE) for n in range(1, 30)]
    people = spark.createDataFrame([tuple(r[c] for c in ("serial", "year", "pernum", "age", "sex", *ANSWERS)) for r in rows],
                                   "serial long, year int, pernum int, age int, sex int, educ int, empstat int, inctot long, "
                                   "marst int, uhrswork int, wkswork2 int")
    got = fill_from_donors(people, block=block, source=people.union(people))
    assert sorted(got.collect(), key=itemgetter(0)) == sorted(fill_from_donors(people).collect(), key=itemgetter(0))
    # Whole rows are dealt out once, and never once more for each employment status they may serve.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1


def test_rows_are_sorted_before_offers_widen_them(spark):
    people = spark.createDataFrame([], "serial long, year int, pernum int, age int, sex int, educ int, empstat int, inctot long, "
                                       "marst int, uhrswork int, wkswork2 int")
    plan = fill_from_donors(people)._jdf.queryExecution().executedPlan().toString().splitlines()
    inputs = [below for line, below in zip(plan, plan[1:]) if "- Sort [" in line]
    assert len(inputs) > 3 and not [line for line in inputs if "struct(serial" in line]


def test_completed_persons_are_stored_with_all_columns(spark, sf0001):
    name = f"completed_{os.getpid()}"
    rows = persons.missing_answer_imputation(spark, sf0001, table=name)
    stored = spark.table(name)
    current = persons.person_batch_ingest(spark, sf0001)
    assert set(stored.columns) == {*current.columns, "filled", "donor_serial", "donor_pernum"}
    assert rows.count() == stored.count() == current.count()


def test_raked_weights_equal_a_household_by_household_version(spark, sf001):
    published = defaultdict(lambda: [0.0] * 16)
    for r in brackets.load_brackets(spark, sf001).where("geography.tract is null and span = 5").collect():
        if r.estimates and len(r.estimates) == 17 and None not in r.estimates[1:]:
            key = r.endyear, r.geography.state
            published[key] = [a + b for a, b in zip(published[key], r.estimates[1:])]
    heads = [r for r in persons.person_batch_ingest(spark, sf001).where("relate = 1 and hhwt > 0 and hhincome <> 9999999").collect()
             if (r.year, r.statefip) in published]
    weight = {(r.year, r.serial, r.pernum): r.hhwt for r in heads}
    place = {(r.year, r.serial, r.pernum): max([0, *[i for i, low in enumerate(brackets.BRACKET_STARTS) if r.hhincome >= low]]) for r in heads}
    state = {(r.year, r.serial, r.pernum): r.statefip for r in heads}
    taking_part = {(k[0], s) for k, s in state.items()}
    by_bracket = defaultdict(float)
    for year, s in taking_part:
        for i, n in enumerate(published[year, s]):
            by_bracket[year, i] += n
    for _ in range(20):
        for group, target in ((state, lambda k, g: sum(published[k, g])), (place, lambda k, g: by_bracket[k, g])):
            sums = defaultdict(float)
            for k, w in weight.items():
                sums[k[0], group[k]] += w
            weight = {k: w * target(k[0], group[k]) / sums[k[0], group[k]] if sums[k[0], group[k]] else w for k, w in weight.items()}
    got = weights.household_weight_raking(spark, sf001).collect()
    assert len(got) == len(weight) > 0
    for r in got:
        key = r.year, r.serial, r.pernum
        assert (r.statefip, r.bracket) == (state[key], place[key] + 2)
        assert r.weight == pytest.approx(weight[key], rel=1e-9)


def test_odds_equal_newton_steps_over_single_persons(spark, sf001):
    college = {**dict.fromkeys(range(1, 7), "HS or less"), **dict.fromkeys(range(7, 10), "Some college"), 10: "BA+", 11: "BA+"}
    work = {1: "Employed", 2: "Unemployed", 3: "Not in labor force"}
    people = [r for r in living.young_adult_cohort(spark, sf001).collect()
              if r.perwt and r.perwt > 0 and r.arrangement and r.sex in (1, 2) and r.empstat in work and r.educ in college]
    years = sorted({r.year for r in people})
    terms = ["intercept", "age", "Women", "Some college", "BA+", "Unemployed", "Not in labor force", *map(str, years[1:])]
    x = np.array([[1, r.age - 18, *[t in ("Women" if r.sex == 2 else "", college[r.educ], work[r.empstat], str(r.year)) for t in terms[2:]]]
                  for r in people], dtype=float)
    home, weight = np.array([r.arrangement == "Home" for r in people]), np.array([r.perwt for r in people])
    weight /= weight.sum()
    penalty = np.full(len(terms), 0.0001)
    penalty[0] = 0
    beta = np.zeros(len(terms))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(penalty), x.T @ (weight * (p - home)) + penalty * beta)
    got = {r.term: r for r in odds.home_odds_model(spark, sf001).collect()}
    assert list(got) == terms
    for i, term in enumerate(terms):
        assert got[term].odds_ratio == pytest.approx(math.exp(beta[i]), rel=1e-3), term
        assert got[term].persons == (len(people) if i < 2 else x[:, i].sum())


def test_odds_of_nobody_are_unknown(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), person_records=[person(serial=1, marst=6, **{**ALIKE, "age": 70})], extract_batches=[batch(2010, 2010)])
    rows = odds.home_odds_model(spark, root).collect()
    assert len(rows) == 7 and all((r.odds_ratio, r.persons) == (None, 0) for r in rows)


def test_state_maps_read_back(spark, sf001, tmp_path):
    out = str(tmp_path / "maps")
    got = {r.statefp: r for r in maps.state_map_files(spark, sf001, output_path=out).collect()}
    maps.state_map_files(spark, sf001, output_path=out)
    change = {r.geoid: r for r in maps.income_change_by_area(spark, sf001).collect()}
    share = {r.geoid: r.share for r in brackets.bracket_share(spark, sf001).where("endyear = 2015 and span = 5").collect()}
    names = {r.geoid: r.name for r in spark.read.parquet(f"{sf001}/area_shapes.parquet").collect()}
    seen = []
    for statefp, row in got.items():
        files = [f for f in os.listdir(f"{out}/statefp={statefp}") if f.startswith("part-")]
        assert len(files) == 1
        with open(f"{out}/statefp={statefp}/{files[0]}", encoding="utf-8") as file:
            features = json.load(file)["features"]
        assert features == json.loads(row.geojson)["features"]
        points = []
        for f in features:
            p, geoid = f["properties"], f["properties"]["geoid"]
            assert (p["name"], p["change"], p["share"]) == (names[geoid], change[geoid].value, share.get(geoid))
            text = change[geoid].geometry
            ring = [[float(v) for v in point.split()] for point in text[text.rindex("(") + 1:text.index(")")].split(",")]
            assert f["geometry"] == {"type": "Polygon", "coordinates": [ring]}
            points += ring
        ids = [f["properties"]["geoid"] for f in features]
        assert ids == sorted(ids) and row.counties == len(ids)
        assert row.with_change == sum(f["properties"]["change"] is not None for f in features)
        assert row.with_share == sum(f["properties"]["share"] is not None for f in features)
        assert (row.west, row.south) == tuple(map(min, zip(*points))) and (row.east, row.north) == tuple(map(max, zip(*points)))
        seen += ids
    assert sorted(seen) == sorted(names)


def test_holes_and_parts_are_kept_in_map_geometry(spark):
    rows = spark.createDataFrame([("POLYGON ((0 0, 4 0, 4 -4.5, 0 0), (1 1, 2 1, 1 1))",),
                                  ("MULTIPOLYGON(((0 0,1 0,0 0)),((5 5,6 5,5 5)))",), ("POINT (1 2)",), (None,)], "g string")
    got = [json.loads(r[0]) for r in rows.select(geojson_geometry(rows.g)).collect()]
    assert got == [{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, -4.5], [0, 0]], [[1, 1], [2, 1], [1, 1]]]},
                   {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [0, 0]]], [[[5, 5], [6, 5], [5, 5]]]]}, None, None]
    assert rows.select(coordinates(rows.g, 2)).first()[0] == [0, 0, -4.5, 0, 1, 1, 1]

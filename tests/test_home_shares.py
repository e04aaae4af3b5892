"""Hand-worked cases of the chart book, incomes by arrangement, and the analyses of the share living with parents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.ranks import rank_with_margins
from surveyframe.operators.weighted import weighted_quantiles
from surveyframe.plans import catalog, charts, home_shares, living, maps, persons
from surveyframe.sources.files import register_tables
from surveyframe.sources.sinks import reuse, save_new_table
from tests.tables import T0, batch, numbered, person, write_tables

HOME, ALONE, OTHER = (3, 301, 6), (1, 101, 6), (12, 1260, 6)


@pytest.fixture
def name(request):
    return f"{request.node.name}_{dt.datetime.now():%H%M%S%f}".replace("[", "_").replace("]", "")


def test_taken_table_name_leaves_the_table_unchanged(spark, sf0001, name):
    save_new_table(spark.range(3), name)
    with pytest.raises(Exception, match="(?i)exists"):
        save_new_table(spark.range(5), name)
    with pytest.raises(ValueError, match="exists"):
        charts.arrangement_chart_book(spark, sf0001, table=name)
    assert spark.table(name).count() == 3
    assert not spark.catalog.tableExists(f"{name}_cells")


def test_chart_book_equals_single_analyses(spark, sf001, name):
    book = reuse(charts.arrangement_chart_book(spark, sf001, table=name))
    assert spark.table(name).count() == persons.person_batch_ingest(spark, sf001).count()
    assert book.columns == charts.CHART_COLUMNS
    assert book.select("chart").distinct().count() == 10
    for chart in ("home_vs_married", "home_vs_married_by_age", "all_arrangement_shares", "home_vs_married_by_sex",
                  "older_by_education", "younger_by_employment", "home_vs_married_by_job", "home_rate_at_25_by_sex"):
        single = getattr(living, chart)(spark, sf001)
        if "home_rate" in single.columns:
            single = single.select("year", "sex", F.lit("Home").alias("arrangement"), F.col("home_rate").alias("value"))
        got = {tuple(map(str, r[:-1])): r.value for r in book.where(F.col("chart") == chart).select(*single.columns).collect()}
        assert got == {tuple(map(str, r[:-1])): pytest.approx(r.value) for r in single.collect()}, chart
    book.unpersist()


def test_unreadable_education_counts_as_missing(spark, name):
    people = spark.createDataFrame(
        [(2014, i, i, 30, 1, relate, related, marst, educ, 1, 6, 40, 1.0) for educ in ("10", "n/a", None)
         for i, (relate, related, marst) in enumerate([HOME, (2, 201, 1), ALONE, OTHER])],
        "year int, serial long, pernum int, age int, sex int, relate int, related int, marst int, educ string, "
        "empstat int, wkswork2 int, uhrswork int, perwt double")
    cells, totals = charts.store_summaries(people, name)
    assert {r.college: r.total for r in cells.groupBy("college").agg(F.sum("total").alias("total")).collect()} == {"BA+": 4.0, None: 8.0}
    assert sorted(tuple(r) for r in totals.select("arrangement", "total").collect()) == [
        ("Alone", 3.0), ("Home", 3.0), ("Married", 3.0), ("Other", 3.0)]
    rows = charts.charts(cells, totals).where("chart = 'older_by_education'").collect()
    assert [(r.college, r.arrangement, r.value) for r in rows] == [("BA+", "Home", 0.25), ("BA+", "Married", 0.25)]


def test_stored_tables_are_open_to_sql(spark, sf0001):
    assert "person_records" in register_tables(spark, sf0001)
    heads = spark.sql("SELECT year, perwt FROM person_records WHERE relate = 1").where("year = 2014")
    assert heads.count() == spark.read.parquet(f"{sf0001}/person_records.parquet").where("relate = 1 and year = 2014").count()


def test_weighted_quantiles_on_many_values(spark):
    rows = [(g, v * 37 - 5000, float(1 + (v * 7 + g) % 5)) for g in (1, 2) for v in range(700)]
    rows += [(None, 4, 0.1)] * 10 + [(None, 5, 0.1)] * 10 + [(1, None, 9.0), (2, 1, None), (2, 1, 0.0)]
    df = spark.createDataFrame(rows, "g int, v long, w double")
    shares = {"a": 0.25, "b": 0.5, "c": 1.0}
    for width in (4096, 10, 10 ** 9):
        got = {r.g: (r.a, r.b, r.c) for r in weighted_quantiles(df, ["g"], "v", "w", shares, width).collect()}
        assert got[None] == (4, 4, 5)  # half the weight, summed from tenths, lies at 4
        for g in (1, 2):
            own = sorted((v, w) for k, v, w in rows if k == g and v is not None and w)
            total = sum(w for _, w in own)
            expected = tuple(next(v for i, (v, _) in enumerate(own) if sum(w for _, w in own[:i + 1]) >= s * total) for s in shares.values())
            assert got[g] == expected


def test_income_by_arrangement(spark, tmp_path):
    def home(serial, income, weight):
        return person(2014, serial, 20, *HOME, weight, inctot=income)

    people = numbered([home(1, -500, 1.0), home(2, 100, 1.0), home(3, 7000, 2.0), home(4, 9999999, 50.0), home(5, None, 50.0),
                       home(6, 1, None), home(7, 1, 0.0), person(2014, 8, 30, *ALONE, 5.0), person(2014, 9, 30, None, 1, 6, 5.0, inctot=3)])
    prices = [{"year": 2014, "cpi_rs": 200.0, "preliminary": False}, {"year": 2016, "cpi_rs": 300.0, "preliminary": False}]
    root = write_tables(spark, str(tmp_path), person_records=people, extract_batches=[batch(2014, 2014)], price_index=prices)
    got = {r.arrangement: tuple(r)[2:] for r in living.income_by_arrangement(spark, root).collect()}
    assert got == {"Home": (3, -500, 100, 7000, 150.0), "Alone": (0, None, None, None, None), None: (1, 3, 3, 3, 4.5)}


@pytest.fixture(scope="module")
def two_years(spark, tmp_path_factory):
    rows = [(2000, 1, 20, HOME, 1.0), (2000, 1, 21, HOME, 1.0), (2000, 2, 22, ALONE, 2.0), (2000, 3, 30, HOME, 4.0), (2000, 4, 20, HOME, None),
            (2010, 1, 20, HOME, 3.0), (2010, 2, 22, ALONE, 1.0), (2010, 5, 23, (None, 1, 6), 9.0)]
    people = numbered([person(y, s, a, *who, w, countyfip=c) for c, (y, s, a, who, w) in zip((1, 1, 1, 0, 1, 3, 3, 3), rows)])
    people += [dict(people[0], perwt=people[0]["perwt"])]  # an exact copy
    published = [(f"0500000US06{county}", year, span, variable, value) for county, year, span, variable, value in [
        ("001", 2000, 5, "B25064_001", "1,000"), ("001", 2000, 5, "B19013_001", "48000"), ("003", 2010, 5, "B25064_001", "N"),
        ("003", 2010, 1, "B25064_001", "5"), ("009", 2010, 5, "B25064_001", "700")]]
    estimates = [{"geo_id": g, "geoid2": g[-5:], "display_label": "A County", "vintage": y, "span": s, "variable": v, "estimate": e,
                  "moe": "1", "released_at": T0} for g, y, s, v, e in published]
    return write_tables(spark, str(tmp_path_factory.mktemp("two")), person_records=people,
                        extract_batches=[batch(2000, 2000), batch(2010, 2010)], area_estimates=estimates)


def test_margin_of_the_home_share(spark, two_years):
    got = {(r.year, r.agegroup): tuple(r)[2:] for r in home_shares.home_share_significance(spark, two_years).collect()}
    # 2000: households with weights (2 at home of 2) and (0 of 2): share 0.5, deviations +1 and -1, so 1.645 * sqrt(2 * 2) / 4.
    assert got[2000, "Younger"] == (0.5, pytest.approx(1.645 * 2 / 4), None, None)
    # 2010: 3 of 3 and 0 of 1: share 0.75, deviations 0.75 and -0.75.
    assert got[2010, "Younger"] == (0.75, pytest.approx(1.645 * (2 * 2 * 0.75 ** 2) ** 0.5 / 4), 0.25, "no sig change")
    assert got[2000, "Older"] == (1.0, None, None, None)  # one household


def test_effects_add_up_to_the_change(spark, two_years):
    rows = home_shares.home_share_decomposition(spark, two_years).collect()
    got = {r.agegroup: (r.year, r.previous_year, r.mix_effect, r.rate_effect) for r in rows}
    # 2000: younger 4 of 8, half of them at home; older 4 of 8, all at home. 2010: younger only, three quarters at home.
    assert got == {"Younger": (2010, 2000, pytest.approx(0.5 * 1.25 / 2), pytest.approx(0.25 * 1.5 / 2)),
                   "Older": (2010, 2000, pytest.approx(-0.5), pytest.approx(0.0))}
    assert sum(r.mix_effect + r.rate_effect for r in rows) == pytest.approx(0.75 - 0.75)


def test_scaled_weights_change_nothing(spark, two_years, tmp_path):
    people = spark.read.parquet(f"{two_years}/person_records.parquet").withColumn("perwt", F.col("perwt") * 8)
    people.write.parquet(str(tmp_path / "person_records.parquet"))
    spark.read.parquet(f"{two_years}/extract_batches.parquet").write.parquet(str(tmp_path / "extract_batches.parquet"))
    for analysis in (home_shares.home_share_significance, home_shares.home_share_decomposition):
        assert sorted(map(str, analysis(spark, str(tmp_path)).collect())) == sorted(map(str, analysis(spark, two_years).collect()))


def test_parents_of_adults_at_home(spark, tmp_path):
    head, spouse = (1, 101, 1), (2, 201, 1)
    people = numbered([
        # Two parents with 30 and nothing: one of the two adults earns more, and the third's income is unknown.
        person(2014, 1, 50, *head, 1.0, inctot=30), person(2014, 1, 49, *spouse, 1.0, inctot=9999999),
        person(2014, 1, 20, *HOME, 1.0, inctot=31), person(2014, 1, 22, *HOME, 3.0, inctot=30), person(2014, 1, 24, *HOME, 2.0),
        # One parent, whose income is unknown; no parent, where any income is more; a child too young.
        person(2014, 2, 50, *head, 1.0), person(2014, 2, 20, *HOME, 1.0, inctot=5),
        person(2014, 3, 20, *HOME, 1.0, inctot=1), person(2014, 3, 17, *HOME, 9.0, inctot=1)])
    root = write_tables(spark, str(tmp_path), person_records=people, extract_batches=[batch(2014, 2014)])
    got = {r.parents: tuple(r)[2:] for r in home_shares.parents_of_adults_at_home(spark, root).collect()}
    assert got == {2: (3, 0.75, 0.25), 1: (1, 0.125, None), 0: (1, 0.125, 1.0)}


@pytest.mark.parametrize("width", [1, 7, 4096])
def test_ranks_with_margins(spark, width):
    rows = [("x", i, float(i * 37 % 50), None if i % 9 == 0 else float(i % 7) - (i % 11 == 0) * 9) for i in range(60)]
    rows += [("y", 1, 5.0, 1.0), ("y", 2, 3.0, 1.0), ("y", 3, 2.9, 0.0), ("y", 4, None, 1.0)]
    ranked = rank_with_margins(spark.createDataFrame(rows, "g string, id int, v double, m double"), ["g"], "id", "v", "m", width)
    got = {(r.g, r.id): (r.areas, r["rank"], r.best_rank, r.worst_rank) for r in ranked.collect()}
    known = [r for r in rows if r[2] is not None]
    surely = lambda a, b: None not in (a[3], b[3]) and a[1] != b[1] and a[2] - a[3] > b[2] + b[3]
    for row in known:
        group = [r for r in known if r[0] == row[0]]
        assert got.pop(row[:2]) == (len(group), 1 + sum(r[2] > row[2] for r in group), 1 + sum(surely(r, row) for r in group),
                                    len(group) - sum(surely(row, r) for r in group))
    assert not got


def test_home_share_beside_rent(spark, two_years):
    got = {(r.year, r.geoid): tuple(r)[2:] for r in home_shares.home_share_and_rent(spark, two_years).collect()}
    assert got == {(2000, "06001"): (3, 0.5, 1000.0, 48000.0, 0.25), (2010, "06003"): (2, 0.75, None, None, None)}


def test_resend_changes(spark, tmp_path):
    day = dt.timedelta(days=1)
    batches = [batch(1, 2014, "a", T0), batch(2, 2014, "a", T0), batch(3, 2014, "a", T0 + day), batch(4, 2014, "a", T0 + 2 * day),
               batch(5, 2014, "b", T0), batch(6, 2014, "b", T0 + day), batch(7, 2014, "c", T0)]

    def row(batch_id, serial, weight=1.0, **other):
        return person(2014, serial, 20, *HOME, weight, pernum=1, batch_id=batch_id, **other)

    people = [row(1, 90), row(2, 10), row(2, 11), row(2, 12, None), row(2, 13), row(2, 13),
              row(3, 10), row(3, 11, 2.0, ingested_at=T0 + 5 * day), row(3, 12, None), row(3, 14, 3.0),
              row(5, 20), row(6, 20, ingested_at=T0 + day), row(7, 1)]
    people[7]["marst"] = None
    root = write_tables(spark, str(tmp_path), person_records=people, extract_batches=batches)
    got = {(r.batch_id, r.serial): tuple(r)[1:2] + tuple(r)[5:] for r in persons.resend_change_log(spark, root).collect()}
    assert got == {(3, 11): (2, "changed", ["marst", "perwt"], 1.0, 2.0), (3, 13): (2, "removed", [], 1.0, None),
                   (3, 14): (2, "added", [], None, 3.0),
                   # The last delivery of the file is empty, so it removes everyone.
                   (4, 10): (3, "removed", [], 1.0, None), (4, 11): (3, "removed", [], 2.0, None),
                   (4, 12): (3, "removed", [], None, None), (4, 14): (3, "removed", [], 3.0, None)}


def test_variables_across_vintages(spark, tmp_path):
    concepts = {"A": ["Median  household income", "MEDIAN HOUSEHOLD INCOME "], "B": ["median household income", "Income"],
                "C": ["Median Household Income", None], "D": ["Median income of a household", "Household"], "E": ["Median\tHousehold\nIncome"]}
    rows = [{"name": n, "label": "Estimate" if n != "C" else f"Estimate {i}", "concept": c, "vintage": 2015 + i, "group_id": "g", "value_type": "int"}
            for n, found in concepts.items() for i, c in enumerate(found)]
    root = write_tables(spark, str(tmp_path), variable_catalog=rows)
    got = {r.name: tuple(r)[1:] for r in catalog.variable_vintage_crosswalk(spark, root).collect()}
    assert got == {"A": ([2015, 2016], [], 1, 1, True), "B": ([2015, 2016], [], 1, 2, False),
                   "C": ([2015, 2016], [], 2, 1, False), "E": ([2015], [2016], 1, 1, False)}
    assert {r.name for r in catalog.variable_vintage_crosswalk(spark, root, "^Household$").collect()} == {"D"}


def test_state_layer(spark, tmp_path):
    kinds = [HOME, (2, 201, 1), ALONE, OTHER]
    people = numbered([person(year, 10 * state + i, 20, *who, weight if i == 0 else 1.0, statefip=state)
                       for year, state, weight in ((2000, 1, 1.0), (2010, 1, 7.0), (2010, 9, 1.0), (2012, 2, 1.0)) for i, who in enumerate(kinds)])
    shapes = [{"statefip": s, "statefp": f"{s:02d}", "name": n, "geometry": f"POLYGON({s})", "aland": 1, "awater": 0} for s, n in ((1, "Añ"), (2, "Bee"))]
    root = write_tables(spark, str(tmp_path), person_records=people, state_shapes=shapes,
                        extract_batches=[batch(y, y) for y in (2000, 2010, 2012)])
    got = {(r.statefip, r.year): r for r in maps.arrangement_by_state_layer(spark, root).collect()}
    assert set(got) == {(1, 2000), (1, 2010), (2, 2000), (2, 2010)}
    assert {k: (r.value, r.position, r.popup) for k, r in got.items()} == {
        (1, 2000): (0.25, 0.0, "Añ: 25.0%"), (1, 2010): (0.7, 1.0, "Añ: 70.0%"), (2, 2000): (None, None, "Bee: NA%"), (2, 2010): (None, None, "Bee: NA%")}
    assert all((r.lo, r.hi) == (0.25, 0.7) for r in got.values())
    assert (got[1, 2000].fill.lower(), got[1, 2010].fill.lower(), got[2, 2000].fill) == ("#f7fcf5", "#00441b", "#808080")

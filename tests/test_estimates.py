"""Published-number parsing, significance, price rebasing and key building."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveyframe.functions.areas import county_key
from surveyframe.functions.estimates import relative_change, significance_flags
from surveyframe.functions.published import parse_published, published_note
from surveyframe.plans import incomes
from tests.tables import write_tables


def test_parse_published(spark):
    texts = [(" 60787",), ("60,787",), ("250,000+",), ("2,500-",), ("-",), ("N",), (None,), ("**",), ("***",)]
    df = spark.createDataFrame(texts, "t string")
    got = df.select(parse_published(F.col("t")).alias("v"), published_note(F.col("t")).alias("n")).collect()
    assert [r.v for r in got] == [60787.0, 60787.0, 250000.0, 2500.0, None, None, None, None, None]
    assert [r.n for r in got] == [None, None, "250,000+", "2,500-", "-", "N", "missing", "**", "***"]


@pytest.mark.parametrize("old, old_moe, new, new_moe, sigs, gain, loss", [
    (50000, 1000, 53000, 1000, "gain", 1, 0),
    (50000, 1000, 52000, 1000, "no sig change", 0, 0),   # touching intervals
    (50000, 1000, 47000, 1000, "loss", 0, 1),
    (50000, None, 53000, 1000, None, None, None),
    (None, None, 53000, 1000, None, None, None),
])
def test_significance(spark, old, old_moe, new, new_moe, sigs, gain, loss):
    values = tuple(None if v is None else float(v) for v in (old, old_moe, new, new_moe))
    df = spark.createDataFrame([values], "o double, om double, n double, nm double")
    flags = significance_flags(F.col("o"), F.col("om"), F.col("n"), F.col("nm"))
    row = df.select(*[v.alias(k) for k, v in flags.items()]).first()
    assert (row.sigs, row.siggain, row.sigloss) == (sigs, gain, loss)


def test_relative_change(spark):
    df = spark.createDataFrame([(53000.0, 50000.0), (1.0, 0.0), (None, 1.0)], "n double, o double")
    plain = [r[0] for r in df.select(relative_change(F.col("n"), F.col("o"))).collect()]
    literal = [r[0] for r in df.select(relative_change(F.col("n"), F.col("o"), -1.0)).collect()]
    assert plain[0] == pytest.approx(0.06) and plain[1] is None and plain[2] is None
    assert literal[0] == pytest.approx(-0.94)


def test_inflation_turns_gain_into_loss(spark):
    # An old median of 50000 +/- 1000 at index 200 is 62500 +/- 1250 at base index 250.
    df = spark.createDataFrame([(50000.0 * 250 / 200, 1000.0 * 250 / 200, 53000.0, 1000.0)],
                               "o double, om double, n double, nm double")
    flags = significance_flags(F.col("o"), F.col("om"), F.col("n"), F.col("nm"))
    assert df.select(flags["sigs"]).first()[0] == "loss"


def test_county_key(spark):
    df = spark.createDataFrame([(36, 61), (1, 1), (None, 1), (123, 1), (1, 1000), (-1, 5)], "s int, c int")
    assert [r[0] for r in df.select(county_key(F.col("s"), F.col("c"))).collect()] == [
        "36061", "01001", None, None, None, None]


def test_price_rebase_requires_one_base_row(spark, tmp_path):
    rows = [{"year": 2012, "cpi_rs": 200.0, "preliminary": False},
            {"year": 2016, "cpi_rs": 250.0, "preliminary": False},
            {"year": 2017, "cpi_rs": None, "preliminary": True},
            {"year": 2018, "cpi_rs": 0.0, "preliminary": False}]
    root = write_tables(spark, str(tmp_path / "a"), price_index=rows)
    got = {r.year: r.adj for r in incomes.price_rebase(spark, root).collect()}
    assert got == {2012: 1.25, 2016: 1.0, 2017: None, 2018: None}
    bad = write_tables(spark, str(tmp_path / "b"), price_index=[r for r in rows if r["year"] != 2016])
    with pytest.raises(Exception, match="exactly one row"):
        incomes.price_rebase(spark, bad).collect()


def test_latest_release_wins(spark, tmp_path):
    t0 = dt.datetime(2017, 1, 1)
    def row(geo, vintage, est, moe, days):
        return {"geo_id": f"0500000US{geo}", "geoid2": geo, "display_label": "A County", "vintage": vintage,
                "span": 1, "variable": "B19013_001", "estimate": est, "moe": moe,
                "released_at": t0 + dt.timedelta(days=days)}
    rows = [row("01001", 2015, "50000", "1000", 0), row("01001", 2016, "52000", "1000", 0),
            row("01001", 2016, "53000", "1000", 5), row("01001", 2016, "53000", "1000", 5),
            row("01003", 2016, "53000", "1000", 0)]
    root = write_tables(spark, str(tmp_path), area_estimates=rows)
    table = {r.geoid: r for r in incomes.income_change_table(spark, root).collect()}
    assert list(table) == ["01001"]
    assert (table["01001"].change, table["01001"].sigs) == (3000.0, "gain")
    assert incomes.estimates_ingest(spark, root).count() == 3


def test_real_change_table_agrees_with_counts(spark, sf001):
    table = incomes.real_income_change_table(spark, sf001)
    counts = {r.sigs: r.total for r in incomes.real_income_change_counts(spark, sf001).collect()}
    from_table = {r.sigs: r["count"] for r in table.groupBy("sigs").count().collect()}
    assert counts == from_table

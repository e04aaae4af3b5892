"""Scalar rules: bins, labels, job status, text and colours."""

import pytest
from pyspark.sql import functions as F

from surveyframe.functions.colors import PALETTES, hex_to_lab, with_palette_colour
from surveyframe.functions.survey import age_group, college, employment_label, job_status, sex_label
from surveyframe.functions.text import fixed_decimals, label, rounded_text


def _values(spark, data, ddl, expr):
    return [r[0] for r in spark.createDataFrame(data, ddl).select(expr).collect()]


def test_age_groups_are_right_closed(spark):
    got = _values(spark, [(0,), (24,), (25,), (100,), (101,), (None,)], "a int", age_group(F.col("a")))
    assert got == [None, "Younger", "Older", "Older", None, None]


def test_education(spark):
    got = _values(spark, [(0,), (6,), (7,), (9,), (10,), (12,), (99,)], "e int", college(F.col("e")))
    assert got == [None, "HS or less", "Some college", "Some college", "BA+", None, None]


def test_job_status_three_valued(spark):
    rows = [(1, 6, 35), (1, 6, 34), (1, 5, 40), (2, 0, 0), (3, 0, 0), (0, 0, 0), (1, None, 40), (1, None, 20),
            (None, 6, 40)]
    got = _values(spark, rows, "e int, w int, h int", job_status(F.col("e"), F.col("w"), F.col("h")))
    assert got == ["FT", "PT", "PT", "Unemployed", "NILF", "PT", None, "PT", None]


def test_code_labels(spark):
    assert _values(spark, [(1,), (2,), (3,), (None,)], "s int", sex_label(F.col("s"))) == ["Men", "Women", None, None]
    assert _values(spark, [(1,), (2,), (3,), (0,)], "e int", employment_label(F.col("e"))) == [
        "Employed", "Unemployed", "Not in labor force", None]


def test_fixed_decimals_round_the_binary_value(spark):
    got = _values(spark, [(0.25,), (0.35,), (-1234.56,), (None,)], "x double", fixed_decimals(F.col("x"), 1))
    assert got == ["0.2", "0.3", "-1234.6", None]


def test_rounded_text_drops_trailing_zeros(spark):
    got = _values(spark, [(12.5,), (3.0,), (12.345,), (None,)], "x double", rounded_text(F.col("x"), 2))
    assert got == ["12.5", "3", "12.34", None]


def test_label_prints_missing_as_na(spark):
    got = _values(spark, [("A", 1.5), (None, None)], "n string, v double",
                  label(F.col("n"), ": ", fixed_decimals(F.col("v"), 1), "%"))
    assert got == ["A: 1.5%", "NA: NA%"]


@pytest.mark.parametrize("palette", sorted(PALETTES))
def test_palette_endpoints_and_grey(spark, palette):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (0.5,)], "p double")
    got = [r.fill for r in with_palette_colour(df, "p", "fill", palette).collect()]
    stops = PALETTES[palette]
    assert got[0] == stops[0] and got[1] == stops[-1] and got[2] == "#808080"
    assert got[3] == stops[4]  # the middle of nine stops


def test_palette_lightness_falls(spark):
    df = spark.createDataFrame([(i / 20,) for i in range(21)], "p double")
    fills = [r.fill for r in with_palette_colour(df, "p", "fill", "Greens").orderBy("p").collect()]
    lightness = [hex_to_lab(f)[0] for f in fills]
    assert all(a >= b - 0.5 for a, b in zip(lightness, lightness[1:]))


def test_level_order_puts_unknown_last(spark):
    from surveyframe.functions.binning import level_order
    got = _values(spark, [("Married",), (None,), ("Home",), ("x",)], "a string",
                  level_order(F.col("a"), ["Home", "Married", "Alone", "Other"]))
    assert got == [2, 5, 1, 5]


def test_area_predicate(spark):
    from surveyframe.functions.areas import in_area
    rows = [("36061",), ("36047",), ("06001",), ("36061000100",)]
    assert _values(spark, rows, "g string", in_area(F.col("g"), "NY")) == [True, True, False, True]
    assert _values(spark, rows, "g string", in_area(F.col("g"), 36, 61)) == [True, False, False, True]


def test_new_table_refuses_to_overwrite(spark, tmp_path):
    from surveyframe.sources.sinks import write_new
    df = spark.range(3)
    write_new(df, str(tmp_path / "t"))
    with pytest.raises(Exception):
        write_new(df, str(tmp_path / "t"))

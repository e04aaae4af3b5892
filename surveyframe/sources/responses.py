"""Saved query responses: JSON arrays of arrays whose first row is the header.

Each response file is one JSON document, read whole (``wholetext``) and
parsed with ``from_json``; rows are exploded and matched to the header by
name, all with built-in functions. A file is parsed by one task, so
parallelism comes from the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.areas import county_key
from surveyframe.functions.published import parse_published


def _data_rows(spark: SparkSession, path: str, *folders: str) -> DataFrame:
    """``source`` (the file), the named partition folders, and each data row as a map ``_values`` by header name."""
    docs = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source"), *folders,
        F.from_json("value", "array<array<string>>").alias("_rows"))
    rows = docs.select("source", *folders, F.element_at("_rows", 1).alias("_header"),
                       F.posexplode("_rows").alias("_pos", "_row")).where(F.col("_pos") > 0)
    return rows.select("source", *folders, F.map_from_arrays("_header", "_row").alias("_values"))


def read_saved_responses(spark: SparkSession, path: str, variables: Sequence[str]) -> DataFrame:
    """One row per data row of every response under ``path``; ``variables`` as text columns.

    A variable missing from a response's header gives null. ``source`` names the file.
    """
    rows = _data_rows(spark, path)
    return rows.select("source", *[F.try_element_at("_values", F.lit(v)).alias(v) for v in variables])


def read_county_extract(spark: SparkSession, path: str) -> DataFrame:
    """Typed county estimates of every variable in saved responses that carry ``NAME``, ``state`` and ``county``.

    A response does not say which survey it answers, so responses lie in folders
    ``span=<years>`` and ``vintage=<year>``. A variable is a pair of columns: its name
    followed by ``E`` for the estimate and by ``M`` for the margin.

    Output: ``geoid`` (state padded to 2 digits and county to 3), ``vintage``, ``span``,
    ``variable``, ``name``, ``estimate`` and ``moe``.
    """
    rows = _data_rows(spark, path, "vintage", "span")
    names = F.map_keys("_values")
    margin = lambda name: F.regexp_replace(name, "E$", "M")
    estimates = F.filter(names, lambda name: name.endswith("E") & F.array_contains(names, margin(name)))
    rows = rows.select("vintage", "span", "_values", F.explode(estimates).alias("_estimate"))
    value = lambda name: F.try_element_at("_values", name)
    state = value(F.lit("state")).try_cast("int")
    county = value(F.lit("county")).try_cast("int")
    return rows.select(county_key(state, county).alias("geoid"), "vintage", "span",
                       F.regexp_replace("_estimate", "E$", "").alias("variable"), value(F.lit("NAME")).alias("name"),
                       parse_published(value(F.col("_estimate"))).alias("estimate"),
                       parse_published(value(margin(F.col("_estimate")))).alias("moe"))

"""Map layers and geography checks: outlines joined to statistics by key.

Statistics are computed per area first and joined to outlines last, so the
long geometry text never travels through the earlier shuffles. Outlines
are joined by key, never by location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.areas import county_key, state_code
from surveyframe.functions.survey import selected_year
from surveyframe.functions.text import fixed_decimals, label, rounded_text
from surveyframe.operators.scale import colour_scale
from surveyframe.plans import incomes, living
from surveyframe.plans.brackets import bracket_share
from surveyframe.session import checkpoint_root, scratch_path
from surveyframe.sources.brackets import TOP_POSITION, TOTAL_POSITION, at_position, load_brackets
from surveyframe.sources.estimates import load_estimates
from surveyframe.sources.shapes import check_outlines, coordinates, geojson_geometry, write_outlines
from surveyframe.sources.tables import read_table

CHANGE_PALETTE = "Greens"
BRACKET_PALETTE = "YlGnBu"


def income_change_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Every county outline with its relative change in real median income, 2012 to 2016."""
    return incomes.income_change_by_area(spark, root).select("geoid", "geometry", "value")


def income_change_by_area_literal(spark: SparkSession, root: str) -> DataFrame:
    """The per-outline change with one subtracted from the ratio, as older tabulations print it."""
    return incomes.income_change_by_area(spark, root, offset=-1.0).select("geoid", "geometry", "value")


def income_change_layer(spark: SparkSession, root: str, palette: str = CHANGE_PALETTE) -> DataFrame:
    """Outlines with relative change, its range, position, a pop-up label and a fill colour."""
    areas = incomes.income_change_by_area(spark, root)
    popup = label(F.col("name"), ": ", fixed_decimals(F.col("value") * 100.0, 1), "%")
    return (colour_scale(areas, "value", palette)
            .select("geoid", "name", "geometry", "value", "lo", "hi", "position",
                    popup.alias("popup"), "fill"))


def top_bracket_layer(spark: SparkSession, root: str, state: int | str = 6, endyear: int = 2015,
                      span: int = 5, palette: str = BRACKET_PALETTE) -> DataFrame:
    """One state's county outlines with the share of households in the top income bracket.

    ``state`` is a FIPS code or a postal abbreviation such as ``"NY"``.
    """
    state = state_code(state)
    stats = load_brackets(
        spark, root, {"_key": county_key(F.col("geography.state"), F.col("geography.county")), "_name": F.col("geography.name"),
                      "total": at_position(F.col("estimates"), TOTAL_POSITION), "rich": at_position(F.col("estimates"), TOP_POSITION)},
        where=F.col("geography.tract").isNull() & (F.col("geography.state") == state)
        & (F.col("endyear") == endyear) & (F.col("span") == span),
    ).withColumn("share", F.try_divide(F.lit(100.0) * F.col("rich"), F.col("total")))
    statefp = F.lpad(F.lit(str(state)), 2, "0")
    shapes = read_table(spark, root, "area_shapes").where(F.col("statefp") == statefp)
    joined = shapes.join(stats, shapes["geoid"] == stats["_key"], "left")
    popup = label("FIPS: ", F.col("_name"), "<br>", "Wealthy share: ", rounded_text(F.col("share"), 2), "%")
    return (colour_scale(joined.select("geoid", "geometry", "_name", "total", "rich", "share"), "share", palette)
            .select("geoid", "geometry", "total", "rich", "share", "lo", "hi", "position",
                    popup.alias("popup"), "fill"))


def arrangement_by_state_layer(spark: SparkSession, root: str, palette: str = CHANGE_PALETTE) -> DataFrame:
    """Each state outline with its share of young adults living with parents, per selected year, labelled and coloured.

    Colours are placed on one range over all years, so maps can be compared.
    Every outline appears in every year that has persons anywhere.
    """
    checkpoint_root(spark)
    # A few rows a state; stored, as the years, the range and the join each read them.
    shares = (living.arrangement_by_state(spark, root, selected_year(F.col("year"))).where("arrangement = 'Home'")
              .select(F.col("year").alias("_year"), F.col("statefip").alias("_state"), "value").checkpoint())
    years = shares.select(F.array_sort(F.collect_set("_year"))).scalar()
    shapes = read_table(spark, root, "state_shapes").select("statefip", F.explode(years).alias("year"), "name", "geometry")
    joined = shapes.join(shares, (F.col("statefip") == F.col("_state")) & (F.col("year") == F.col("_year")), "left")
    popup = label(F.col("name"), ": ", fixed_decimals(F.col("value") * 100.0, 1), "%")
    return (colour_scale(joined.select("statefip", "year", "name", "geometry", "value"), "value", palette)
            .select("statefip", "year", "name", "geometry", "value", "lo", "hi", "position", popup.alias("popup"), "fill"))


def palette_fill_exact(spark: SparkSession, root: str) -> DataFrame:
    """Both layers' fill colours on their named palettes, interpolated in CIELAB.

    Output: ``layer`` (``change`` or ``bracket``), ``geoid``,
    ``value``, ``position`` and ``fill``.
    """
    change = income_change_layer(spark, root).select(
        F.lit("change").alias("layer"), "geoid", "value", "position", "fill")
    bracket = top_bracket_layer(spark, root).select(
        F.lit("bracket").alias("layer"), "geoid", F.col("share").alias("value"), "position", "fill")
    return change.unionByName(bracket)


def geography_coverage(spark: SparkSession, root: str, vintage: int = 2016) -> DataFrame:
    """Counties with estimates but no outline, and outlines with no usable county median for ``vintage``."""
    counties = (load_estimates(spark, root).where(F.col("level") == "county")
                .groupBy("geoid")
                .agg(F.max(((F.col("variable") == incomes.MEDIAN_INCOME) & (F.col("vintage") == vintage)
                            & (F.col("span") == 1) & F.col("estimate").isNotNull()).cast("int"))
                     .alias("_usable")))
    shapes = read_table(spark, root, "area_shapes").select(F.col("geoid").alias("_outline"))
    both = counties.join(shapes, counties["geoid"] == shapes["_outline"], "full_outer")
    side = (F.when(F.col("_outline").isNull(), F.lit("no_outline"))
            .when(F.coalesce(F.col("_usable"), F.lit(0)) == 0, F.lit("no_estimate")))
    return (both.select(F.coalesce(F.col("geoid"), F.col("_outline")).alias("geoid"), side.alias("side"))
            .where(F.col("side").isNotNull()))


def boundary_ingest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Every outline with vertex count, ring closure and key check; optionally stored."""
    checked = check_outlines(read_table(spark, root, "area_shapes"))
    if output_path:
        write_outlines(checked, output_path)
    return checked


def state_map_files(spark: SparkSession, root: str, output_path: str | None = None, endyear: int = 2015, span: int = 5) -> DataFrame:
    """A GeoJSON map of every state: its county outlines with the change in real income and the top-bracket share.

    Each map is written to a file of its own in the folder ``statefp=<code>``
    under ``output_path`` (default: a new folder beside the checkpoints);
    writing there again replaces the files of the states written. Returns the
    maps with their number of counties, of counties with each figure, and the
    bounds of all points. A state has at most a few hundred counties, so one
    map fits in a row.
    """
    checkpoint_root(spark)
    change = incomes.income_change_by_area(spark, root).select("geoid", F.col("value").alias("change"))
    share = bracket_share(spark, root).where((F.col("endyear") == endyear) & (F.col("span") == span)).select("geoid", "share")
    counties = (read_table(spark, root, "area_shapes").select("statefp", "geoid", "name", "geometry")
                .join(change, "geoid", "left").join(share, "geoid", "left"))
    properties = F.to_json(F.struct("geoid", "name", "change", "share"), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), geojson_geometry(F.col("geometry")),
                       F.lit(',"properties":'), properties, F.lit("}"))
    x, y = coordinates(F.col("geometry"), 1), coordinates(F.col("geometry"), 2)
    features = F.array_sort(F.collect_list(F.struct("geoid", feature.alias("feature"))))["feature"]
    maps = counties.groupBy("statefp").agg(
        F.count("*").alias("counties"), F.count("change").alias("with_change"), F.count("share").alias("with_share"),
        F.min(F.array_min(x)).alias("west"), F.min(F.array_min(y)).alias("south"),
        F.max(F.array_max(x)).alias("east"), F.max(F.array_max(y)).alias("north"),
        F.concat(F.lit('{"type":"FeatureCollection","features":['), F.concat_ws(",", features), F.lit("]}")).alias("geojson"),
    ).checkpoint()
    (maps.select("statefp", "geojson").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("statefp").text(output_path or scratch_path(spark, "state-maps")))
    return maps

"""County outlines stored as WKT polygon text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first ring of a POLYGON or MULTIPOLYGON: the text inside the innermost
# opening parentheses up to the first closing one.
_OUTER_RING = r"^\s*(?:MULTI)?POLYGON\s*\(+\s*([^()]*)\)"


def outer_ring_points(geometry: Column) -> Column:
    """Coordinate pairs of the outer ring as an array of ``x y`` strings (closing pair included)."""
    ring = F.regexp_extract(geometry, _OUTER_RING, 1)
    return F.when(ring != "", F.transform(F.split(ring, ","), lambda p: F.regexp_replace(F.trim(p), r"\s+", " ")))


def _pair(point: Column) -> Column:
    parts = F.split(point, " ")
    return F.struct(F.try_element_at(parts, F.lit(1)).try_cast("double").alias("x"),
                    F.try_element_at(parts, F.lit(2)).try_cast("double").alias("y"))


def check_outlines(shapes: DataFrame) -> DataFrame:
    """Each outline with its vertex count, whether its ring closes and whether its key is sound."""
    points = outer_ring_points(F.col("geometry"))
    first, last = _pair(F.element_at(points, 1)), _pair(F.element_at(points, -1))
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    key_ok = (F.col("geoid") == F.concat(F.col("statefp"), F.col("countyfp"))) & F.col("geoid").rlike(r"^[0-9]{5}$")
    return shapes.select(
        "geoid", "name",
        F.size(points).cast("int").alias("vertices"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
        F.coalesce(key_ok, F.lit(False)).alias("key_ok"),
        "geometry")


# A point in WKT: longitude and latitude.
_POINT = r"([-.0-9eE]+)\s+([-.0-9eE]+)"


def coordinates(geometry: Column, axis: int) -> Column:
    """All longitudes (``axis`` 1) or latitudes (2) of an outline, holes and further parts included."""
    return F.regexp_extract_all(geometry, F.lit(_POINT), F.lit(axis)).cast("array<double>")


def geojson_geometry(geometry: Column) -> Column:
    """A WKT polygon or multipolygon as GeoJSON text, all points in their order; ``null`` for anything else."""
    shape = F.regexp_extract(geometry, r"^\s*(MULTIPOLYGON|POLYGON)\s*\(", 1)
    rings = F.translate(F.regexp_replace(F.regexp_extract(geometry, r"(?s)\(.*\)", 0), _POINT, "[$1,$2]"), "()", "[]")
    kind = F.when(shape == "POLYGON", "Polygon").when(shape == "MULTIPOLYGON", "MultiPolygon")
    return F.coalesce(F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'), rings, F.lit("}")), F.lit("null"))


def write_outlines(checked: DataFrame, path: str) -> None:
    """Store checked outlines as Parquet, range-partitioned and sorted by ``geoid`` for keyed reads."""
    checked.repartitionByRange("geoid").sortWithinPartitions("geoid").write.mode("overwrite").parquet(path)

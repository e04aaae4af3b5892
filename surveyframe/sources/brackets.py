"""The household income distribution summary table (one area, end year and span per row).

Each row holds 1-based position arrays: position 1 is all households, 2-17
the income brackets from lowest to highest; ``labels`` names the positions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.sources.tables import read_table

BRACKET_KEY = ["geoid", "endyear", "span", "table_number"]
TOTAL_POSITION = 1
TOP_POSITION = 17
POSITIONS = 17


def load_brackets(spark: SparkSession, root: str, values: Mapping[str, Column] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Summary-table rows stored under ``root``, one per area, end year, span and table.

    ``where`` is applied first, so it reaches the scan. ``values`` are the
    columns to return (default: those of the table); they are taken out of
    the rows before repeated ones, which are copies of each other, are
    removed, so no unused list is shuffled.
    """
    rows = read_table(spark, root, "income_brackets")
    rows = rows if where is None else rows.where(where)
    values = values or {c: F.col(c) for c in rows.columns}
    kept = rows.select(*[value.alias(name) for name, value in values.items()],
                       *[F.col(c).alias(f"_copy_{c}") for c in BRACKET_KEY])
    return kept.dropDuplicates([f"_copy_{c}" for c in BRACKET_KEY]).select(*values)


def at_position(values: Column, position: int) -> Column:
    """The entry at 1-based ``position``; null when the list is null, shorter or the entry null."""
    return F.try_element_at(values, F.lit(position))


def flatten(brackets: DataFrame) -> DataFrame:
    """One row per area, end year, span and 1-based position, with label, estimate and margin.

    Rows whose estimate list is null give no rows.
    """
    exploded = brackets.select("geoid", "endyear", "span", "labels", "moes",
                               F.posexplode("estimates").alias("_pos", "estimate"))
    position = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        "geoid", "endyear", "span", position.alias("position"),
        F.try_element_at(F.col("labels"), position).alias("label"),
        "estimate",
        F.try_element_at(F.col("moes"), position).alias("moe"))

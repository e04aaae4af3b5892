"""Published area estimates: parsing, latest release per key, quarantine and upserts.

A published row is one area, vintage, span and variable, with the estimate
and its 90% margin of error as text. Re-releases repeat the key with a later
``released_at``; the latest release is the valid one. Picking it is a
grouped ``max_by`` (partial aggregation before the shuffle, so a key with
many releases is combined map-side rather than sorted in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.areas import key_after_marker, level_of_key
from surveyframe.functions.published import parse_published, published_note
from surveyframe.session import checkpoint_root
from surveyframe.sources.tables import read_table

ESTIMATE_KEY = ["geoid", "vintage", "span", "variable"]
ESTIMATE_COLUMNS = ["geoid", "level", "vintage", "span", "variable", "estimate", "moe", "note", "released_at"]
_CARRIED = ["display_label", "geoid2", "estimate", "moe", "released_at"]


def latest_releases(published: DataFrame) -> DataFrame:
    """One row per ``(geoid, vintage, span, variable)`` from its latest release, texts unparsed."""
    keyed = published.withColumn("geoid", key_after_marker(F.col("geo_id")))
    latest = F.max_by(F.struct(*[F.col(c) for c in _CARRIED]), F.col("released_at"))
    return (keyed.groupBy(*ESTIMATE_KEY).agg(latest.alias("_latest"))
            .select(*ESTIMATE_KEY, *[F.col(f"_latest.{c}").alias(c) for c in _CARRIED]))


def parse_releases(releases: DataFrame) -> DataFrame:
    """Typed estimates: ``level``, numbers, ``note`` and the original texts."""
    return releases.select(
        "geoid", level_of_key(F.col("geoid")).alias("level"), "vintage", "span", "variable",
        parse_published(F.col("estimate")).alias("estimate"),
        parse_published(F.col("moe")).alias("moe"),
        published_note(F.col("estimate")).alias("note"),
        "released_at", "display_label",
        F.col("estimate").alias("estimate_text"), F.col("moe").alias("moe_text"),
    )


def parsed_estimates(published: DataFrame) -> DataFrame:
    """Latest release per key, parsed; keeps ``display_label`` and the texts for later steps."""
    return parse_releases(latest_releases(published))


def load_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed latest estimates of the ``area_estimates`` table under ``root``."""
    return parsed_estimates(read_table(spark, root, "area_estimates"))


def estimate_table(parsed: DataFrame) -> DataFrame:
    """The stored estimate columns."""
    return parsed.select(*ESTIMATE_COLUMNS)


def quarantined_estimates(parsed: DataFrame) -> DataFrame:
    """Keys whose estimate or margin could not be read, with the published texts."""
    return (parsed.where(F.col("estimate").isNull() | F.col("moe").isNull())
            .select(*ESTIMATE_KEY, "estimate_text", "moe_text"))


def upsert_estimates(new_releases: DataFrame, table_path: str,
                     quarantine_path: str | None = None) -> None:
    """Merge published rows into the estimate table; a later release replaces an earlier one.

    The table is partitioned by ``vintage``. Only vintages present in
    ``new_releases`` are rewritten (dynamic partition overwrite). The merged
    rows are checkpointed to the shared checkpoint folder first, so the
    partitions being replaced are no longer read by the job writing them.
    Re-running the same merge leaves the table unchanged.
    """
    spark = new_releases.sparkSession
    checkpoint_root(spark)
    incoming = latest_releases(new_releases)
    existing = _read_stored_releases(spark, table_path)
    if existing is not None:
        vintages = incoming.select("vintage").distinct()
        touched = existing.join(vintages, "vintage", "left_semi")
        latest = F.max_by(F.struct(*[F.col(c) for c in _CARRIED]), F.col("released_at"))
        incoming = (incoming.unionByName(touched).groupBy(*ESTIMATE_KEY).agg(latest.alias("_latest"))
                    .select(*ESTIMATE_KEY, *[F.col(f"_latest.{c}").alias(c) for c in _CARRIED]))
    merged = parse_releases(incoming).checkpoint()
    stored = merged.select(*ESTIMATE_COLUMNS, "display_label", "estimate_text", "moe_text")
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("vintage").parquet(table_path))
    if quarantine_path:
        bad = quarantined_estimates(merged)
        known = _read_table(spark, quarantine_path)
        if known is not None:
            bad = bad.unionByName(known.join(merged.select("vintage").distinct(), "vintage", "left_anti"))
        # Written whole, so a vintage whose values were all corrected leaves the side table.
        bad.checkpoint().write.mode("overwrite").parquet(quarantine_path)


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _read_stored_releases(spark: SparkSession, table_path: str) -> DataFrame | None:
    stored = _read_table(spark, table_path)
    return None if stored is None else stored.select(*ESTIMATE_KEY, "display_label", F.lit(None).cast("string").alias("geoid2"),
                         F.col("estimate_text").alias("estimate"), F.col("moe_text").alias("moe"),
                         "released_at")


def read_estimate_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The estimate table written by :func:`upsert_estimates`, in its stored columns."""
    return spark.read.parquet(table_path).select(*ESTIMATE_COLUMNS)

"""Streaming person totals and flagship shares, with superseded batches retracted.

Person rows may arrive in any order and however late. Exact copies are
dropped by a deduplication that remembers the copy key of every row, so
its state grows with the table and belongs on disk: the cluster settings
of :mod:`surveyframe.session` name the RocksDB state store. Running aggregates are kept per batch, never across batches, so a batch
later superseded by a resend is retracted simply by leaving it out when
the totals are read against the batch manifest. The state, the
checkpoint and an idempotent epoch sink make a restart resume without
counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyframe.functions.rules import is_in, rule_cascade
from surveyframe.functions.survey import (
    CHILD, HEAD, MARRIED_CODES, SELECTED_YEARS, SPOUSE, UNMARRIED_PARTNER, selected_year,
)
from surveyframe.operators.cohort import cohort_filter
from surveyframe.operators.weighted import row_shares, to_long
from surveyframe.sources.extracts import COPY_KEY, current_batches
from surveyframe.sources.tables import PERSON_RECORDS
from surveyframe.streaming.sinks import latest_by_key, run_update_stream

# DuckDB statement of the final streamed totals: distinct current rows per year and state.
PERSON_TOTALS_SQL = """
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
)
SELECT year, statefip, count(*) AS persons,
       CASE WHEN count(*) FILTER (WHERE perwt IS NULL) = 0 THEN sum(perwt) END AS weight
FROM current_rows GROUP BY year, statefip
"""
# Row-level classes: the head rule that depends on the household's partner is left pending.
_CLASSES = ("Home", "Married", "Other", "Pending", "Unknown")


def read_person_stream(spark: SparkSession, path: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Person extract files under ``path`` as a stream, oldest file first.

    A micro-batch takes files up to ``bytes_per_trigger`` together, so many
    small files do not each pay for a round of state updates.
    """
    return (spark.readStream.schema(PERSON_RECORDS).option("maxBytesPerTrigger", bytes_per_trigger)
            .parquet(path))


def person_totals_aggregate(stream: DataFrame) -> DataFrame:
    """Running rows, weight and missing-weight count per batch, year and state."""
    return (stream.dropDuplicates(COPY_KEY).groupBy("batch_id", "year", "statefip").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("perwt").alias("weight"),
        F.count_if(F.col("perwt").isNull()).alias("missing")))


def start_person_totals(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the person-totals stream, logging changed totals to ``table_path``."""
    return run_update_stream(person_totals_aggregate(stream), table_path, checkpoint,
                             available_now=available_now)


def person_totals(spark: SparkSession, table_path: str, batches: DataFrame) -> DataFrame:
    """Totals per year and state over current batches from the streamed log."""
    keep = current_batches(batches).select("batch_id")
    slices = latest_by_key(spark, table_path, ["batch_id", "year", "statefip"]).join(keep, "batch_id", "left_semi")
    return slices.groupBy("year", "statefip").agg(
        F.sum("persons").cast("bigint").alias("persons"),
        F.when(F.sum("missing") == 0, F.sum("weight")).alias("weight"))


def _row_class(married_codes=MARRIED_CODES) -> Column:
    relate, related = F.col("relate"), F.col("related")
    return rule_cascade([
        (relate == CHILD, "Home"),
        ((relate == HEAD) & is_in(F.col("marst"), married_codes), "Married"),
        (relate == SPOUSE, "Married"),
        (related == UNMARRIED_PARTNER, "Married"),
        (relate == HEAD, "Pending"),
    ], "Other")


def household_slices_aggregate(stream: DataFrame, years=SELECTED_YEARS) -> DataFrame:
    """Per batch and household: weight, rows and missing weights of each row class, and partners.

    The living arrangement of a head without spouse depends on whether the
    household has a partner, which may arrive later; such heads stay
    ``Pending`` until the slices are read. ``years=None`` keeps every year.
    """
    keep = cohort_filter() if years is None else cohort_filter() & selected_year(F.col("year"), years)
    # Filtered first, so that only copy keys of the cohort are remembered.
    cohort = stream.where(keep).dropDuplicates(COPY_KEY)
    cls = F.coalesce(_row_class(), F.lit("Unknown"))
    w = F.col("perwt")
    aggs = [F.count_if(F.col("related") == UNMARRIED_PARTNER).alias("partners")]
    for c in _CLASSES:
        aggs += [F.sum(F.when(cls == c, w)).alias(f"w_{c}"),
                 F.count_if(cls == c).alias(f"n_{c}"),
                 F.count_if((cls == c) & w.isNull()).alias(f"z_{c}")]
    return cohort.groupBy("batch_id", "year", "serial").agg(*aggs)


def start_household_slices(stream: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True, years=SELECTED_YEARS) -> StreamingQuery:
    """Start the flagship stream, logging changed household slices to ``table_path``."""
    return run_update_stream(household_slices_aggregate(stream, years), table_path, checkpoint,
                             available_now=available_now)


def home_vs_married_from_slices(spark: SparkSession, table_path: str, batches: DataFrame) -> DataFrame:
    """Flagship Home and Married shares per selected year from the streamed household slices."""
    keep = current_batches(batches).select("batch_id")
    slices = latest_by_key(spark, table_path, ["batch_id", "year", "serial"]).join(keep, "batch_id", "left_semi")
    value_cols = [c for c in slices.columns if c not in ("batch_id", "year", "serial")]
    households = slices.groupBy("year", "serial").agg(*[F.sum(c).alias(c) for c in value_cols])
    partnered = F.col("partners") > 0

    def part(prefix: str, cls: str) -> Column:
        return F.coalesce(F.col(f"{prefix}_{cls}"), F.lit(0))

    columns = [F.col("year")]
    for p in "wnz":
        pending = part(p, "Pending")
        columns += [
            part(p, "Home").alias(f"{p}_Home"),
            (part(p, "Married") + F.when(partnered, pending).otherwise(0)).alias(f"{p}_Married"),
            F.when(partnered, 0).otherwise(pending).alias(f"{p}_Alone"),
            part(p, "Other").alias(f"{p}_Other"),
        ]
    arranged = households.select(*columns)
    categories = ("Home", "Married", "Alone", "Other")
    sums = arranged.groupBy("year").agg(*[
        F.when((F.sum(f"n_{c}") > 0) & (F.sum(f"z_{c}") == 0), F.sum(f"w_{c}")).alias(c)
        for c in categories])
    shares = row_shares(sums, categories, keep=("Home", "Married"))
    return to_long(shares, ["year"], ["Home", "Married"], "arrangement", "value")

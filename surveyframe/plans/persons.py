"""Person-table ingest, validation and household checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.operators.donors import fill_from_donors
from surveyframe.operators.households import household_rollup as rollup
from surveyframe.operators.households import household_structure_problems
from surveyframe.operators.weighted import strict_sum
from surveyframe.sources import extracts
from surveyframe.sources.sinks import save_new_table
from surveyframe.sources.tables import read_table


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches")


def person_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current person rows, all columns unchanged.

    :func:`surveyframe.sources.extracts.ingest_person_batches` writes the
    same rows to a person table batch by batch.
    """
    persons, batches = _tables(spark, root)
    return extracts.current_person_rows(persons, batches, stored=True)


def person_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current rows failing validation, with the first failed rule."""
    persons, batches = _tables(spark, root)
    return extracts.quarantined_rows(extracts.current_person_rows(persons, batches))


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared against delivered rows for every batch in the manifest, with its status."""
    persons, batches = _tables(spark, root)
    return extracts.batch_reconciliation(persons, batches)


def write_batch_reconciliation(spark: SparkSession, root: str, path: str) -> None:
    """Store the reconciliation as a Parquet table."""
    batch_reconciliation(spark, root).write.mode("overwrite").parquet(path)


def resend_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Persons that each resent extract added, removed or corrected against the delivery it replaces."""
    persons, batches = _tables(spark, root)
    return extracts.resend_changes(persons, batches)


def orphan_person_rows(spark: SparkSession, root: str) -> DataFrame:
    """Person rows whose batch is not in the manifest, counted per batch."""
    persons, batches = _tables(spark, root)
    return extracts.orphan_rows(persons, batches)


def household_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per household and year: size, relations, household weight and state."""
    people = extracts.load_current_persons(
        spark, root, ["serial", "year", "pernum", "relate", "related", "hhwt", "statefip"])
    return rollup(people)


def household_structure_check(spark: SparkSession, root: str) -> DataFrame:
    """Households without exactly one head, or with more than one spouse."""
    people = extracts.load_current_persons(spark, root, ["serial", "year", "pernum", "relate"])
    return household_structure_problems(people)


def approx_households(spark: SparkSession, root: str, method: str = "exact",
                      relative_error: float = 0.015) -> DataFrame:
    """Distinct households per year and state.

    Repeated rows cannot change a distinct count; repeated keys are
    collapsed (map-side) before batches are checked. ``exact`` counts distinct ``(year, state, serial)`` keys with
    two aggregations, each combined map-side; it meets any error bound,
    including for states with a handful of households where a sketch can
    be off by one. ``sketch`` merges HyperLogLog++ sketches instead (one
    shuffle of fixed-size sketches) with the given relative standard error.
    """
    persons, batches = _tables(spark, root)
    keys = persons.select("serial", "year", "statefip", "batch_id").dropDuplicates()
    rows = extracts.rows_of_current_batches(keys, batches, sized_by=persons)
    if method == "sketch":
        return rows.groupBy("year", "statefip").agg(
            F.approx_count_distinct("serial", relative_error).cast("bigint").alias("households"))
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    keys = rows.select("year", "statefip", "serial").distinct()
    return keys.groupBy("year", "statefip").agg(F.count(F.lit(1)).alias("households"))


def weighted_population(spark: SparkSession, root: str) -> DataFrame:
    """Estimated population (summed person weights) and sample rows per year, state and sex."""
    people = extracts.load_current_persons(spark, root, ["year", "statefip", "sex", "perwt"])
    return people.groupBy("year", "statefip", "sex").agg(
        strict_sum(F.col("perwt")).alias("population"),
        F.count(F.lit(1)).alias("persons"))


def missing_answer_imputation(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current persons with missing answers filled from similar persons, each traceable to its donor.

    The completed persons are stored with all their columns as catalog table
    ``table`` (default: a new name for each run), partitioned by year, so
    analyses can run on them. Rules are those of
    :func:`surveyframe.operators.donors.fill_from_donors`.
    """
    completed = fill_from_donors(person_batch_ingest(spark, root), source=extracts.rows_of_current_batches(*_tables(spark, root)))
    stored = save_new_table(completed, table or f"completed_persons_{uuid.uuid4().hex}", partition_by=["year"])
    return stored.select("serial", "year", "pernum", "marst", "educ", "empstat", "wkswork2", "uhrswork", "inctot",
                         "filled", "donor_serial", "donor_pernum")

"""Loads that keep late rows and corrections, and CSV files that do not match their schema."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.sources.estimates import upsert_estimates
from surveyframe.sources.extracts import ingest_person_batches, read_person_table
from surveyframe.sources.files import read_csv
from surveyframe.sources.tables import read_table


def test_late_rows_of_a_loaded_batch_are_stored(spark, sf0001, tmp_path):
    persons, batches = read_table(spark, sf0001, "person_records"), read_table(spark, sf0001, "extract_batches")
    late = F.pmod(F.xxhash64("serial"), F.lit(5)) == 0
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    ingest_person_batches(persons, batches, whole)
    ingest_person_batches(persons.where(~late), batches, parts)
    ingest_person_batches(persons.where(late), batches, parts)
    assert ingest_person_batches(persons, batches, parts).count() == 0
    expected, found = (read_person_table(spark, path, batches) for path in (whole, parts))
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_corrected_estimate_leaves_the_quarantine(spark, sf0001, tmp_path):
    row = read_table(spark, sf0001, "area_estimates").limit(1).withColumn("moe", F.lit("100"))
    side = str(tmp_path / "side")
    upsert_estimates(row.withColumn("estimate", F.lit("N")), str(tmp_path / "table"), side)
    assert spark.read.parquet(side).count() == 1
    later = F.col("released_at") + F.expr("interval 1 day")
    upsert_estimates(row.withColumn("estimate", F.lit("50000")).withColumn("released_at", later), str(tmp_path / "table"), side)
    assert spark.read.parquet(side).count() == 0


def test_csv_header_and_malformed_rows(spark, tmp_path):
    schema = T.StructType([T.StructField("age", T.IntegerType()), T.StructField("sex", T.IntegerType())])
    (tmp_path / "swapped.csv").write_text("sex,age\n2,25\n")
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "swapped.csv"), schema).collect()
    # Deliberately unreadable number.
    (tmp_path / "bad.csv").write_text("age,sex\n25,2\nabc,1\n")
    rows = read_csv(spark, str(tmp_path / "bad.csv"), schema, malformed="malformed").collect()
    assert [row.malformed for row in rows] == [None, "abc,1"]

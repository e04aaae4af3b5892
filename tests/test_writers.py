"""Jobs that store tables: upserts, partitioned outputs and keyed tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from surveyframe.plans import incomes, living, maps, persons
from surveyframe.sources.estimates import read_estimate_table, upsert_estimates
from surveyframe.sources.tables import AREA_ESTIMATES

T0 = dt.datetime(2017, 1, 1)


def _release(spark, rows):
    # Published rows made up for the test.
    data = [(f"0500000US{g}", g, "A County", v, 1, "B19013_001", est, moe, T0 + dt.timedelta(days=d))
            for g, v, est, moe, d in rows]
    return spark.createDataFrame(data, AREA_ESTIMATES)


def test_upserts_keep_latest_release_and_replays_change_nothing(spark, tmp_path):
    table, quarantine = str(tmp_path / "estimates"), str(tmp_path / "quarantine")
    first = _release(spark, [("01001", 2015, "50000", "1000", 0), ("01003", 2015, "N", "***", 0)])
    second = _release(spark, [("01001", 2015, "51000", "900", 5), ("01001", 2016, "52000", "800", 5)])
    upsert_estimates(first, table, quarantine)
    upsert_estimates(second, table, quarantine)
    upsert_estimates(first, table, quarantine)
    got = {(r.geoid, r.vintage): r for r in read_estimate_table(spark, table).collect()}
    assert set(got) == {("01001", 2015), ("01003", 2015), ("01001", 2016)}
    assert (got[("01001", 2015)].estimate, got[("01001", 2015)].moe) == (51000.0, 900.0)
    assert got[("01003", 2015)].estimate is None and got[("01003", 2015)].note == "N"
    side = spark.read.parquet(quarantine).collect()
    assert [(r.geoid, r.estimate_text, r.moe_text) for r in side] == [("01003", "N", "***")]


def test_cohort_written_by_year(spark, sf0001, tmp_path):
    out = str(tmp_path / "cohort")
    cohort = living.young_adult_cohort(spark, sf0001, output_path=out)
    assert sorted(d for d in os.listdir(out) if d.startswith("year="))[0] == "year=1960"
    assert spark.read.parquet(out).count() == cohort.count()


def test_keyed_tables(spark, sf0001, tmp_path):
    incomes.write_income_change_table(spark, sf0001, str(tmp_path / "change"))
    stored = spark.read.parquet(str(tmp_path / "change"))
    assert stored.count() == incomes.income_change_table(spark, sf0001).count()
    assert stored.select("geoid").distinct().count() == stored.count()
    persons.write_batch_reconciliation(spark, sf0001, str(tmp_path / "batches"))
    assert spark.read.parquet(str(tmp_path / "batches")).where(F.col("status") == "superseded").count() >= 1
    maps.boundary_ingest(spark, sf0001, output_path=str(tmp_path / "outlines"))
    assert spark.read.parquet(str(tmp_path / "outlines")).count() == maps.boundary_ingest(spark, sf0001).count()

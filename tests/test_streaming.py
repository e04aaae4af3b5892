"""Streaming jobs on hand-built files arriving in order (all values made up for the test)."""

import datetime as dt

import pytest

from surveyframe.sources.tables import EXTRACT_BATCHES, PERSON_RECORDS
from surveyframe.streaming import persons as stream
from tests.tables import T0, batch, person


def _append(spark, folder, rows):
    data = [tuple(r.get(f.name) for f in PERSON_RECORDS.fields) for r in rows]
    spark.createDataFrame(data, PERSON_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def _manifest(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in EXTRACT_BATCHES.fields) for r in rows], EXTRACT_BATCHES)


def _run(spark, start, source, table, checkpoint):
    start(stream.read_person_stream(spark, source), table, checkpoint).awaitTermination()


def test_late_partner_and_resend(spark, tmp_path):
    source, slices, totals = str(tmp_path / "in"), str(tmp_path / "slices"), str(tmp_path / "totals")
    later = T0 + dt.timedelta(days=3)
    first = [person(2014, 1, 30, 1, 101, 6, 10.0, pernum=1, batch_id=1),   # head, no partner yet
             person(2014, 2, 25, 3, 301, 6, 10.0, pernum=1, batch_id=1),   # child at home
             person(2014, 2, 25, 3, 301, 6, 10.0, pernum=1, batch_id=1),   # exact copy
             person(2014, 3, 30, 1, 101, 6, 5.0, pernum=1, batch_id=1),
             person(2014, 4, 30, 12, 1260, 6, 5.0, pernum=1, batch_id=1)]
    _append(spark, source, first)
    manifest = [batch(1, 2014, "f2014.csv.gz", T0)]
    _run(spark, stream.start_household_slices, source, slices, str(tmp_path / "ck1"))
    _run(spark, stream.start_person_totals, source, totals, str(tmp_path / "ck2"))
    shares = {r.arrangement: r.value for r in
              stream.home_vs_married_from_slices(spark, slices, _manifest(spark, manifest)).collect()}
    # No one is Married yet, so every share of the year is unknown.
    assert shares == {"Home": None, "Married": None}

    # A partner of household 1 arrives late in the same batch; the head becomes Married.
    _append(spark, source, [person(2014, 1, 29, 11, 1114, 6, 10.0, pernum=2, batch_id=1, ingested_at=later)])
    _run(spark, stream.start_household_slices, source, slices, str(tmp_path / "ck1"))
    shares = {r.arrangement: r.value for r in
              stream.home_vs_married_from_slices(spark, slices, _manifest(spark, manifest)).collect()}
    assert shares["Home"] == pytest.approx(10 / 40) and shares["Married"] == pytest.approx(20 / 40)

    # A resend of the file replaces batch 1 entirely.
    resend = [person(2014, 9, 30, 2, 201, 1, 7.0, pernum=1, batch_id=2, ingested_at=later),
              person(2014, 9, 30, 1, 101, 1, 7.0, pernum=2, batch_id=2, ingested_at=later),
              person(2014, 9, 20, 3, 301, 6, 7.0, pernum=3, batch_id=2, ingested_at=later),
              person(2014, 8, 30, 1, 101, 6, 7.0, pernum=1, batch_id=2, ingested_at=later),
              person(2014, 8, 30, 12, 1260, 6, 7.0, pernum=2, batch_id=2, ingested_at=later)]
    _append(spark, source, resend)
    manifest.append(batch(2, 2014, "f2014.csv.gz", later))
    _run(spark, stream.start_household_slices, source, slices, str(tmp_path / "ck1"))
    _run(spark, stream.start_person_totals, source, totals, str(tmp_path / "ck2"))
    shares = {r.arrangement: r.value for r in
              stream.home_vs_married_from_slices(spark, slices, _manifest(spark, manifest)).collect()}
    assert shares["Home"] == pytest.approx(7 / 35) and shares["Married"] == pytest.approx(14 / 35)
    total = stream.person_totals(spark, totals, _manifest(spark, manifest)).collect()
    assert [(r.year, r.persons, r.weight) for r in total] == [(2014, 5, 35.0)]


def test_streamed_totals_match_statement(spark, sf0001, tmp_path):
    from surveyframe.sources.tables import read_table
    from tests.compare import assert_same_rows, duckdb_rows

    source = str(tmp_path / "in")
    read_table(spark, sf0001, "person_records").write.parquet(source)
    _run(spark, stream.start_person_totals, source, str(tmp_path / "totals"), str(tmp_path / "ck"))
    got = stream.person_totals(spark, str(tmp_path / "totals"), read_table(spark, sf0001, "extract_batches"))
    columns, expected = duckdb_rows(sf0001, stream.PERSON_TOTALS_SQL)
    assert got.columns == columns
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_rows_count_however_late_they_arrive(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from surveyframe.plans.living import home_vs_married
    from surveyframe.sources.tables import read_table
    from tests.compare import assert_same_rows, duckdb_rows

    source, totals, slices = (str(tmp_path / name) for name in ("in", "totals", "slices"))
    persons = read_table(spark, sf0001, "person_records")
    middle = persons.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    # The newer half is streamed to its end before the older half arrives.
    for part in (persons.where(F.col("ingested_at") > middle), persons.where(F.col("ingested_at") <= middle)):
        part.write.mode("append").parquet(source)
        _run(spark, stream.start_person_totals, source, totals, str(tmp_path / "ck1"))
        _run(spark, stream.start_household_slices, source, slices, str(tmp_path / "ck2"))
    batches = read_table(spark, sf0001, "extract_batches")
    _, expected = duckdb_rows(sf0001, stream.PERSON_TOTALS_SQL)
    assert_same_rows([tuple(r) for r in stream.person_totals(spark, totals, batches).collect()], expected)
    shares = stream.home_vs_married_from_slices(spark, slices, batches)
    assert_same_rows([tuple(r) for r in shares.collect()], [tuple(r) for r in home_vs_married(spark, sf0001).collect()])


def test_small_files_share_a_micro_batch(spark, tmp_path):
    source, totals, slices = (str(tmp_path / name) for name in ("in", "totals", "slices"))
    rows = [person(2014, n, 25, 3, 301, 6, 10.0, pernum=1, batch_id=1) for n in range(5)]
    for row in rows:
        _append(spark, source, [row, row])  # an exact copy each
    _run(spark, stream.start_person_totals, source, totals, str(tmp_path / "ck1"))
    _run(spark, stream.start_household_slices, source, slices, str(tmp_path / "ck2"))
    for table in (totals, slices):
        assert spark.read.parquet(table).select("epoch").distinct().count() == 1
    got = stream.person_totals(spark, totals, _manifest(spark, [batch(1, 2014, "f2014.csv.gz", T0)])).collect()
    assert [(r.persons, r.weight) for r in got] == [(5, 50.0)]


def test_state_follows_cores_not_shuffle_partitions(spark, tmp_path):
    source, setting = str(tmp_path / "in"), "spark.sql.shuffle.partitions"
    _append(spark, source, [person(2014, 1, 25, 3, 301, 6, 10.0, pernum=1, batch_id=1)])
    before = spark.conf.get(setting)
    spark.conf.set(setting, 50)
    try:
        query = stream.start_person_totals(stream.read_person_stream(spark, source), str(tmp_path / "totals"), str(tmp_path / "ck"))
        query.awaitTermination()
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
    parts = {state.numShufflePartitions for state in query.lastProgress.stateOperators}
    assert parts == {2 * spark.sparkContext.defaultParallelism}

"""Batch supersession, copies, idempotent loading and reconciliation."""

import datetime as dt

import pytest

from surveyframe.plans import persons
from surveyframe.sources.extracts import distinct_whole_rows, ingest_person_batches, read_person_table
from surveyframe.sources.tables import read_table
from tests.tables import T0, batch, person, write_tables

LATER = T0 + dt.timedelta(days=10)


@pytest.fixture()
def root(spark, tmp_path):
    people = [
        person(2014, 1, 25, 3, 301, 1, 10.0, pernum=1, batch_id=1),
        person(2014, 1, 25, 3, 301, 1, 10.0, pernum=1, batch_id=1),            # exact copy
        person(2014, 2, 30, 1, 101, 1, 20.0, pernum=1, batch_id=1),
        person(2014, 1, 25, 3, 301, 1, 12.0, pernum=1, batch_id=2,              # resend, corrected weight
               ingested_at=LATER),
        person(2014, 2, 30, 1, 101, 1, 20.0, pernum=1, batch_id=2, ingested_at=LATER + dt.timedelta(days=3)),
        person(2015, 5, 40, 1, 101, None, 0.0, pernum=1, batch_id=3),            # fails validation
        person(2015, 6, 40, 1, 101, 1, 9.0, pernum=1, batch_id=99),              # unknown batch
    ]
    batches = [batch(1, 2014, "f2014.csv.gz", T0, 3), batch(2, 2014, "f2014.csv.gz", LATER, 2),
               batch(3, 2015, "f2015.csv.gz", T0, 5)]
    return write_tables(spark, str(tmp_path / "tables"), person_records=people, extract_batches=batches)


def test_current_rows_drop_superseded_unknown_and_copies(spark, root):
    rows = persons.person_batch_ingest(spark, root).collect()
    assert sorted((r.serial, r.batch_id, r.perwt) for r in rows) == [(1, 2, 12.0), (2, 2, 20.0), (5, 3, 0.0)]
    assert len(rows[0]) == 27


@pytest.mark.parametrize("copies", [2, 5000])  # 5000 copies are more than a partition's share
def test_whole_rows_are_distinct_and_not_gathered_before_their_shuffle(spark, copies):
    rows = spark.range(4000).selectExpr("1L batch_id", "id div 2 serial", "2014 year", "1 pernum",
                                        "if(id % 3 = 0, null, id % 2) age", "if(id % 5 = 0, null, 'a') note")
    rows = rows.union(rows.where("serial = 7").crossJoin(spark.range(copies)).drop("id")).union(rows.where("serial < 9"))
    got = distinct_whole_rows(rows)
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.dropDuplicates().collect()))
    # Only rows with very many copies are combined before the shuffle.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.count("Aggregate") == (copies == 5000)
    assert distinct_whole_rows(rows.where("false")).count() == 0


def test_ingest_deals_persons_out_before_copies_are_removed(spark, sf0001):
    plan = persons.person_batch_ingest(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and "Aggregate [serial" not in plan


def test_quarantine_reason_is_first_failed_rule(spark, root):
    rows = persons.person_quarantine(spark, root).collect()
    assert [(r.serial, r.reason) for r in rows] == [(5, "bad_weight")]


def test_reconciliation(spark, root):
    got = {r.batch_id: r for r in persons.batch_reconciliation(spark, root).collect()}
    assert got[1].delivered_rows == 3 and got[1].distinct_rows == 2 and got[1].status == "superseded"
    assert got[1].mismatch is False
    assert got[2].status == "current" and got[2].late_rows == 1 and got[2].mismatch is False
    assert got[3].delivered_rows == 1 and got[3].mismatch is True


def test_orphans(spark, root):
    assert [(r.batch_id, r.rows) for r in persons.orphan_person_rows(spark, root).collect()] == [(99, 1)]


def test_loading_twice_adds_nothing_and_resends_replace(spark, root, tmp_path):
    people, batches = read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches")
    table = str(tmp_path / "person_table")
    first = {r.batch_id for r in ingest_person_batches(people, batches, table, str(tmp_path / "q")).collect()}
    assert first == {2, 3}
    again = ingest_person_batches(people, batches, table).collect()
    assert again == []
    stored = read_person_table(spark, table, batches)
    assert stored.count() == 3
    assert sorted(r.perwt for r in stored.where("serial = 1").collect()) == [12.0]
    quarantined = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r.serial, r.reason) for r in quarantined] == [(5, "bad_weight")]


def test_household_checks(spark, tmp_path):
    people = [person(2014, 1, 30, 1, 101, 1, 1.0, pernum=1), person(2014, 1, 30, 1, 101, 1, 1.0, pernum=2),
              person(2014, 2, 30, 2, 201, 1, 1.0, pernum=1), person(2014, 3, 30, 1, 101, 1, 1.0, pernum=1),
              person(2014, 3, 30, 2, 201, 1, 1.0, pernum=2), person(2014, 3, 30, 2, 201, 1, 1.0, pernum=3),
              person(2014, 4, 30, 1, 101, 1, 1.0, pernum=1), person(2014, 4, 8, 3, 301, 6, 1.0, pernum=2),
              person(2014, 4, 20, 11, 1114, 6, 1.0, pernum=3)]
    root = write_tables(spark, str(tmp_path), person_records=people, extract_batches=[batch(2014, 2014)])
    problems = {r.serial: r.problem for r in persons.household_structure_check(spark, root).collect()}
    assert problems == {1: "many_heads", 2: "no_head", 3: "many_spouses"}
    roll = {r.serial: r for r in persons.household_rollup(spark, root).collect()}
    assert (roll[4].persons, roll[4].heads, roll[4].children, roll[4].partners) == (3, 1, 1, 1)

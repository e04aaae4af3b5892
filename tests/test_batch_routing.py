"""Matching rows to current batches gives the same rows whichever way it runs.

The batch list is broadcast when its size is within a bound; beyond it,
large batches are routed through a short broadcast list and the rest
match by a shuffle. Both ways are run here on made-up batches: one batch
holding most rows, a superseded resend, an unknown batch and copies.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveyframe.plans import living, persons
from surveyframe.sources.extracts import (
    BROADCAST_BATCHES_OPTION, current_person_rows, large_batches, rows_of_current_batches,
)
from surveyframe.sources.tables import read_table
from tests.tables import T0, batch, person, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = []
    for i in range(400):  # batch 1 holds most rows
        rows.append(person(2014, 1000 + i // 3, 20 + i % 15, 1 if i % 3 == 0 else 3, 101, 6, 1.0 + i % 7,
                           pernum=1 + i % 3, batch_id=1))
    rows += [dict(rows[0]), dict(rows[0]), dict(rows[5])]  # exact copies
    for b in (2, 3, 4):  # small batches; 3 is superseded by 4, 9 is unknown
        rows += [person(2014, 10 * b + j, 25, 1, 101, 6, 2.0, pernum=1, batch_id=b) for j in range(5)]
    rows += [person(2014, 99, 25, 3, 301, 6, 2.0, pernum=1, batch_id=9)]
    later = T0 + dt.timedelta(days=3)
    manifest = [batch(1, 2014, "big.csv"), batch(2, 2014, "a.csv"), batch(3, 2014, "b.csv"),
                batch(4, 2014, "b.csv", received_at=later)]
    return write_tables(spark, str(tmp_path_factory.mktemp("routing")), person_records=rows,
                        extract_batches=manifest)


def _both_ways(spark, build):
    broadcast = sorted(tuple(r) for r in build().collect())
    spark.conf.set(BROADCAST_BATCHES_OPTION, "0")
    try:
        routed = sorted(tuple(r) for r in build().collect())
    finally:
        spark.conf.unset(BROADCAST_BATCHES_OPTION)
    return broadcast, routed


def test_current_rows_match_both_ways(spark, root):
    people, manifest = read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches")
    broadcast, routed = _both_ways(spark, lambda: current_person_rows(people, manifest))
    assert broadcast == routed
    assert {r[people.columns.index("batch_id")] for r in routed} == {1, 2, 4}
    assert len(routed) == 400 + 5 + 5


def test_raw_rows_match_both_ways(spark, root):
    people, manifest = read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches")
    broadcast, routed = _both_ways(spark, lambda: rows_of_current_batches(people, manifest))
    assert broadcast == routed and len(routed) == 403 + 5 + 5


@pytest.mark.parametrize("analysis", [living.home_vs_married, living.all_arrangement_shares,
                                      persons.approx_households, persons.weighted_population])
def test_analyses_match_both_ways(spark, root, analysis):
    broadcast, routed = _both_ways(spark, lambda: analysis(spark, root))
    assert len(broadcast) == len(routed)
    for a, b in zip(broadcast, routed):
        assert a == pytest.approx(b)


def test_large_batches_are_few(spark, root):
    people = read_table(spark, root, "person_records")
    assert [r.batch_id for r in large_batches(people, partitions=8).collect()] == [1]
    # With as many partitions as rows every batch is over 1/P; the bound still holds.
    assert large_batches(people, partitions=people.count()).count() <= people.count()
    assert large_batches(people.where(F.lit(False)), partitions=8).count() == 0

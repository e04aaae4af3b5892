"""Small hand-built stored tables for tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from surveyframe.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def person(year, serial, age, relate, related, marst, perwt, pernum=None, batch_id=None, **other):
    row = {f.name: None for f in SCHEMAS["person_records"].fields}
    row.update(serial=serial, year=year, age=age, relate=relate, related=related, marst=marst,
               perwt=perwt, pernum=pernum, batch_id=batch_id if batch_id is not None else year,
               sex=1, educ=7, empstat=1, wkswork2=6, uhrswork=40, statefip=6, hhwt=100.0,
               ingested_at=T0)
    row.update(other)
    return row


def batch(batch_id, year, file_name=None, received_at=T0, declared_rows=0):
    return {"batch_id": batch_id, "year": year, "file_name": file_name or f"extract_{year}.csv.gz",
            "received_at": received_at, "declared_rows": declared_rows, "layout": "csv"}


def write_tables(spark, root, **tables):
    """Write each named table (a list of dicts) under ``root`` with its declared schema."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
    return root


def numbered(rows):
    """Give each person a distinct ``pernum`` within its household, in order."""
    seen = {}
    for r in rows:
        key = (r["serial"], r["year"], r["batch_id"])
        if r["pernum"] is None:
            seen[key] = seen.get(key, 0) + 1
            r["pernum"] = seen[key]
    return rows

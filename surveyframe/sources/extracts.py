"""Person extracts delivered in batches: which deliveries count, and loading them.

A batch is *superseded* when another batch with the same file name was
received later; its rows are replaced by the resend. *Current rows* are the
person rows of known, non-superseded batches, each exact copy counted once.

Exact copies share ``(batch_id, serial, year, pernum)``, so deduplicating a
projection that keeps those four columns is the same as deduplicating whole
rows; jobs that need only some columns project first and shuffle less.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.session import checkpoint_root
from surveyframe.sources.tables import PERSON_RECORDS, read_table

PERSON_COLUMNS = [f.name for f in PERSON_RECORDS.fields]
COPY_KEY = ["batch_id", "serial", "year", "pernum"]
PERSON_KEY = ["serial", "year", "pernum"]


def batch_status(batches: DataFrame) -> DataFrame:
    """Each batch with ``status``: ``current``, or ``superseded`` by a later resend of its file."""
    latest = batches.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
    return (batches.join(latest, "file_name", "inner")
            .withColumn("status", F.when(F.col("received_at") < F.col("_latest"), F.lit("superseded"))
                        .otherwise(F.lit("current")))
            .select(*batches.columns, "status"))


def current_batches(batches: DataFrame) -> DataFrame:
    """Batches not superseded by a later delivery of the same file."""
    return batch_status(batches).where(F.col("status") == "current").drop("status")


def rows_of_current_batches(persons: DataFrame, batches: DataFrame,
                            sized_by: DataFrame | None = None) -> DataFrame:
    """Person rows whose batch is known and current; copies are still repeated.

    Matched as in :func:`current_person_rows`, so a very large batch is
    never gathered in one task. ``sized_by`` is the table batch sizes are
    measured on (default: ``persons``).
    """
    return _match_current(persons, persons if sized_by is None else sized_by, batches)


# Slots that copies are counted in, for each shuffle partition.
COPY_SLOTS = 64


def crowded_slots(rows: DataFrame, slot: Column, partitions: int) -> list[int]:
    """Values of ``slot`` that hold more than ``1/partitions`` of ``rows``; there are fewer than ``partitions``."""
    sizes = rows.groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.select(F.sum("_rows")).scalar()
    return [r["_slot"] for r in sizes.where(F.col("_rows") * F.lit(partitions) > total).collect()]


def distinct_whole_rows(rows: DataFrame) -> DataFrame:
    """The same rows as ``rows.dropDuplicates()``, with less held in each task.

    ``dropDuplicates`` gathers the distinct rows of a scan task before it
    shuffles them. Few person rows have copies, so that is nearly all the task
    read, and it spills. Here rows are shuffled by copy key as they are read,
    and copies are dropped in the sorted partitions.

    A row with very many copies would fill one partition. Rows are therefore
    counted first, in slots of the copy key's hash; those of crowded slots are
    combined before their shuffle. This reads the copy key once more.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(F.xxhash64(*COPY_KEY), F.lit(COPY_SLOTS * partitions))
    crowded = crowded_slots(rows, slot, partitions)
    # Sorted by copy key first, which settles nearly every comparison.
    copies = Window.partitionBy(*COPY_KEY, *[c for c in rows.columns if c not in COPY_KEY]).orderBy(*COPY_KEY)
    distinct = (rows.where(~slot.isin(crowded)).repartition(*COPY_KEY)
                .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy"))
    return distinct.union(rows.where(slot.isin(crowded)).dropDuplicates()) if crowded else distinct


def current_person_rows(persons: DataFrame, batches: DataFrame,
                        columns: Sequence[str] | None = None,
                        where: Column | None = None, stored: bool = False) -> DataFrame:
    """Distinct current person rows, optionally filtered and projected.

    ``where`` is applied first so it reaches the Parquet scan; ``columns``
    keeps the copy key for deduplication and drops ``batch_id`` afterwards
    unless it was asked for.

    Copies collapse first, in an aggregate over the copy key that is
    combined map-side before any shuffle. Rows are then matched to the
    current batches by ``batch_id``. When the batch manifest has at most
    :data:`BROADCAST_BATCHES` rows (checked by counting it), the current list is
    broadcast and nothing shuffles by batch. A larger list would be matched
    by a shuffle on ``batch_id`` that puts all rows of one batch in one
    task, so then batches holding more than ``1/P`` of the whole person
    table (``P`` the shuffle partition count; see :func:`large_batches`)
    are decided through a broadcast list of at most ``P`` entries, and their
    rows are spread over ``P`` join keys that match nothing; every other row
    is matched by its ``batch_id``, and no other batch holds more than one
    partition's share of the table. Sizes are measured on the unfiltered
    table, so every call over the same table shares that one small job.

    ``stored`` says that ``persons`` are quick to read a second time; copies
    are then removed by :func:`distinct_whole_rows`, made for wide rows.
    """
    rows = persons if where is None else persons.where(where)
    wanted = list(columns) if columns is not None else list(persons.columns)
    kept = wanted + [c for c in COPY_KEY if c not in wanted]
    rows = rows.select(*kept)
    distinct = distinct_whole_rows(rows) if stored else rows.dropDuplicates()
    return _match_current(distinct, persons, batches).select(*wanted)


# Largest number of current batch ids matched by a broadcast join (a few tens
# of megabytes as a hash table); the session option overrides it.
BROADCAST_BATCHES = 2_000_000
BROADCAST_BATCHES_OPTION = "surveyframe.batches.broadcastLimit"


def large_batches(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Batches holding more than ``1/partitions`` of ``rows`` (column ``batch_id``).

    Sizes are counted per batch (combined map-side) and compared with the
    total, a scalar subquery. At most ``partitions`` batches qualify, so the
    result has a size bound whatever the data size.
    """
    spark = rows.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.select(F.sum("_rows")).scalar()
    return sizes.where(F.col("_rows") * F.lit(partitions) > total).select("batch_id")


_MANIFEST_ROWS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _manifest_rows(batches: DataFrame) -> int:
    """Rows in the batch manifest, counted once per DataFrame (a stored table's count reads only file footers)."""
    if batches not in _MANIFEST_ROWS:
        _MANIFEST_ROWS[batches] = batches.count()
    return _MANIFEST_ROWS[batches]


def _match_current(distinct: DataFrame, sized_by: DataFrame, batches: DataFrame) -> DataFrame:
    spark = distinct.sparkSession
    current = current_batches(batches).select("batch_id")
    limit = int(spark.conf.get(BROADCAST_BATCHES_OPTION, str(BROADCAST_BATCHES)))
    if _manifest_rows(batches) <= limit:
        # Size checked (the current list is part of the manifest): it is
        # broadcast, so rows never shuffle by batch.
        ids = F.broadcast(current.select(F.col("batch_id").alias("_current_batch")))
        return distinct.join(ids, distinct["batch_id"] == ids["_current_batch"], "left_semi")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = current.select(F.col("batch_id").alias("_mark"), F.lit(True).alias("_current"))
    large = large_batches(sized_by.select("batch_id"), partitions)
    routes = (large.join(marks, large["batch_id"] == marks["_mark"], "left")
              .select(F.col("batch_id").alias("_large"), F.coalesce(F.col("_current"), F.lit(False)).alias("_large_current")))
    tagged = distinct.join(F.broadcast(routes), distinct["batch_id"] == routes["_large"], "left")
    is_large = F.col("_large").isNotNull()
    spread_by = [c for c in distinct.columns if c != "batch_id"]
    keyed = tagged.select(
        "*", F.when(~is_large, F.col("batch_id")).alias("_key"),
        F.when(is_large, F.pmod(F.xxhash64(*spread_by), F.lit(partitions))).otherwise(F.lit(0)).alias("_spread"))
    targets = current.select(F.col("batch_id").alias("_target"), F.lit(0).alias("_slot"))
    matched = keyed.join(targets, (keyed["_key"] == targets["_target"]) & (keyed["_spread"] == targets["_slot"]), "left")
    keep = F.when(is_large, F.col("_large_current")).otherwise(F.col("_target").isNotNull())
    return matched.where(keep).select(*distinct.columns)


def load_current_persons(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
                         where: Column | None = None) -> DataFrame:
    """Distinct current person rows of the tables stored under ``root``."""
    return current_person_rows(read_table(spark, root, "person_records"),
                               read_table(spark, root, "extract_batches"), columns, where)


# Validation rules in the order they are checked; the first failure is the reason.
def validation_reason() -> Column:
    """The first validation rule a person row fails, or null when it passes."""
    perwt, age, sex = F.col("perwt"), F.col("age"), F.col("sex")
    return (F.when(perwt.isNull() | (perwt <= 0), F.lit("bad_weight"))
            .when(age.isNull() | (age < 0) | (age > 120), F.lit("bad_age"))
            .when(F.col("relate").isNull() | F.col("related").isNull(), F.lit("missing_relate"))
            .when(~F.coalesce(sex.isin(1, 2), F.lit(False)), F.lit("bad_sex"))
            .when(F.col("marst").isNull(), F.lit("bad_marst"))
            .when(F.col("educ").isNull() | (F.col("educ") == 99), F.lit("bad_educ")))


def quarantined_rows(current: DataFrame) -> DataFrame:
    """Current rows failing validation, with the first failed rule as ``reason``."""
    return (current.withColumn("reason", validation_reason())
            .where(F.col("reason").isNotNull())
            .select("serial", "year", "pernum", "batch_id", "reason"))


def batch_reconciliation(persons: DataFrame, batches: DataFrame, late_after: str = "1 day") -> DataFrame:
    """Declared against delivered rows per batch, with its status and late rows.

    Copies are first counted per distinct row (a map-side combined
    aggregate over the copy key, which copies share), then rolled up per
    batch; batches with no rows keep zeros.
    """
    arrival = batches.select("batch_id", F.col("received_at").alias("_received"))
    per_row = persons.groupBy(*COPY_KEY, "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    # Rolled up to batch and ingest time before the arrival time is joined,
    # so the join sees a few rows per batch, however large the batch.
    per_time = (per_row.groupBy("batch_id", "ingested_at")
                .agg(F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_distinct"))
                .join(arrival, "batch_id", "left")
                .withColumn("_late", F.col("ingested_at") > F.col("_received") + F.expr(f"INTERVAL {late_after}")))
    per_batch = per_time.groupBy("batch_id").agg(
        F.sum("_copies").alias("delivered_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.sum(F.when(F.col("_late"), F.col("_copies")).otherwise(0)).alias("late_rows"),
    )
    status = batch_status(batches)
    return (status.join(per_batch, "batch_id", "left")
            .select(
                "batch_id", "file_name", "year", "received_at", "declared_rows",
                F.coalesce("delivered_rows", F.lit(0)).cast("bigint").alias("delivered_rows"),
                F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                (F.col("declared_rows") != F.coalesce("delivered_rows", F.lit(0))).alias("mismatch"),
                "status",
                F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
            ))


def resends(batches: DataFrame) -> DataFrame:
    """Batches that deliver a file again: (batch_id, previous_batch_id).

    The previous delivery is the latest that came earlier; of equally late ones, that with the largest id.
    """
    arrivals = batches.groupBy("file_name", "received_at").agg(F.max("batch_id").alias("_last"))
    previous = F.lag("_last").over(Window.partitionBy("file_name").orderBy("received_at"))
    known = arrivals.select("file_name", "received_at", previous.alias("previous_batch_id")).where("previous_batch_id is not null")
    return batches.join(known, ["file_name", "received_at"]).select("batch_id", "previous_batch_id")


# Join keys that one batch's person rows are spread over.
BATCH_SALTS = 32


def resend_changes(persons: DataFrame, batches: DataFrame) -> DataFrame:
    """What each resend changed: one row per resend and person that it added, removed or corrected.

    Both deliveries' rows are brought together by person and compared column
    by column, where null equals only null; copies count once. A batch meets
    its comparisons under several join keys and is then spread by person, so
    a large one never sits in one task.
    """
    pairs = resends(batches)
    salt = F.explode(F.sequence(F.lit(0), F.lit(BATCH_SALTS - 1))).alias("_salt")
    sides = (pairs.select(F.col("batch_id").alias("_delivery"), F.col("batch_id").alias("_resend"), "previous_batch_id", F.lit(True).alias("_new"), salt)
             .union(pairs.select("previous_batch_id", "batch_id", "previous_batch_id", F.lit(False), salt)))
    compared = sorted(set(persons.columns) - {*PERSON_KEY, "batch_id", "ingested_at"})
    rows = persons.select(*PERSON_KEY, *compared, "batch_id").join(
        sides, (F.col("batch_id") == F.col("_delivery")) & (F.pmod(F.xxhash64(*PERSON_KEY), F.lit(BATCH_SALTS)) == F.col("_salt")))
    new, old = F.col("_new"), ~F.col("_new")
    # Copies are equal, so any of a delivery's rows for a person will do.
    people = rows.groupBy(F.col("_resend").alias("batch_id"), "previous_batch_id", *PERSON_KEY).agg(
        F.max(new).alias("_in_new"), F.max(old).alias("_in_old"),
        *[F.max(F.when(side, F.col(c))).alias(f"{name}_{c}") for side, name in ((old, "old"), (new, "new")) for c in compared])
    both = F.col("_in_new") & F.col("_in_old")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in compared]))
    change = (F.when(~F.col("_in_old"), F.lit("added")).when(~F.col("_in_new"), F.lit("removed"))
              .when(F.size("changed_columns") > 0, F.lit("changed")))
    return (people.withColumn("changed_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
            .select("batch_id", "previous_batch_id", *PERSON_KEY, change.alias("change"), "changed_columns", "old_perwt", "new_perwt")
            .where("change is not null"))


def orphan_rows(persons: DataFrame, batches: DataFrame) -> DataFrame:
    """Row counts per ``batch_id`` missing from the manifest (copies counted each time).

    Rows are counted per batch first (combined map-side), so the check
    against the manifest joins one row per batch and a large batch never
    sits in one task.
    """
    known = batches.select(F.col("batch_id").alias("_known"))
    per_batch = persons.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_batch.join(known, per_batch["batch_id"] == known["_known"], "left_anti")


def ingest_person_batches(persons: DataFrame, batches: DataFrame, table_path: str,
                          quarantine_path: str | None = None) -> DataFrame:
    """Load current batches into a person table; every row is stored once, whenever it arrives.

    The table is partitioned by ``year`` and ``batch_id``. Delivered rows are
    merged with what the table holds of their batches, and a batch is written
    again (dynamic partition overwrite) if that adds rows, so late rows of a
    loaded batch are not lost and loading the same rows again changes nothing.
    Superseded batches stay on disk but are excluded by :func:`read_person_table`.
    Quarantined rows (with their reason) go to ``quarantine_path`` the same way,
    before the persons: a job stopped in between loads its batches again.
    Returns the ids of the batches this call wrote.
    """
    spark = persons.sparkSession
    checkpoint_root(spark)
    current = current_batches(batches).select(F.col("batch_id").alias("_current"))
    rows = persons.join(current, persons["batch_id"] == current["_current"], "left_semi")
    stored = _stored_persons(spark, table_path)
    if stored is not None:
        delivered = rows.select("batch_id").distinct()
        rows = rows.unionByName(stored.select(*rows.columns).join(delivered, "batch_id", "left_semi").select(*rows.columns))
    rows = rows.dropDuplicates().checkpoint()
    if stored is not None:
        before = stored.groupBy("batch_id").agg(F.count("*").alias("_before"))
        grown = (rows.groupBy("batch_id").agg(F.count("*").alias("_now")).join(before, "batch_id", "left")
                 .where(F.col("_now") > F.coalesce("_before", F.lit(0))).select("batch_id"))
        rows = rows.join(grown, "batch_id", "left_semi").select(*rows.columns).checkpoint()
    if quarantine_path:
        _overwrite_batches(rows.withColumn("reason", validation_reason()).where(F.col("reason").isNotNull()), quarantine_path)
    _overwrite_batches(rows, table_path)
    return rows.select("batch_id").distinct()


def _overwrite_batches(rows: DataFrame, path: str) -> None:
    """Replace the partitions that ``rows`` holds; rebalancing gives each a few files of even size."""
    (rows.hint("rebalance", F.col("year"), F.col("batch_id")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "batch_id").parquet(path))


def _stored_persons(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(PERSON_RECORDS).parquet(table_path)
    except Exception as exc:  # the table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_person_table(spark: SparkSession, table_path: str, batches: DataFrame) -> DataFrame:
    """Distinct current person rows from a table written by :func:`ingest_person_batches`."""
    stored = spark.read.schema(PERSON_RECORDS).parquet(table_path).select(*PERSON_COLUMNS)
    return current_person_rows(stored, batches)

"""Filling missing survey answers from similar persons (nearest-donor imputation)."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Answers that are filled, in alphabetical order.
ANSWERS = ["educ", "empstat", "inctot", "marst", "uhrswork", "wkswork2"]
UNKNOWN_EDUC = 99

# Household numbers searched together. A block holds the persons of one year,
# age and sex in at most this many households, whatever the size of the table.
DONOR_BLOCK = 1_000_000


def fill_from_donors(people: DataFrame, block: int = DONOR_BLOCK, source: DataFrame | None = None) -> DataFrame:
    """Persons with their missing answers taken from one similar, complete person each.

    An answer is missing if it is null, or 99 in ``educ``. The donor has the
    same year, age and sex and, if the person's own ``empstat`` is known, the
    same ``empstat``; it is the nearest before the person in the order of
    ``serial``, then ``pernum``, or else the first one after. Persons without a
    donor, or of unknown age or sex, stay as they are. Adds ``filled`` (names
    of the answers filled, in alphabetical order), ``donor_serial`` and
    ``donor_pernum``.

    Similar persons are searched in blocks of household numbers. Each block's
    last donor is handed on to the blocks after it, so results do not depend
    on ``block`` and no group of similar persons has to fit in one task.
    Whole rows are shuffled once for this. The blocks' last donors are taken
    from ``source`` (default: ``people``), which may hold the same persons
    with their copies: copies cannot change them, so they need not be removed
    a second time.
    """
    known = {c: F.col(c).isNotNull() for c in ANSWERS}
    known["educ"] = known["educ"] & (F.col("educ") != UNKNOWN_EDUC)
    complete = reduce(and_, known.values())
    offer = F.when(complete & F.col("age").isNotNull() & F.col("sex").isNotNull(), F.struct("serial", "pernum", *ANSWERS))
    in_block = F.floor(F.col("serial") / block).alias("_block")
    alike = ["year", "age", "sex"]

    # A donor serves persons of its own employment status and those of unknown status.
    status, unknown = F.coalesce(F.col("empstat").cast("string"), F.lit("unknown")), F.lit("unknown")
    # Sorted before offers are made: a task holds all its rows for a sort, and offers would widen each of them.
    ends = ((people if source is None else source).select(*alike, in_block, "serial", "pernum", *ANSWERS)
            .sortWithinPartitions(*alike, "_block", "empstat")
            .groupBy(*alike, "_block", "empstat").agg(F.min(offer).alias("_first"), F.max(offer).alias("_last"))
            .withColumn("_own", status)
            .withColumn("_status", F.explode(F.array_distinct(F.array("_own", unknown))))
            .groupBy(*alike, "_block", "_status").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    group = Window.partitionBy(*alike, "_status")
    so_far = group.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select(*alike, "_block", F.struct("_status", F.coalesce(
        F.last("_last", ignorenulls=True).over(so_far), F.min("_first").over(group)).alias("_donor")).alias("_entry"))
    handed_on = handed_on.groupBy(*alike, "_block").agg(F.map_from_entries(F.collect_list("_entry")).alias("_elsewhere"))

    # One shuffle serves both searches and the join, which all keep a block together.
    rows = people.select("*", in_block).repartition(*alike, "_block")

    def add_nearest(people: DataFrame, name: str, served: Column, *keys: str) -> DataFrame:
        """Add the last offer before each person whom ``served`` names, among those equal in ``keys``."""
        group = [*alike, "_block", *keys]
        before = Window.partitionBy(*group).orderBy("serial", "pernum").rowsBetween(Window.unboundedPreceding, -1)
        # Before offers are made, as above.
        in_order = people.sortWithinPartitions(*group, "serial", "pernum")
        return in_order.withColumn(name, F.when(served, F.last(offer, ignorenulls=True).over(before)))

    found = add_nearest(rows, "_any", ~complete & F.col("empstat").isNull())
    found = (add_nearest(found, "_same", ~complete & F.col("empstat").isNotNull(), "empstat")
             .join(handed_on, [*alike, "_block"], "left")
             .withColumn("_donor", F.when(~complete, F.coalesce("_any", "_same", F.col("_elsewhere")[status]))))
    filled = F.array_compact(F.array(*[F.when(~known[c] & F.col("_donor").isNotNull(), F.lit(c)) for c in ANSWERS]))
    answers = {c: F.when(known[c], F.col(c)).otherwise(F.coalesce(F.col(f"_donor.{c}"), F.col(c))) for c in ANSWERS}
    return found.select(*[answers[c].alias(c) if c in answers else F.col(c) for c in people.columns], filled.alias("filled"),
                        F.col("_donor.serial").alias("donor_serial"), F.col("_donor.pernum").alias("donor_pernum"))

"""An idempotent, log-structured sink for streaming aggregates in update mode.

Each micro-batch's changed groups are written to their own ``epoch``
partition with dynamic partition overwrite, so a micro-batch replayed after
a failure replaces its own output instead of adding to it. Readers take the
row of the highest epoch per key: an aggregate partially combined before
its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def write_epoch(updates: DataFrame, path: str, epoch: int) -> None:
    """Store one micro-batch's changed groups under ``epoch=<epoch>``."""
    (updates.withColumn("epoch", F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def state_partitions(spark: SparkSession) -> int:
    """How many parts the state of a new stream is cut into: two for each core, and no more than a shuffle has.

    Every micro-batch opens and commits each part, however few rows it holds. A stream keeps the number
    that it was first started with, so where executors come and go the session's own number stands.
    """
    wanted = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return wanted
    return min(wanted, 2 * spark.sparkContext.defaultParallelism)


def run_update_stream(aggregate: DataFrame, path: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start ``aggregate`` in update mode, logging changed groups to ``path``."""
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(lambda batch, epoch: write_epoch(batch, path, epoch))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A stream copies the session's settings when it starts.
    settings = aggregate.sparkSession.conf
    before = settings.get(SHUFFLE_PARTITIONS)
    settings.set(SHUFFLE_PARTITIONS, state_partitions(aggregate.sparkSession))
    try:
        return writer.start()
    finally:
        settings.set(SHUFFLE_PARTITIONS, before)


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key logged by :func:`run_update_stream`."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    newest = F.max_by(F.struct(*values), F.col("epoch"))
    return (log.groupBy(*keys).agg(newest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))

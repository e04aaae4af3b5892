"""Streaming upsert of published estimates as releases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from surveyframe.sources.estimates import upsert_estimates
from surveyframe.sources.tables import AREA_ESTIMATES


def read_release_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Published estimate files under ``path`` as a stream, oldest file first."""
    return (spark.readStream.schema(AREA_ESTIMATES).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def start_estimate_upserts(stream: DataFrame, table_path: str, checkpoint: str,
                           quarantine_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of releases into the estimate table.

    The merge keeps the latest release per key, so replaying a micro-batch
    after a failure leaves the table as it was.
    """
    writer = (stream.writeStream
              .foreachBatch(lambda batch, epoch: upsert_estimates(batch, table_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Writing results: new tables that must not already exist, and reuse of a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store ``df`` as Parquet at ``path``; fails if something is already there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_new_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as catalog table ``name`` and open it; fails, changing nothing, if the name is taken.

    With ``partition_by`` rows are first brought together by these columns, so each partition
    gets a few files of even size; the columns come last in the stored table.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def reuse(df: DataFrame) -> DataFrame:
    """Keep a result for several later actions, spilling to disk rather than recomputing.

    Lost cached blocks are recomputed from lineage; to cut lineage, use
    ``df.checkpoint()`` with the shared checkpoint folder instead.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)

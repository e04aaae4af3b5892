"""Combine what documents hold over the whole corpus, and give it back to where they are.

Documents are dealt to groups. Each group sends its distinct keys with one value
each, as packed arrays; the values of a key are combined over all groups, and
every group gets its keys' results back. A key that occurs everywhere is sent
once by each group, so no task gathers its occurrences, and the memory of a task
follows the size of a group: raise ``spark.sql.shuffle.partitions`` with the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Summary = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def deal(documents: DataFrame, *carried: Column, finer: int = 1) -> DataFrame:
    """doc_id, text and the carried columns of all documents, with the number of their group: ``finer`` groups a partition."""
    groups = finer * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return documents.select("doc_id", "text", *carried, F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("group"))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where in sorted keys each shard begins; one more entry than shards."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.r_[0, np.searchsorted(keys, edges), len(keys)]


def combine(sent: DataFrame, ufunc: np.ufunc) -> DataFrame:
    """Sent keys combined over all groups: (group, shard, results), results in the order of the group's keys."""
    def merge(table: pa.Table) -> pa.Table:
        keys = [unpack(x) for x in table.column("keys").to_pylist()]
        values = numbers(table.column("values"))
        sizes = np.cumsum([len(x) for x in keys])
        joined = np.concatenate(keys)
        order = np.argsort(joined)
        ordered = joined[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        results = np.empty_like(values)
        results[order] = np.repeat(ufunc.reduceat(values[order], first), np.diff(first, append=len(ordered)))
        return pa.table({"group": table.column("group"), "shard": table.column("shard"),
                         "results": pa.array([pack(x) for x in np.split(results, sizes[:-1])], pa.binary())})

    return sent.groupBy("shard").applyInArrow(merge, "group int, shard int, results binary")


def pack(values: np.ndarray) -> bytes:
    """Sorted keys or small numbers, compressed byte by byte: their high bytes hardly change, so they take little space in a shuffle."""
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    size = 8 * int.from_bytes(packed[:8], "little")
    planes = pa.Codec("zstd").decompress(memoryview(packed)[8:], decompressed_size=size)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """The packed values of all rows, end to end."""
    return np.concatenate([np.empty(0, np.int64), *(unpack(x, np.int64) for x in column.to_pylist())])


def send(group: int, keys: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """A group's sorted keys and their values as one row for each shard."""
    at = shard_of(keys, shards)
    filled = [i for i in range(shards) if at[i] < at[i + 1]]
    return pa.table({"shard": pa.array(filled, pa.int32()), "group": pa.array([group] * len(filled), pa.int32()),
                     "keys": pa.array([pack(keys[at[i]:at[i + 1]]) for i in filled], pa.binary()),
                     "values": pa.array([pack(values[at[i]:at[i + 1]].astype(np.int64)) for i in filled], pa.binary())})


def share(groups: DataFrame, summarise: Summary, ufunc: np.ufunc, finer: int = 1) -> DataFrame:
    """``summarise`` gives a group's distinct sorted keys and values; returns them combined over all groups, in ``finer`` shards a partition."""
    shards = finer * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = groups.groupBy("group").applyInArrow(
        lambda table: send(table.column("group")[0].as_py(), *summarise(table), shards), "shard int, group int, keys binary, values binary")
    return combine(sent, ufunc)


def received(answers: pa.Table) -> np.ndarray:
    """The combined values of all keys that a group sent, in the order of its keys."""
    return numbers(answers.sort_by("shard").column("results"))


def distinct(keys: np.ndarray, values: np.ndarray, ufunc: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their values combined."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], ufunc.reduceat(values[order], first)

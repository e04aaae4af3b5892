"""Find groups of nearly equal vectors with products of quantised tiles.

Every vector is brought to length one and rounded to eight bits a component. The
products of whole tiles of rounded vectors, with a bound on what each vector lost
by rounding, tell for nearly every pair on which side of the threshold it lies.
Only pairs that the bounds leave open are computed again, in double precision.

Vectors are compared within their label. A large label is cut into blocks, and every
two blocks meet in one task, which sends on counts and one link a vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.components import connected_components
from surveyframe.session import checkpoint_root

# Components of a block's vectors; a task holds two blocks, about 50 MB.
BLOCK = 1 << 21
# Vectors of a tile; its products take 16 MB.
TILE = 2048
# More than single precision loses in a product of unit vectors.
SLACK = 1e-4


class Tile:
    """Unit vectors, the same rounded to eight bits, and a bound on the length of each difference."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1)[:, None]  # so that no square is too large or small
        self.exact = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        scale = np.abs(self.exact).max(axis=1) / 127
        codes = np.rint(self.exact / scale[:, None]).astype(np.int8)
        self.rounded = codes.astype(np.float32) * scale.astype(np.float32)[:, None]
        self.lost = np.linalg.norm(self.exact - self.rounded, axis=1) + SLACK / 4


def link_tiles(a: Tile, b: Tile, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    products = a.rounded @ b.rounded.T
    worst = a.lost.max() + b.lost.max() + a.lost.max() * b.lost.max()
    i, j = np.nonzero(products >= threshold - worst)
    found = products[i, j].astype(float)
    bound = a.lost[i] + b.lost[j] + a.lost[i] * b.lost[j]
    linked = found - bound >= threshold
    unsure = np.flatnonzero(~linked & (found + bound >= threshold))
    for at in range(0, len(unsure), 1 << 16):
        some = unsure[at:at + (1 << 16)]
        linked[some] = np.einsum("ij,ij->i", a.exact[i[some]], b.exact[j[some]]) >= threshold
    return i[linked], j[linked]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of every pair (a, b); ``root`` names each vector's tree by its smallest member."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(root, b, a)
        while (root[root] != root).any():
            root[:] = root[root]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def link_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, links, root): from every two blocks of a label, how many links each vector has there and the smallest that they lead to.

    ``vectors`` has id, kind (what must be equal for a comparison) and embedding.
    """
    shards = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # There are fewer of these labels than vectors, by a factor of BLOCK over a vector's length.
    large = (vectors.groupBy("kind").agg(F.ceil(F.sum(F.size("embedding")) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
             .withColumnRenamed("kind", "large"))
    dealt = (vectors.join(F.broadcast(large), F.col("kind") == F.col("large"), "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "kind", "embedding", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        table, alone = table.combine_chunks(), table.column("i")[0] == table.column("j")[0]
        order = np.lexsort((table.column("id").to_numpy(), table.column("own").to_numpy()))
        table = table.take(pa.array(order))
        ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
        once = np.r_[True, ids[1:] != ids[:-1]]
        table, ids, own = table.filter(pa.array(once)), ids[once], own[once]
        column = table.column("embedding").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        split = len(ids) if alone else int(np.searchsorted(own, table.column("j")[0].as_py()))
        starts = [*range(0, split, TILE), *range(split, len(ids), TILE), len(ids)]
        spans = list(zip(starts, starts[1:]))
        tiles = [Tile(_matrix(column.slice(a, b - a))) for a, b in spans]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x, (a, _) in enumerate(spans):
            for y, (b, _) in enumerate(spans):
                # One block alone is compared with itself; of two, each tile meets those of the other block.
                if (y < x) if alone else (a >= split or b < split):
                    continue
                i, j = link_tiles(tiles[x], tiles[y], threshold)
                if x == y:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i + a, minlength=len(ids)) + np.bincount(j + b, minlength=len(ids))
                join_roots(root, i + a, j + b)
        some = links > 0
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, root, ids)
        return pa.table({"id": ids[some], "links": links[some], "root": smallest[root[some]]})

    return (dealt.repartition(shards, "kind", "i", "j").groupBy("kind", "i", "j")
            .applyInArrow(compare, "id long, links long, root long"))


def group_similar_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per row: vec_id, n_links, component_id and kept.

    Vectors with the same label and length are linked if their cosine, in double precision, is at least
    ``threshold``. n_links counts the other vectors linked directly, component_id is the smallest vec_id that
    links lead to, and the vector with that id is kept. A vector is linked with nothing if it or its label is
    null, or it is empty, zero, or holds a null or a number that is not finite. Rows that share a vec_id and a
    label are one vector; rows without a vec_id have no component and are kept. Other columns are ignored.
    """
    checkpoint_root(embeddings.sparkSession)
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").alias("id"), F.struct("label", F.size(value).alias("length")).alias("kind"), "embedding")
    found = link_vectors(vectors, threshold).checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (embeddings.select("vec_id").join(counts, F.col("vec_id") == F.col("id"), "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

"""Find groups of nearly equal documents by b-bit MinHash.

Texts are compared as sets of five-word shingles. Minima of 128 hash functions
give 32 band keys, which bring similar texts together, and a signature of their
lowest four bits, which estimates the similarity of a candidate pair. What
passes is confirmed on the full sets.

Texts that bands connect form a family, and each family is compared in one
place, so a text is moved once however many partners it has. A large family is
cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.components import connected_components
from surveyframe.llm.words import find_words, mix, slices, text_bytes, window_hashes, window_starts
from surveyframe.session import checkpoint_root

SHINGLE = 5
# A pair at similarity 0.75 misses all bands with a probability of 5e-6.
BANDS, ROWS = 32, 4
BITS = 4
# Five standard deviations of an estimate from 128 minima at similarity 0.75.
MARGIN = 0.2
# Shingles of a block, which a task holds in memory twice.
BLOCK_SHINGLES = 2_000_000
# A list of up to so many documents is broadcast to where texts are read, about 100 MB; a longer one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z folded; a text of fewer words is one shingle."""
    words = find_words(*text_bytes(column), lower=True)
    hashes = window_hashes(words.hashes, SHINGLE)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(hashes[a:b - SHINGLE + 1])
        elif b > a:
            yield window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)
        else:
            yield np.empty(0, np.uint64)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest value of every hash function; sets are not empty."""
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values, found = np.concatenate(sets), np.empty((len(sets), BANDS * ROWS), np.uint32)
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for i, factor in enumerate(factors):
        found[:, i] = np.minimum.reduceat((values * factor >> np.uint64(32)).astype(np.uint32), first)
    return found


def pack(found: np.ndarray) -> np.ndarray:
    """The lowest four bits of each minimum, two in a byte."""
    low = (found & ((1 << BITS) - 1)).astype(np.uint8)
    return low[:, ::2] | low[:, 1::2] << BITS


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: equal entries, less those that are equal by chance."""
    differ = a ^ b
    differ |= differ >> 1
    differ |= differ >> 2
    equal = 1 - np.bitwise_count(differ & 0x11).sum(axis=1) / (BANDS * ROWS)
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def sign(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_shingles, two hashes of the whole set, band keys and the packed signature."""
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text")))
                some = [i for i, s in enumerate(sets) if len(s)]
                keys, packed = np.zeros((len(sets), BANDS), np.uint64), [None] * len(sets)
                if some:
                    found = minima([sets[i] for i in some])
                    bands = np.arange(BANDS, dtype=np.uint64)
                    for row in range(ROWS):
                        bands = mix(bands + found[:, row::ROWS])
                    keys[some] = bands
                    for i, signature in zip(some, pack(found)):
                        packed[i] = signature.tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                    pa.array([list(k) if p else None for k, p in zip(keys.view(np.int64), packed)], pa.list_(pa.int64())),
                    pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "sum", "xor", "bands", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        signatures, "doc_id long, n_shingles long, sum long, xor long, bands array<long>, signature binary")


def link_family(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first one that links lead to: similar sets, found by estimate and confirmed in full."""
    root, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    shingles, members = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(shingles), bool)
    for i in range(len(sets) - 1):
        others = slice(i + 1, None)
        open_pairs = root[others] != root[i]
        if not open_pairs.any():
            continue
        open_pairs &= estimate(signatures[i], signatures[others]) >= percent / 100 - MARGIN
        if not open_pairs.any():
            continue
        mine = members[first[i]:first[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[members[first[i + 1]:]], first[others] - first[i + 1], dtype=np.int64)
        own[mine] = False
        linked = open_pairs & (100 * shared >= percent * (sizes[i] + sizes[others] - shared))
        joined = np.unique(np.r_[root[i], root[others][linked]])
        root[np.isin(root, joined)] = joined[0]
    return root


def confirm(documents: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar in each family; ``families`` has node, family, n_shingles, signature."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    wanted = (families.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("node", "family", "signature", "own", other)
              .select("node", "family", "signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, sets, signatures = None, [], [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(nodes) > 1:
                root = link_family(sets, np.stack(signatures), percent)
                found = [(nodes[r], node) for r, node in zip(root, nodes) if nodes[r] != node]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

        for batch in batches:
            for part in slices(batch, "text"):
                keys = zip(*[part.column(name).to_pylist() for name in ("family", "i", "j")])
                for key, node, signature, found in zip(keys, part.column("node").to_pylist(), part.column("signature").to_pylist(),
                                                       shingle_sets(part.column("text"))):
                    if key != block:
                        yield from links()
                        block, nodes, sets, signatures = key, [], [], []
                    if len(found):
                        nodes.append(node)
                        sets.append(found)
                        signatures.append(np.frombuffer(signature, np.uint8))
        yield from links()

    key = ["family", "i", "j"]
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("node")).drop("doc_id")
    return texts.repartition(*key).sortWithinPartitions(*key, "node").mapInArrow(compare, "a long, b long")


def group_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Per document row: doc_id, n_shingles, component_id and kept.

    Documents whose shingle sets share at least ``percent`` of their union are linked; component_id is the
    smallest doc_id that links lead to, and the document with that id is kept. A null text or one without
    words is linked with nothing. Rows that share a doc_id are one document; rows without one are linked
    with nothing, have no component_id and are kept. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    signed = sign(documents).checkpoint()
    whole = ["n_shingles", "sum", "xor"]
    classes = signed.where("n_shingles > 0").groupBy(*whole).agg(F.min("doc_id").alias("first_id"))
    firsts = (signed.join(classes.select(*whole, F.col("first_id").alias("doc_id")), [*whole, "doc_id"], "left_semi")
              .dropDuplicates(["doc_id"]))
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    stars = bands.join(leaders, "band").where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    families = (connected_components(stars.checkpoint()).withColumnRenamed("component", "family")
                .join(firsts.select(F.col("doc_id").alias("node"), "n_shingles", "signature"), "node"))
    found = connected_components(confirm(documents, families, percent).distinct().checkpoint())
    component = F.coalesce("component", "first_id", "doc_id")
    return (signed.select("doc_id", *whole).join(classes, whole, "left")
            .join(found, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns."""
    gone = group_near_duplicates(documents).where("not kept").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*[documents[f"`{name}`"] for name in documents.columns])

"""A trie of conversations by their turns, to store or train on shared openings once.

A conversation is the path of its turns. All start in one container under the root. A
container with too many different conversations bursts: its head joins the upper trie,
and each next turn gets a container of its own. What remains is sorted, and one sweep
over a container's conversations gives all nodes from its head down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.session import checkpoint_root

# Bytes of a node's id, a hash of all turns up to it. The root's are 0.
ID = 16
ROOT = bytes(ID)
# A container of up to so many different conversations does not burst.
CONTAINER = 10_000
# Nodes of the upper trie at most: with more conversations, larger containers are kept whole.
HEADS = 100_000

NODE = pa.schema([("node_id", pa.binary()), ("depth", pa.int32()), ("parent_id", pa.binary()), ("first_conv_id", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                  ("saved_words", pa.int64()), ("above", pa.binary()), ("above_words", pa.binary())])
NODE_TYPES = ("node_id binary, depth int, parent_id binary, first_conv_id long, parent_conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_words long, above binary, above_words binary")


def collect_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of one turn each, ordered by ``turn``, a missing one first; equal ones by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def turn_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): node ids from the root to each conversation's end, and the words of each node's last turn.

    ``conversations`` has conv_id and turns, an array of structs with role and text, which may be empty.
    """
    # The role's length keeps role and text apart.
    own = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")))
    words = lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("turns").to_pylist():
                path = [ROOT]
                for turn in turns:
                    path.append(hashlib.md5(path[-1] + turn).digest())
                paths.append(b"".join(path))
            counts = [np.array([0, *found], "<i8").tobytes() for found in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(counts, pa.binary())],
                                             ["conv_id", "path", "words"])

    return (conversations.select("conv_id", F.transform("turns", own).alias("turns"), F.transform("turns", words).alias("words"))
            .mapInArrow(chain, "conv_id long, path binary, words binary"))


class Node:
    """An open node of the sweep."""

    def __init__(self, path: bytes, words: np.ndarray, depth: int):
        self.id, self.parent = path[ID * depth:ID * (depth + 1)], path[ID * (depth - 1):ID * depth] if depth else None
        self.depth, self.words, self.first, self.convs, self.leaves, self.saved = depth, int(words[depth]), None, 0, 0, 0
        self.children: list[Node] = []

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs

    def close(self) -> None:
        self.leaves = sum(child.leaves for child in self.children) or 1
        self.saved = (self.convs - 1) * self.words + sum(child.saved for child in self.children)

    def row(self, parent_first: int | None, above: tuple = (None, None)) -> tuple:
        return (self.id, self.depth, self.parent, self.first, parent_first, self.convs, len(self.children), self.leaves, self.saved, *above)


def sweep(rows: Iterator[tuple[int, bytes, bytes, int, int]]) -> Iterator[tuple]:
    """Rows of all nodes in containers, from their sorted conversations (depth of the head, path, words, smallest conv_id, copies).

    A node's row is given when its parent closes, as it names the parent's smallest conversation. A head's
    row has the path above it instead.
    """
    stack: list[Node] = []
    last: tuple = (-1, b"", b"")

    def close(depth: int) -> Iterator[tuple]:
        while stack and stack[-1].depth >= depth:
            node = stack.pop()
            node.close()
            for child in node.children:
                yield child.row(node.first)
                child.children = []
            if stack:
                stack[-1].add(node.first, node.convs)
                stack[-1].children.append(node)
            else:
                yield node.row(None, (last[1][:ID * node.depth], last[2][:8 * node.depth]))

    for head, path, packed, first, convs in rows:
        shared, end = head, len(path) // ID
        if last[0] == head and last[1][:ID * (head + 1)] == path[:ID * (head + 1)]:
            while shared < end and last[1][ID * shared:ID * (shared + 1)] == path[ID * shared:ID * (shared + 1)]:
                shared += 1
            yield from close(shared)
        else:
            yield from close(0)
        words = np.frombuffer(packed, "<i8")
        stack.extend(Node(path, words, depth) for depth in range(shared, end))
        stack[-1].add(first, convs)
        last = head, path, packed
    yield from close(0)


def upper_trie(groups: list[tuple[bytes, bytes, int, int, int, int, int]]) -> list[tuple]:
    """Rows of the burst heads, from what hangs directly below them: (path, words, smallest conv_id, conversations, children, leaves, saved)."""
    found: dict[bytes, list] = {}

    def add(path: bytes, words: bytes, first: int, *sums: int) -> None:
        node = found.setdefault(path, [words, first, 0, 0, 0, 0])
        node[1] = min(node[1], first)
        node[2:] = [a + b for a, b in zip(node[2:], sums)]

    by_depth: dict[int, set[bytes]] = {}
    for group in groups:
        add(*group)
        by_depth.setdefault(len(group[0]), set()).add(group[0])
    for size in range(max(by_depth), 0, -ID):
        for path in by_depth.get(size, ()):
            words, first, convs, _, leaves, saved = found[path]
            found[path][5] = saved = saved + (convs - 1) * int(np.frombuffer(words, "<i8")[-1])
            if size > ID:
                add(path[:-ID], words[:-8], first, convs, 1, leaves, saved)
                by_depth.setdefault(size - ID, set()).add(path[:-ID])
    return [(bytearray(path[-ID:]), len(path) // ID - 1, bytearray(path[-2 * ID:-ID]) if len(path) > ID else None, first,
             found[path[:-ID]][1] if len(path) > ID else None, convs, children, leaves, saved)
            for path, (_, first, convs, children, leaves, saved) in found.items()]


def build_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``paths``, which :func:`turn_paths` gives.

    node_id, depth, parent_id, first_conv_id (the smallest of its conversations), parent_conv_id (the parent's), n_convs,
    n_children, n_leaves (childless nodes from here down) and saved_words (words not repeated if each turn from here
    down is kept once). The root stands for no turn; without conversations there is no node. Equal conversations are
    merged first, so a frequent one is a single entry. One conversation's turns are held in memory together.
    """
    spark = paths.sparkSession
    checkpoint_root(spark)
    distinct = paths.groupBy("path", "words").agg(F.min("conv_id").alias("first"), F.count("*").alias("convs")).checkpoint()
    # Containers burst in one step: a node does if more different conversations than the limit pass through it.
    nodes = distinct.select("path", F.explode(F.sequence(F.lit(0), (F.length("path") / ID).cast("int") - 1)).alias("depth"))
    passed = nodes.groupBy(F.expr(f"substring(path, 1 + {ID} * depth, {ID})").alias("node_id")).agg(F.count("*").alias("passing"))
    total = distinct.agg(F.sum(F.length("path") / ID)).first()[0] or 0
    heads = {bytes(row.node_id) for row in passed.where(F.col("passing") > max(CONTAINER, total / HEADS)).select("node_id").collect()}
    burst = spark.sparkContext.broadcast(heads)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths, containers = [], []
            for path in batch.column("path").to_pylist():
                depth = 0
                while (container := path[ID * depth:ID * (depth + 1)]) in burst.value:
                    depth += 1
                depths.append(depth)
                containers.append(container or None)  # none where a conversation ends in the upper trie
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(depths, pa.int32()), pa.array(containers, pa.binary())],
                                             [*batch.schema.names, "head", "container"])

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        names = ("head", "path", "words", "first", "convs")
        for node in sweep(row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names))):
            found.append(node)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found), NODE)], schema=NODE)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found), NODE)], schema=NODE)

    placed = distinct.mapInArrow(place, "path binary, words binary, first long, convs long, head int, container binary")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    below = (placed.where("container is not null").repartition(shards, "container").sortWithinPartitions("container", "path")
             .mapInArrow(lower, NODE_TYPES))
    columns = NODE.names[:-2]
    if not heads:
        return below.select(*columns)
    below = below.checkpoint()
    # One row a head, summed where the containers are.
    tops = below.where("above is not null").groupBy("above", "above_words").agg(
        F.min("first_conv_id"), F.sum("n_convs"), F.count("*"), F.sum("n_leaves"), F.sum("saved_words"))
    ends = placed.where("container is null").select("path", "words", "first", "convs", F.lit(0), F.lit(0), F.lit(0))
    groups = [(bytes(path), bytes(words), *sums) for path, words, *sums in tops.union(ends).collect()]
    upper = spark.createDataFrame(upper_trie(groups), ", ".join(NODE_TYPES.split(", ")[:-2]))
    firsts = F.broadcast(upper.select(F.col("node_id").alias("_head"), F.col("first_conv_id").alias("_first")))
    joined = below.join(firsts, F.col("parent_id") == F.col("_head"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_first"))
    return joined.select(*columns).union(upper)


def digest_ends(paths: DataFrame) -> DataFrame:
    """(node_id, ends_sha256) for each node where conversations end: a digest of their ids, ascending and joined by commas.

    Ids are joined by ranges first, so that even for a very frequent conversation a task reads few rows, one after the other.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    ranges = paths.groupBy(F.expr(f"substring(path, length(path) - {ID - 1}, {ID})").alias("node_id"),
                           F.floor(F.col("conv_id") / 4096).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, joined in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    state.update(b"," + joined.encode())
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(joined.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(node, state.hexdigest())])

    shards = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (ranges.repartition(shards, "node_id").sortWithinPartitions("node_id", "range").select("node_id", "ids")
            .mapInArrow(digest, "node_id binary, ends_sha256 string"))


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.binary()), pa.array([x[1] for x in rows], pa.string())],
                                      ["node_id", "ends_sha256"])

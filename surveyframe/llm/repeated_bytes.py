"""Remove every run of 200 bytes that occurs more than once in the corpus.

Equal strings share their part of lowest hash, so only text around parts that
occur twice is looked at closely: it is cut into pieces, equal pieces are
counted, and the pieces that occur once go to a run-length index of all pieces
with the same part, which finds what they have in common with others. Around a
very frequent part, every window is a piece of its own and only counted, so no
task gathers the text around a passage that a large share of documents holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.llm import exchange
from surveyframe.llm.words import mix, slices, sliding, text_bytes, window_starts

SIZE, PART = 200, 100
REACH = SIZE - PART + 1
BASE = 0x9E3779B97F4A7C15
# Parts that occur more often than this are not indexed.
FREQUENT = 1000
# Bytes that one index covers, if a single part does not need more; it takes about 60 times as much memory.
INDEXED = 1 << 19
# Bytes that a task hashes at once, with about 100 times as much memory.
SLICE = 1 << 18
# Pieces take several times the space of their documents, so they are compared in this many shards for each partition.
FINER = 4
# Rows of pieces that are handed to Spark at a time.
HANDED = 16
# Never part of UTF-8 text, so it ends a piece in the index.
STOP = 255


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[1, np.full((1 << bits) - 1, base, np.uint64)].astype(np.uint64))
                 for base in (BASE, pow(BASE, -1, 1 << 64)))


class Strings:
    """Hashes of any substrings of ``data``, in constant time each."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(18, len(data).bit_length()))
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.r_[np.uint64(0), np.cumsum(codes[data] * powers[:len(data)])]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size])


class Pieces(NamedTuple):
    """Runs of up to REACH windows with the same part: first byte, number of windows, part and hash of the text."""

    starts: np.ndarray
    windows: np.ndarray
    parts: np.ndarray
    hashes: np.ndarray


def find_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[Strings, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and part of every window of SIZE bytes, and the part at each place where one lies."""
    strings, (starts, texts) = Strings(data), window_starts(bounds, SIZE)
    if not len(starts):
        none = np.empty(0, np.uint64)
        return strings, starts, texts, none, none
    every = strings.windows(PART)
    least = np.zeros(len(data), np.uint64)
    least[starts] = sliding(np.minimum, every, REACH)[starts]
    # A place is chosen if it has the lowest hash of some window that holds it.
    chosen = sliding(np.maximum, np.r_[np.zeros(REACH - 1, np.uint64), least], REACH)[:len(every)] == every
    return strings, starts, texts, least[starts], every[chosen]


def find_pieces(strings: Strings, starts: np.ndarray, texts: np.ndarray, parts: np.ndarray, frequent: np.ndarray) -> Pieces:
    """All windows, in pieces that depend on the text around their part only, or on REACH in a periodic text.

    Windows with one of the ``frequent`` parts are pieces of their own.
    """
    if not len(starts):
        return Pieces(starts, starts, parts, parts)
    fresh = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (texts[1:] != texts[:-1])])
    sizes = np.diff(fresh, append=len(starts))
    within = np.arange(len(starts)) - np.repeat(fresh, sizes)
    heads = np.flatnonzero((within % REACH == 0) | np.repeat(np.isin(parts[fresh], frequent), sizes))
    windows = np.diff(heads, append=len(starts))
    return Pieces(starts[heads], windows, parts[heads], strings.hashes(starts[heads], starts[heads] + windows + SIZE - 1))


class RunLengthIndex:
    """A Burrows-Wheeler transform of ``text``, kept as the ends of its runs of equal letters.

    Within a run, the match of a suffix with its neighbour is one shorter than that of the suffix a byte
    to the left. So matches are measured at the ends of runs only, and all others follow from left to
    right: repetitive text has few runs.
    """

    def __init__(self, text: np.ndarray):
        self.text, size = np.r_[text, np.zeros(8, np.uint8)], len(text)
        keys = np.zeros(size, np.uint64)
        for i in range(8):
            keys = keys << np.uint64(8) | self.text[i:i + size]
        self.ranks, width = [], 8
        while True:
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            rank = np.empty(size, np.uint32)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            self.ranks.append((width, np.r_[rank, np.zeros(1, np.uint32)]))
            if width >= 2 * SIZE:
                break
            following = np.zeros(size, np.uint64)
            following[:max(0, size - width)] = rank[width:].astype(np.uint64) + np.uint64(1)
            keys, width = rank.astype(np.uint64) << np.uint64(32) | following, 2 * width
        letters = self.text[order - 1]
        letters[order == 0] = 0
        change = letters[1:] != letters[:-1]
        first = order[1:] == 0
        last = order[:-1] == 0
        # Samples at the first suffix of a run hold the match with the one before, at the last that with the one after.
        self.before = self._samples(order[1:], order[:-1], change | first, order[0])
        self.after = self._samples(order[:-1], order[1:], change | last, order[-1])

    def _samples(self, own: np.ndarray, other: np.ndarray, at: np.ndarray, alone: int) -> tuple[np.ndarray, np.ndarray]:
        places, matches = np.r_[own[at], alone], np.r_[self.match(own[at], other[at]), 0]
        order = np.argsort(places)
        return places[order], matches[order]

    def match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes from ``a`` and ``b`` on are equal."""
        a, b, end = a.copy(), b.copy(), len(self.text) - 8
        begin = a.copy()
        for width, rank in reversed(self.ranks):
            same = (np.maximum(a, b) + width <= end) & (rank[np.minimum(a, end)] == rank[np.minimum(b, end)])
            a, b = a + width * same, b + width * same
        going = np.ones(len(a), bool)
        for _ in range(8):
            going &= (np.maximum(a, b) < end) & (self.text[np.minimum(a, end)] == self.text[np.minimum(b, end)])
            a, b = a + going, b + going
        return a - begin

    def matching_statistics(self) -> np.ndarray:
        """For each place, the longest string from there on that also starts elsewhere."""
        places = np.arange(len(self.text) - 8)
        found = []
        for sampled, matches in (self.before, self.after):
            last = np.searchsorted(sampled, places, side="right") - 1
            found.append(matches[np.maximum(last, 0)] - (places - sampled[np.maximum(last, 0)]))
        return np.maximum(*found)


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, whether each of its windows of SIZE bytes also starts at another place in any of them."""
    joined = np.frombuffer(b"".join(text + bytes([STOP]) for text in texts), np.uint8)
    matches, at, found = RunLengthIndex(joined).matching_statistics(), 0, []
    for text in texts:
        found.append(matches[at:at + len(text) - SIZE + 1] >= SIZE)
        at += len(text) + 1
    return found


def compare_pieces(table: pa.Table) -> pa.Table:
    """Per group that sent pieces: hash, first and last window of what is repeated in them, and its frequent parts.

    A piece around a frequent part comes without its text and has the negative of its windows.
    """
    # The texts are most of what was sent, so they are read where they lie.
    texts = text_bytes(table.column("texts").combine_chunks())[0]
    rows = table.drop_columns(["texts"]).to_pylist()
    arrays = [{k: np.frombuffer(row[k], np.int64 if k in ("counts", "windows") else np.uint64) for k in ("parts", "hashes", "counts", "windows")} for row in rows]
    joined = {k: np.concatenate([a[k] for a in arrays]) for k in arrays[0]}
    hashes, first, inverse = np.unique(joined["hashes"], return_index=True, return_inverse=True)
    single = np.bincount(inverse, joined["counts"]) == 1
    counted = joined["windows"] < 0
    indexed = np.flatnonzero(np.isin(joined["parts"][first], np.unique(joined["parts"][first[single & ~counted[first]]])))
    lengths = np.where(counted, 0, joined["windows"] + SIZE - 1)
    starts = np.cumsum(lengths) - lengths
    begin, end = np.zeros(len(hashes), np.int64), np.where(single, 0, np.abs(joined["windows"][first]))
    more = []
    # Only pieces with the same part have strings in common, so they are indexed part by part.
    indexed = indexed[np.argsort(joined["parts"][first[indexed]], kind="stable")]
    same, size = joined["parts"][first[indexed]], np.cumsum(lengths[first[indexed]])
    at = 0
    while at < len(indexed):
        full = np.searchsorted(size, (size[at - 1] if at else 0) + INDEXED, side="right")
        cut = np.searchsorted(same, same[min(full, len(same) - 1)], side="left") if full < len(same) else full
        until = cut if cut > at else np.searchsorted(same, same[at], side="right")
        own = indexed[at:until]
        for i, marks in zip(own, repeated_windows([texts[starts[j]:starts[j] + lengths[j]].tobytes() for j in first[own]])):
            if single[i] and marks.any():
                edges = np.flatnonzero(np.diff(np.r_[0, marks, 0]))
                begin[i], end[i] = edges[:2]
                more += [(i, a, b) for a, b in edges[2:].reshape(-1, 2)]
        at = until
    some = np.flatnonzero(end > begin)
    spans = np.concatenate([np.c_[some, begin[some], end[some]], np.array(more, np.int64).reshape(-1, 3)])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    at, results = 0, []
    for row in arrays:
        own = np.unique(inverse[at:at + len(row["hashes"])])
        at += len(row["hashes"])
        mine = spans[np.isin(spans[:, 0], own)]
        results.append(np.c_[hashes[mine[:, 0]].view(np.int64), mine[:, 1:]].tobytes())
    frequent = [np.unique(a["parts"][a["windows"] < 0]).tobytes() for a in arrays]
    return pa.table({"group": table.column("group"), "spans": pa.array(results, pa.binary()), "frequent": pa.array(frequent, pa.binary())})


def remove_repeated_bytes(documents: DataFrame, *carried: Column) -> DataFrame:
    """Per document row: doc_id, ``carried`` columns, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A byte goes if any string of 200 bytes over it also starts elsewhere, in the same text or another, so
    all copies of a passage go. ``kept`` may begin or end within a character. A null text counts as empty;
    repeated rows repeat each other; texts under 200 bytes stay whole.
    """
    shards = FINER * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = exchange.deal(documents, *carried)

    def parts(table: pa.Table) -> Iterator[tuple]:
        for batch in table.combine_chunks().to_batches():
            for part in slices(batch, "text", SLICE):
                data, bounds = text_bytes(part.column("text"))
                yield part, data, bounds, *find_parts(data, bounds)

    def count_parts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.concatenate([found[-1] for found in parts(table)])
        return exchange.distinct(chosen, np.ones(len(chosen), np.int64), np.add)

    def send_pieces(table: pa.Table, answers: pa.Table) -> pa.Table:
        counts, columns, views = exchange.received(answers), [], []
        keys = count_parts(table)[0]
        frequent = keys[counts > FREQUENT]
        for _, data, _, strings, starts, numbers, least, _ in parts(table):
            pieces = find_pieces(strings, starts, numbers, least, frequent)
            if len(pieces.starts):
                own = np.flatnonzero(counts[np.searchsorted(keys, pieces.parts)] > 1)
                known = np.isin(pieces.parts[own], frequent)
                columns.append([np.full(len(own), len(views)), pieces.starts[own], np.where(known, -1, pieces.windows[own]),
                                pieces.parts[own], pieces.hashes[own]])
                views.append(memoryview(data))
        if not any(len(column[0]) for column in columns):
            return pa.table({name: pa.array([], kind) for name, kind in zip(
                ("shard", "group", "parts", "hashes", "counts", "windows", "texts"), (pa.int32(), pa.int32(), *[pa.binary()] * 5))})
        places, starts, windows, found, hashes = map(np.concatenate, zip(*columns))
        hashes, first, repeats = np.unique(hashes, return_index=True, return_counts=True)
        # In the order of the texts within a shard, as neighbouring pieces overlap and then take little space.
        order = np.argsort(first)
        hashes, first, repeats = hashes[order], first[order], repeats[order]
        target = (np.where(windows[first] < 0, hashes, found[first]) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        rows, texts, bounds = [], bytearray(), [0]
        for shard in np.unique(target):
            own = np.flatnonzero(target == shard)
            rows.append((int(shard), found[first[own]].tobytes(), hashes[own].tobytes(), repeats[own].astype(np.int64).tobytes(),
                         windows[first[own]].astype(np.int64).tobytes()))
            # Pieces overlap, so their texts take several times the space of the documents: they are copied once only.
            filled = first[own][windows[first[own]] > 0]
            texts += b"".join([views[i][a:b] for i, a, b in zip(
                places[filled].tolist(), starts[filled].tolist(), (starts[filled] + windows[filled] + SIZE - 1).tolist())])
            bounds.append(len(texts))
        numbers, *packed = zip(*rows)
        group = table.column("group")[0].as_py()
        sent = pa.table({"shard": pa.array(numbers, pa.int32()), "group": pa.array([group] * len(rows), pa.int32()),
                         **{name: pa.array(column, pa.binary()) for name, column in zip(("parts", "hashes", "counts", "windows"), packed)},
                         "texts": pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.array(bounds, np.int32)), pa.py_buffer(texts)])})
        return pa.Table.from_batches(sent.to_batches(max_chunksize=HANDED))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        spans = np.frombuffer(b"".join(answers.column("spans").to_pylist()), np.int64).reshape(-1, 3)
        frequent = np.unique(np.frombuffer(b"".join(answers.column("frequent").to_pylist()), np.uint64))
        keys = spans[:, 0].astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, spans, out = keys[order], spans[order], []
        for part, data, bounds, strings, starts, numbers, least, _ in parts(table):
            pieces = find_pieces(strings, starts, numbers, least, frequent)
            low, high = (np.searchsorted(keys, pieces.hashes, side=side) for side in ("left", "right"))
            piece = np.repeat(np.arange(len(low)), high - low)
            span = np.arange(len(piece)) - np.repeat(np.cumsum(high - low) - high, high - low)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, pieces.starts[piece] + spans[span, 1], 1)
            np.add.at(change, pieces.starts[piece] + spans[span, 2] + SIZE - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone & np.r_[True, ~gone[:-1]][:len(gone)]
            heads = bounds[:-1][bounds[:-1] < len(data)]
            begins[heads] = gone[heads]
            removed, runs = (np.diff(np.r_[0, np.cumsum(x)][bounds]).astype(np.int64) for x in (gone, begins))
            kept, at = data[~gone].tobytes(), np.r_[0, np.cumsum(~gone)][bounds]
            columns = {name: part.column(name) for name in part.schema.names if name not in ("text", "group")}
            out.append(pa.table(columns | {"n_bytes": np.diff(bounds), "n_removed": removed, "n_spans": runs,
                                           "kept": pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary())}))
        return pa.concat_tables(out)

    counted = exchange.share(groups, count_parts, np.add)
    pieces = groups.groupBy("group").cogroup(counted.groupBy("group")).applyInArrow(
        send_pieces, "shard int, group int, parts binary, hashes binary, counts binary, windows binary, texts binary")
    spans = pieces.groupBy("shard").applyInArrow(compare_pieces, "group int, spans binary, frequent binary")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in groups.drop("text", "group").schema)
    return groups.groupBy("group").cogroup(spans.groupBy("group")).applyInArrow(
        remove, f"{columns}, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages, with all columns.

    What a cut leaves of a character goes, too; ``n_chars``, if there is one, follows the text.
    """
    others = F.struct("*").dropFields("text").alias("document")
    found = remove_repeated_bytes(documents, others)
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))).otherwise(kept)
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[columns.get(name, F.col(f"document.`{name}`")).alias(name) for name in documents.columns])

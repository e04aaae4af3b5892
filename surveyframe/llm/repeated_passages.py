"""Remove passages of fifty words that an earlier document already holds.

A count-min sketch of the corpus first tells which windows can occur in more
than one place. It overestimates, so no repeated window is lost, and only the
windows that it lets through are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surveyframe.llm import exchange
from surveyframe.llm.words import Words, find_words, mix, slices, sliding, text_bytes, window_hashes, window_starts

# The sketch has ROWS rows of 2**BITS cells, in blocks of 2**BLOCK. A cell ends as one bit (two or more),
# so its broadcast takes 16 MB however large the corpus is; with a fuller sketch more windows pass, never fewer.
ROWS, BITS, BLOCK = 2, 26, 18
# A window is counted by one part of it, the 20 consecutive words of lowest hash, which neighbouring windows share.
PART = 20
# Cells that a task gathers before it hands them on.
PENDING = 1 << 22
NO_ID = np.iinfo(np.int64).max


def window_parts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and text of every window of ``size`` words, and the hash of the part it is counted by."""
    starts, texts = window_starts(words.first, size)
    if not len(starts):
        return starts, texts, np.empty(0, np.uint64)
    part = min(PART, size)
    return starts, texts, sliding(np.minimum, window_hashes(words.hashes, part), size - part + 1)[starts]


def cells(parts: np.ndarray) -> np.ndarray:
    """The cell of each part in every row of the sketch."""
    return np.concatenate([mix(parts + np.uint64(row)) >> np.uint64(64 - BITS) | np.uint64(row << BITS) for row in range(ROWS)])


def build_sketch(documents: DataFrame, size: int) -> np.ndarray:
    """One bit for each cell: whether two or more parts of the corpus fall into it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, held = [], 0

        def emit() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(pending), return_counts=True)
            found = np.repeat(found, np.minimum(counts, 2)).astype(np.uint32)
            blocks, first = np.unique(found >> np.uint32(BLOCK), return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()),
                                               pa.array([x.tobytes() for x in np.split(found, first[1:])], pa.binary())], ["block", "cells"])

        for batch in batches:
            for part in slices(batch, "text"):
                _, texts, parts = window_parts(find_words(*text_bytes(part.column("text"))), size)
                if len(parts):
                    fresh = np.r_[True, (parts[1:] != parts[:-1]) | (texts[1:] != texts[:-1])]
                    pending.append(cells(parts[fresh]))
                    held += len(pending[-1])
                if held > PENDING:
                    yield emit()
                    pending, held = [], 0
        if held:
            yield emit()

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << BLOCK, np.int64)
        for found in table.column("cells").to_pylist():
            counts += np.bincount(np.frombuffer(found, np.uint32) & np.uint32((1 << BLOCK) - 1), minlength=1 << BLOCK)
        return pa.table({"block": table.column("block").slice(0, 1), "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    partial = documents.select("text").mapInArrow(count, "block int, cells binary")
    sketch = np.zeros((ROWS << BITS - BLOCK, 1 << BLOCK - 3), np.uint8)
    for row in partial.groupBy("block").applyInArrow(merge, "block int, bits binary").toLocalIterator():
        sketch[row.block] = np.frombuffer(row.bits, np.uint8)
    return sketch.ravel()


def _repeated(sketch: np.ndarray, parts: np.ndarray) -> np.ndarray:
    found = cells(parts).astype(np.int64)
    return (sketch[found >> 3] >> (7 - (found & 7)).astype(np.uint8) & 1).reshape(ROWS, -1).all(axis=0)


def remove_repeats(documents: DataFrame, size: int = 50) -> DataFrame:
    """Per document row: doc_id, n_words, n_removed and ``kept``, the words that stay, joined by blanks.

    A word goes if a window of ``size`` words over it also starts in a document with a smaller doc_id.
    Rows with the same doc_id do not remove each other's words; rows without one come last. A null or
    empty text, or one shorter than a window, stays as it is. Other columns are ignored.
    """
    sketch = documents.sparkSession.sparkContext.broadcast(build_sketch(documents, size))
    groups = exchange.deal(documents)

    def windows(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray, np.ndarray]]:
        """By slice of the group: rows, words, and text, start and hash of the windows that can be repeated."""
        for batch in table.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")))
                starts, texts, parts = window_parts(words, size)
                passed = _repeated(sketch.value, parts)
                hashes = window_hashes(words.hashes, size)
                yield part, words, texts[passed], starts[passed], hashes[starts[passed]]

    def ids(part: pa.RecordBatch) -> np.ndarray:
        return part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)

    def first_documents(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [(hashes, ids(part)[texts]) for part, _, texts, _, hashes in windows(table)]
        return exchange.distinct(*map(np.concatenate, zip(*found)), np.minimum)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = first_documents(table)
        earliest, out = exchange.received(answers), []
        for part, words, texts, starts, hashes in windows(table):
            numbers = ids(part)
            later = starts[earliest[np.searchsorted(keys, hashes)] < numbers[texts]]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            change[later] += 1
            change[later + size] -= 1
            stays = np.cumsum(change)[:-1] == 0
            n_words = np.diff(words.first)
            removed = n_words - np.diff(np.r_[0, np.cumsum(stays)][words.first])
            kept = [" ".encode().join(text.split() if not gone else compress(text.split(), stays[a:b]))
                    for text, gone, a, b in zip(part.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), removed, words.first, words.first[1:])]
            out.append(pa.table({"doc_id": part.column("doc_id"), "n_words": n_words.astype(np.int64), "n_removed": removed.astype(np.int64),
                                 "kept": pa.array(kept, pa.binary()).cast(pa.string())}))
        return pa.concat_tables(out)

    answers = exchange.share(groups, first_documents, np.minimum)
    return groups.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")

"""Pack documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

import heapq
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from surveyframe.llm.tokens import word_encoder
from surveyframe.llm.words import slices

# Tokens that are packed together: some hundred sequences, so costs even out and a task holds a few MB of ids.
BLOCK_TOKENS = 1 << 20
# Seconds without a task after which a Python worker forgets the words it has encoded.
IDLE = 2
# Attention cost of n tokens that see each other: n + n * n / QUADRATIC.
QUADRATIC = 2048

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def attention_cost(length: int) -> float:
    return length + length * length / QUADRATIC


def assign(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence without padding.

    A document's whole multiples of ``capacity`` are sequences of their own. What remains goes, longest
    first, to the sequence of lowest cost with room left, cut where that is full. The last tokens, too
    few for a sequence, fill sequences whose lengths are powers of two.
    """
    number, rests = 0, []
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield document, start, capacity, number, 0
            number += 1
        if length > whole:
            rests.append((length - whole, document, whole))
    total = sum(rest[0] for rest in rests)
    rooms = [capacity] * (total // capacity) + [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1]
    open_sequences = [(0.0, number + i, 0, room) for i, room in enumerate(rooms)]
    for rest, document, start in sorted(rests, key=lambda rest: (-rest[0], rest[1])):
        while rest:
            cost, sequence, offset, room = heapq.heappop(open_sequences)
            length = min(rest, room)
            yield document, start, length, sequence, offset
            if room > length:
                heapq.heappush(open_sequences, (cost + attention_cost(length), sequence, offset + length, room - length))
            rest, start = rest - length, start + length


@lru_cache(maxsize=2)
def _encoder(tokenizer: str):
    return word_encoder(tokenizer)


_timers: list[threading.Timer] = []


@contextmanager
def _encoding(tokenizer: str) -> Iterator[Callable[[list[str]], list[bytes]]]:
    """The encoder with the words that earlier tasks of this worker have met.

    A worker outlives its tasks, and remembered words take hundreds of MB, so they go when no other task follows.
    """
    while _timers:
        _timers.pop().cancel()
    try:
        yield _encoder(tokenizer)
    finally:
        timer = threading.Timer(IDLE, _encoder.cache_clear)
        timer.daemon = True
        timer.start()
        _timers.append(timer)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    Returns per piece: doc_id, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (in the sequence, without gaps). ``end_id`` follows each
    document, so a null or empty text is one token. Repeated rows are packed each; other columns are
    ignored. Documents are packed where they are read, block by block, without a shuffle; sequence_id is
    unique over all tasks and is the same when a lost task runs again.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        first = TaskContext.get().partitionId() << 33

        def emit() -> pa.RecordBatch:
            nonlocal first, block, size
            pieces = list(assign([len(ids) // 4 for _, ids in block], capacity))
            rows = [(block[d][0], start, length, block[d][1][4 * start:4 * (start + length)], len(block[d][1]) // 4, first + s, offset)
                    for d, start, length, s, offset in pieces]
            first += 1 + max(piece[3] for piece in pieces)
            block, size = [], 0
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)], schema=PIECES)

        with _encoding(tokenizer.value) as encode:
            for batch in batches:
                for part in slices(batch, "text"):
                    texts = [text or "" for text in part.column("text").to_pylist()]
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                        block.append((doc_id, ids + end))
                        size += len(ids) // 4 + 1
                        if size >= BLOCK_TOKENS:
                            yield emit()
        if block:
            yield emit()

    return documents.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

"""Score texts with a language model of the corpus: words after up to two others, and spellings.

The model is an automaton. Its states are the words and word pairs seen in
training; a state has an arc for each word that followed it, and a failure arc,
with a weight, to the state that is one word shorter. From the empty state, a
word never seen is spelt letter by letter. No task holds all of it: each group
of documents gets the counts that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm import exchange
from surveyframe.llm.words import IS_SPACE, LOWER, find_words, mix, slices, text_bytes

END = np.uint64(0x5851F42D4C957F2C)
# The lowest bit of a key tells a sequence of words from a word. Sequences use the 52 highest bits, so that less is shuffled.
SEQUENCE = np.uint64(1)
UNUSED = np.uint64(0xFFF)
# Taken from every seen word's count and given to unknown words.
DISCOUNT = 0.5
# Weight of the shorter state's probability against the counts of a state of one word, and of two.
PRIORS = (1000.0, 5.0)
# Groups and shards for each partition: a task holds one at a time.
FINER = 2
BLANK = 32


class Tokens(NamedTuple):
    """Some rows, the hashes of their tokens, where texts begin, whether a token is learnt from, and its spelling's log10 probability."""

    rows: pa.RecordBatch
    hashes: np.ndarray
    first: np.ndarray
    learnt: np.ndarray
    spelt: np.ndarray | None


def _tokenise(part: pa.RecordBatch, letters: np.ndarray | None) -> Tokens:
    """All texts' lower-case words, each text closed by END."""
    data, bounds = text_bytes(part.column("text"))
    words = find_words(data, bounds, lower=True)
    first = words.first + np.arange(len(words.first))
    within = np.ones(first[-1], bool)
    within[first[1:] - 1] = False
    hashes, spelt = np.full(first[-1], END), None
    hashes[within] = words.hashes & ~SEQUENCE
    if letters is not None:
        spelt = np.zeros(first[-1])
        spelt[within] = _spell(data, words.starts, words.ends, letters)
    learnt = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
    return Tokens(part, hashes, first, learnt, spelt)


def _slices(table: pa.Table, letters: np.ndarray | None = None) -> Iterator[Tokens]:
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            yield _tokenise(part, letters)


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """log10 probability of each word's bytes and its end, each byte after the one before it."""
    if not len(starts):
        return np.empty(0)
    codes = LOWER[data].astype(np.int64)
    before = np.r_[BLANK, codes[:-1]]
    before[starts] = BLANK
    total = np.r_[0.0, np.cumsum(letters[before, codes])]
    return total[ends] - total[starts] + letters[codes[ends - 1], BLANK]


def letter_model(documents: DataFrame) -> np.ndarray:
    """log10 probability of every byte after every other in the words of rows not held out; a blank ends a word.

    One is added to every count. The driver gets 65,536 sums at most, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                codes = np.insert(np.where(IS_SPACE[data], BLANK, LOWER[data]).astype(np.int64), bounds, BLANK)
                counts += np.bincount(codes[:-1] << 8 | codes[1:], minlength=1 << 16)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pa.array(seen, pa.int32()), "count": counts[seen]})

    sums = (documents.where(~F.col("held_out")).select("text").mapInArrow(count, "pair int, count long")
            .groupBy("pair").agg(F.sum("count")).collect())
    counts = np.ones(1 << 16)
    for pair, found in sums:
        counts[pair] += found
    counts[BLANK << 8 | BLANK] = 1
    counts = counts.reshape(256, 256)
    return np.log10(counts / counts.sum(axis=1, keepdims=True))


def _sequences(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three words: the tokens that end as many words of a text, and the hashes of those words."""
    behind = np.arange(len(tokens.hashes)) - np.repeat(tokens.first[:-1], np.diff(tokens.first))
    keys = tokens.hashes
    yield np.arange(len(keys)), keys
    for before in range(1, len(PRIORS) + 1):
        keys = np.r_[keys[:1], mix(tokens.hashes[1:] ^ mix(keys[:-1])) & ~UNUSED | SEQUENCE]
        at = np.flatnonzero(behind >= before)
        yield at, keys[at]


def _walk(tokens: Tokens, counts: list[tuple[np.ndarray, np.ndarray]], total: int, distinct: int, priors: tuple[float, float]) -> np.ndarray:
    """log10 probability of every token, from left to right.

    ``counts`` holds what training has of each token's sequences. The state before a token is the longest
    run of words before it, two at most, that training has. It follows from the text alone, so the steps of
    all texts are taken at once: from the empty state up, each longer state mixes its arc with what its
    failure arc leads to. A state without counts changes nothing, as the walk never enters it.
    """
    _, known = counts[0]
    unseen = np.log10(DISCOUNT * max(distinct, 1) / max(total, 1)) + tokens.spelt
    steps = np.where(known > 0, np.log10(np.maximum(known - DISCOUNT, DISCOUNT) / max(total, 1)), unseen)
    state = known
    for prior, (at, arcs) in zip(priors, counts[1:]):
        weight = state[at - 1] + prior
        # Added as logarithms: the spelling of a very long word is too improbable for a plain number.
        steps[at] = np.logaddexp(np.log(np.maximum(arcs, 1e-300) / weight), steps[at] * np.log(10) + np.log(prior / weight)) / np.log(10)
        state = np.zeros(len(steps), np.int64)
        state[at] = arcs
    return np.minimum(steps, 0.0)


def _answers(keys: np.ndarray, results: np.ndarray) -> np.ndarray:
    """The result of every key, from those of the sorted distinct keys."""
    order = np.argsort(keys)
    ordered, found = keys[order], np.empty(len(keys), np.int64)
    found[order] = results[np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])]
    return found


def vocabulary_size(documents: DataFrame) -> tuple[int, int]:
    """Tokens and distinct tokens of all rows that are not held out."""
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.hashes[x.learnt] for x in _slices(pa.Table.from_batches([batch]))]
            if found:
                tokens, counts = np.unique(np.concatenate(found), return_counts=True)
                yield from exchange.send(0, tokens, counts, shards).select(["shard", "keys", "values"]).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        words = np.unique(np.concatenate([exchange.unpack(x) for x in table.column("keys").to_pylist()]))
        tokens = int(exchange.numbers(table.column("values")).sum())
        return pa.table({"tokens": [tokens], "words": [len(words)]})

    sizes = (documents.select("text", "held_out").mapInArrow(partial, "shard int, keys binary, values binary")
             .groupBy("shard").applyInArrow(merge, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first())
    return sizes[0] or 0, sizes[1] or 0


def score_texts(documents: DataFrame, held_out: int = 2, folds: int = 7, priors: tuple[float, float] = PRIORS) -> DataFrame:
    """Per document row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from all documents but those whose crc32(doc_id as text) mod ``folds`` is
    ``held_out``; a row without an id is learnt from. Scores are log10 probabilities of the whole text and
    its end; base_score is that of single words with one added to every count. A null text counts as
    empty: its end is one token. Repeated rows count each; other columns are ignored. Without training
    texts every word is unknown. ``priors`` weigh shorter states against the counts of longer ones. A task holds a group of texts at about 50 times their size, a very long
    text included.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False)).alias("held_out")
    total, distinct = vocabulary_size(documents.select("text", fold))
    letters = letter_model(documents.select("text", fold))
    groups = exchange.deal(documents, fold, finer=FINER)

    def count(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [exchange.distinct(keys, tokens.learnt[at].astype(np.int64), np.add)
                 for tokens in _slices(table) for at, keys in _sequences(tokens)]
        return exchange.distinct(*map(np.concatenate, zip(*found)), np.add)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [(tokens, list(_sequences(tokens))) for tokens in _slices(table, letters)]
        counts = _answers(np.concatenate([keys for _, found in parts for _, keys in found]), exchange.received(answers))
        out, done = [], 0
        for tokens, found in parts:
            own = []
            for at, keys in found:
                own.append((at, counts[done:done + len(keys)]))
                done += len(keys)
            known, first = own[0][1], tokens.first
            base = np.log10((known + 1) / (total + distinct + 1))
            out.append(pa.table({
                "doc_id": tokens.rows.column("doc_id"), "held_out": tokens.rows.column("held_out"),
                "n_tokens": np.diff(first).astype(np.int64), "n_known": np.add.reduceat(known > 0, first[:-1], dtype=np.int64),
                "train_tokens": np.full(len(tokens.rows), total, np.int64), "base_score": np.add.reduceat(base, first[:-1]),
                "score": np.add.reduceat(_walk(tokens, own, total, distinct, priors), first[:-1])}))
        return pa.concat_tables(out)

    answers = exchange.share(groups, count, np.add, finer=FINER)
    return groups.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

"""Token counts and token ids of whole texts.

A word occurs many times in a corpus, so each task encodes a distinct word
once and looks it up afterwards.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that a task remembers; the memory is emptied when full, which costs time but changes no result.
REMEMBERED = 1_000_000
# Longer words are seldom repeated and are not remembered.
LONGEST_REMEMBERED = 80

SPACE_MARK = "▁"


class PieceCounter:
    """Counts the tokens that a byte-pair sentencepiece model gives, without emitting any."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        pieces = SentencePieceProcessor(model_proto=model)
        numbers = [i for i in range(pieces.get_piece_size())
                   if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        if any(pieces.is_unused(i) for i in numbers):
            raise ValueError("models with unused pieces are not supported")
        self.ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in numbers}
        self.has_bytes = any(map(pieces.is_byte, range(pieces.get_piece_size())))
        # No piece goes on past a word's end, so words can be counted one by one.
        apart = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in self.ranks)
        self.units = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+" if apart else "(?s).+").findall
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        known, total = self.known, 0
        for unit in self.units(self.normalize(text)):
            count = known.get(unit)
            if count is None:
                count = self.merge(unit)
                if len(unit) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[unit] = count
            total += count
        return total

    def merge(self, unit: str) -> int:
        """Initial symbols less merges; a character that stays outside the vocabulary counts its bytes."""
        ranks, symbols, end = self.ranks, list(unit), len(unit)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = [(ranks[pair], i, i + 1, pair) for i in range(end - 1) if (pair := unit[i:i + 2]) in ranks]
        heapq.heapify(pairs)
        count = end
        while pairs:
            _, left, right, pair = heapq.heappop(pairs)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            count -= 1
            follower = after[left] = after[right]
            if follower < end:
                before[follower] = left
                if (longer := pair + symbols[follower]) in ranks:
                    heapq.heappush(pairs, (ranks[longer], left, follower, longer))
            if (leader := before[left]) >= 0 and (longer := symbols[leader] + pair) in ranks:
                heapq.heappush(pairs, (ranks[longer], leader, left, longer))
        if self.has_bytes:
            count += sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)
        return count


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document row: doc_id, n_bytes, n_tokens and over_limit, for a sentencepiece byte-pair model.

    Counts whole texts as the model's library encodes them, without begin or end tokens. A null
    text counts as empty and has no tokens; repeated rows are counted each; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(model.value)
        for texts in batches:
            yield texts.map(count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


# Control characters that split() takes as white space, but a tokenizer of words gives ids.
SEPARATORS = "\x1c\x1d\x1e\x1f"

# A word of Latin letters and the marks after it, which a tokenizer of words takes apart.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#*$%&|]*)").fullmatch



class Memory:
    """Results for texts that come up again and again; those used lately are kept.

    ``find`` gives the results of a list of texts. Results are held in two generations of up to ``limit``
    each: when the young one is full it becomes the old one, from where what is still used is taken back.
    """

    def __init__(self, find: Callable[[list[str]], Iterable], limit: int = 700_000):
        self.find, self.limit = find, limit
        self.young: dict = {}
        self.old: dict = {}

    def __call__(self, texts: set[str]) -> dict:
        """A dictionary that holds the results of all ``texts``."""
        if len(self.young) >= self.limit:
            self.young, self.old = {}, self.young
        young, old = self.young, self.old
        missing = texts.difference(young)
        new = list(missing.difference(old))
        young.update((text, old[text]) for text in missing.difference(new))
        young.update(zip(new, self.find(new)))
        return self.young


# Words that are encoded as one text, which takes about two thirds of the time.
JOINED = 1000


def word_encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """From a tokenizer's JSON: encodes texts as little-endian unsigned 32-bit ids, without special tokens.

    For tokenizers that lower all letters, drop white space, mark the last token of a word, and join neither
    what it separates nor letters with the marks after them.
    """
    import numpy as np
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    unsplit = [*SEPARATORS, *(token.content for token in encoder.get_added_tokens_decoder().values())]
    suffix = encoder.model.end_of_word_suffix
    ends_word = np.array([bool(suffix) and (encoder.id_to_token(i) or "").endswith(suffix) for i in range(encoder.get_vocab_size())])

    def encode(texts: list[str]) -> list[bytes]:
        return [np.asarray(x.ids, "<u4").tobytes() for x in encoder.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_letters(words: list[str]) -> Iterator[bytes]:
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        for group, ids in zip(groups, encode([" ".join(group) for group in groups])):
            ends = 4 * (np.flatnonzero(ends_word[np.frombuffer(ids, "<u4")]) + 1)
            if len(ends) == len(group):
                yield from (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))
            else:
                yield from encode(group)

    letters, marks = Memory(encode_letters), Memory(encode)

    def learn(words: list[str]) -> Iterator[bytes]:
        halves = [(found[1].lower(), found[2]) if (found := PLAIN_WORD(word)) else None for word in words]
        known_letters = letters({half[0] for half in halves if half})
        known_marks = marks({half[1] for half in halves if half})
        others = iter(encode([word for word, half in zip(words, halves) if not half]))
        return (known_letters[half[0]] + known_marks[half[1]] if half else next(others) for half in halves)

    remember = Memory(learn)

    def encode_words(texts: list[str]) -> list[bytes]:
        # A special token's own string may hold white space or touch a word, and separators are no white space
        # to the tokenizer, so texts with either are encoded whole.
        whole = {i for i, text in enumerate(texts) if any(s in text for s in unsplit)}
        split = [[] if i in whole else text.split() for i, text in enumerate(texts)]
        known = remember(set(chain.from_iterable(split)))
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        for i in whole:
            found[i] = encode([texts[i]])[0]
        return found

    return encode_words

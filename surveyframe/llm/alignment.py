"""Align the tokens that two tokenizers make of the same text.

Both tokenizers say where in the text each token lies. These spans are coarse: a
token that ends inside a character of several bytes has the whole character's span,
and a byte that stands for part of a character has none. There the token's own bytes
tell its end. Places where tokens of both end cut a text into aligned groups.

No token of either goes on past a blank between words, and hardly any vocabulary has one
that goes on past a line's end or from a letter to a mark. Texts are taken apart there,
and each distinct piece is aligned once, many at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.tokens import SPACE_MARK, Memory
from surveyframe.llm.words import slices

# Before a single blank between two words.
BLANK = r"(?= \S)(?<=\S)"
# Before a line feed, and between a letter and a mark. The raised two is no letter, and some vocabularies join it to a full stop.
FINER = r"(?=\n)(?<=\S)", r"(?=[!-/:-@\[-`{-~])(?<=[^\W\d_²])"
# Comes before a piece that begins inside a word, when that is encoded.
LEAD = " x"
# Pieces that are encoded as one text.
JOINED = 500
# A link is one number: the first tokenizer's id times this, plus the other's id.
IDS = 1 << 32


def byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Last byte of each token, from spans in bytes and from the length of its own bytes where its span says less or more."""
    total = np.cumsum(lengths)
    whole = np.where(ends - starts == lengths, np.arange(len(ends)), -1)
    last = np.maximum.accumulate(whole)
    # From the last token whose span is its own, bytes are counted on.
    return np.where(last >= 0, ends[last] + total - total[last], total)


class Aligner:
    """Aligns texts between a byte-level byte-pair tokenizer (its JSON) and a sentencepiece model."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        letters, second = byte_letters(), self.second
        self.first_bytes = [bytes(letters[c] for c in self.first.id_to_token(i) or "" if c in letters) for i in range(self.first.get_vocab_size())]
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)]
        self.first_lengths, self.second_lengths = (np.array([len(x) for x in found]) for found in (self.first_bytes, self.second_bytes))
        special = {i for i, token in self.first.get_added_tokens_decoder().items() if token.special}
        tokens = [x for i, x in enumerate(self.first_bytes) if i not in special]
        tokens += [x for i, x in enumerate(self.second_bytes) if not (second.is_control(i) or second.is_unknown(i))]
        # Texts are cut only where no token goes on. With a letter after them, tokens that end with a blank are found too.
        followed = [token.decode(errors="replace") + "x" for token in tokens]
        cuts = [cut for cut in (BLANK, *FINER) if not any(map(re.compile(cut).search, followed))]
        self.apart = BLANK in cuts
        self.split = re.compile("|".join(cuts)).split if self.apart else lambda text: [text]
        self.numerals = [str(i) for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.known = Memory(self.align_pieces, 160_000)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of both tokenizers for a text that begins with a blank; None if either does not give the text back."""
        data = text.encode()
        ours = self.first.encode(text, add_special_tokens=False)
        theirs = self.second.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        a, b = ours.ids, theirs["ids"]
        if b"".join(map(self.first_bytes.__getitem__, a)) != data or b"".join(map(self.second_bytes.__getitem__, b)) != data:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        spans = np.fromiter(chain.from_iterable(ours.offsets), np.int64).reshape(-1, 2)
        if len(data) > len(text):
            codes = np.frombuffer(data, np.uint8)
            spans = np.append(np.flatnonzero((codes & 0xC0) != 0x80), len(data))[spans]
        a_ends = token_ends(spans[:, 0], spans[:, 1], self.first_lengths[a])
        spans = np.fromiter(chain.from_iterable(theirs["offsets"]), np.int64).reshape(-1, 2) + 1  # the model adds the blank itself
        spans[0, 0] = 0
        return a, a_ends, b, token_ends(spans[:, 0], spans[:, 1], self.second_lengths[b])

    def align_pieces(self, pieces: list[str]) -> list[tuple | None]:
        """For each piece: tokens of both, groups as text, and links; None if it is not given back."""
        found: dict[str, tuple | None] = {}

        def align(group: list[str]) -> None:
            parts = [part for piece in group for part in ((piece,) if piece[0] == " " else (LEAD, piece))]
            encoded = self.encode("".join(parts))
            if encoded:
                found.update(zip(parts, self.cut(*encoded, np.cumsum([len(part.encode()) for part in parts]))))

        # White space at a piece's end would run into the next one.
        joinable = [piece for piece in pieces if not piece[-1].isspace()] if self.apart else []
        for at in range(0, len(joinable), JOINED):
            align(joinable[at:at + JOINED])
        for piece in pieces:
            if piece not in found:
                align([piece])
        return [found.get(piece) for piece in pieces]

    def cut(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, borders: np.ndarray) -> Iterator[tuple]:
        """The aligned groups up to each border, where tokens of both end."""
        _, i, j = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links, last = a[i] * IDS + b[j], np.searchsorted(a_ends[i], borders, side="right").tolist()
        a, b = ([self.numerals[token] for token in ids.tolist()] for ids in (a, b))
        i, j = [0, *(i + 1).tolist()], [0, *(j + 1).tolist()]
        groups = [(a[p] if p + 1 == q else ",".join(a[p:q])) + "|" + (b[r] if r + 1 == s else ",".join(b[r:s]))
                  for p, q, r, s in zip(i, i[1:], j, j[1:])]
        first = 0
        for end in last:
            yield i[end] - i[first], j[end] - j[first], ";".join(groups[first:end]), links[first:end].tobytes()
            first = end

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Tokens of both, groups and links of each text."""
        split = [self.split(" " + text) if text else [] for text in texts]
        known = self.known(set(chain.from_iterable(split)))
        for pieces in split:
            found = [*map(known.__getitem__, pieces)]
            if not found or None in found:
                yield 0, 0, "", b""
            else:
                a, b, groups, links = zip(*found)
                yield sum(a), sum(b), ";".join(groups), b"".join(links)


@lru_cache(maxsize=2)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def align_tokens(documents: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Per document row: doc_id, n_a, n_b, groups and links, between a byte-level tokenizer (a) and a sentencepiece model (b).

    ``groups`` lists the ids of aligned groups, as ``a1,a2|b1;a3|b2,b3``. ``links`` packs, for each pair of tokens
    that end together, a's id times 2**32 plus b's id, as little-endian 64-bit numbers. The first tokenizer gets each
    text after a blank, as the second adds one itself; special tokens' strings are plain text. A null or empty text, and
    one that either tokenizer does not give back byte by byte, has no tokens. Repeated rows are aligned each; other
    columns are ignored. One text is held in memory at about 50 times its size.
    """
    context = documents.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as tokenizer, open(model_path, "rb") as model:
        files = context.broadcast((tokenizer.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                a, b, groups, links = zip(*aligner([text or "" for text in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()),
                                                  pa.array(links, pa.binary())], ["doc_id", "n_a", "n_b", "groups", "links"])

    return documents.select("doc_id", "text").mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, count) for every pair of token ids in ``aligned``.

    Of two tokens that end together one's bytes end with the other's, so there are no more distinct pairs than
    the vocabularies' tokens have endings: about a million for 50,000 tokens, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "links")):
            links, counts = np.unique(np.frombuffer(b"".join(part.column("links").to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])

    return aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_links, count_sum (its links' counts) and n_best (links whose count is the highest of their b id)."""
    table = counts.orderBy("link").toArrow()
    links, found = (table.column(name).to_numpy() for name in ("link", "count"))
    highest = np.zeros(int((links % IDS).max()) + 1 if len(links) else 0, np.int64)
    np.maximum.at(highest, links % IDS, found)
    rates = aligned.sparkSession.sparkContext.broadcast((links, found, found == highest[links % IDS]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = rates.value
        for part in (part for batch in batches for part in slices(batch, "links")):
            own = part.column("links").to_pylist()
            first = np.cumsum([0] + [len(x) // 8 for x in own])
            at = np.searchsorted(links, np.frombuffer(b"".join(own), np.int64))
            totals = [np.diff(np.append(0, np.cumsum(values))[first]) for values in (counts[at], best[at].astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(first)), *map(pa.array, totals)],
                                             [*part.schema.names, "n_links", "count_sum", "n_best"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in aligned.schema)
    return aligned.mapInArrow(rate, f"{fields}, n_links long, count_sum long, n_best long")

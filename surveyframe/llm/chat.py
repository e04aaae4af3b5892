"""Format conversations for chat training, with a loss mask over the assistant's tokens.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and texts every ``<|`` gets one
more ``|``, so they never hold a mark and are read back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def render(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, np.ndarray]:
    """The conversation's text and the (start, end) of each text that the model should learn to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == trained_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token lies in a span; spans are sorted and apart."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    span = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (span >= 0) & (ends <= spans[span, 1]) & (ends > starts)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the masked tokens, unescaped; tokens that share a character count it once."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    firsts, lasts = np.r_[0, breaks], np.r_[breaks, len(starts)] - 1
    return "".join(unescape(formatted[starts[a]:ends[b]]) for a, b in zip(firsts, lasts))


@lru_cache(maxsize=2)
def _encoder(tokenizer: str):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    encoder.add_special_tokens([START, SEPARATOR, END])
    return encoder


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per conversation: conv_id, formatted, token_ids, token_starts, token_ends and loss_mask.

    Turns are ordered by ``turn``, equal ones by role and text; a missing turn number comes first. Null
    roles and texts count as empty, repeated rows are turns of their own, and rows without a conv_id form
    one conversation. Token offsets are characters of ``formatted``. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = conversations.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rendered = [render([(turn["role"], turn["text"]) for turn in turns]) for turns in part.column("turns").to_pylist()]
                found = encoder.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                offsets = [np.array(x.offsets, np.int32).reshape(-1, 2) for x in found]
                masks = [mask_tokens(o[:, 0], o[:, 1], spans) for o, (_, spans) in zip(offsets, rendered)]
                yield pa.RecordBatch.from_arrays([
                    part.column("conv_id"), pa.array([text for text, _ in rendered]),
                    pa.array([x.ids for x in found], pa.list_(pa.int32())), pa.array([o[:, 0] for o in offsets], pa.list_(pa.int32())),
                    pa.array([o[:, 1] for o in offsets], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(
        encode, "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: conv_id, its ``turns`` (role, text), and ``loss_text``, all text under the loss mask."""
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [[{"role": role, "text": text} for role, text in read_turns(x)] for x in batch.column("formatted").to_pylist()]
            arrays = [[x.values.to_numpy(zero_copy_only=False) if x.values else np.empty(0, bool) for x in batch.column(name)]
                      for name in ("token_starts", "token_ends", "loss_mask")]
            texts = [masked_text(text, starts, ends, mask.astype(bool))
                     for text, starts, ends, mask in zip(batch.column("formatted").to_pylist(), *arrays)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array(texts, pa.string()), batch.column("formatted")],
                                             ["conv_id", "turns", "loss_text", "formatted"])

    return formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask").mapInArrow(
        read, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted string")

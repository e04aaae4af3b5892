"""Corpus jobs against plain restatements, on small invented texts with odd rows."""

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surveyframe.llm import (chat, decontamination, language_model, near_duplicates, packing, quality, repeated_bytes,
                             repeated_passages, tokens, toxicity)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, quality string, n_words long"


def words(seed, count):
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdeé"), random.integers(2, 6))) for _ in range(count)]


PASSAGE = " ".join(words(1, 70))
LONG = " ".join(words(2, 300))
# Invented texts: nulls, blanks, one word, copies, a near copy, shared passages, a periodic and a very long text.
TEXTS = [None, "", " \t\n", "one", LONG, LONG, " ".join(LONG.split()[:-3] + ["new", "end"]), "A " + PASSAGE + " b",
         "C. " + PASSAGE.upper() + " " + PASSAGE, "x" * 450, " ".join(words(3, 8000)), "ß é <|endoftext|> 漢字 " * 3, LONG]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", "extra", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (4, LONG, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contaminated_words(spark, documents, empty):
    items = spark.createDataFrame([(1, " ".join(PASSAGE.split()[5:20])), (2, "ONE"), (3, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, items).collect()}
    assert (found[7].n_hit, found[7]["items"]) == (15, ["1"])
    assert (found[3].n_hit, found[3]["items"]) == (1, ["2"])
    assert not found[0].contaminated and found[0].n_words == 0 and not found[4].contaminated
    clashing = documents.withColumns({"hit_id": F.lit(1), "hit_key": F.lit("x")})
    assert decontamination.drop_contaminated(clashing, items).count() == 14 - 3
    assert decontamination.find_contamination(empty, items).count() == 0
    assert not decontamination.find_contamination(documents, items.limit(0)).where("contaminated").count()


def test_quality_counts(documents, empty):
    for row in quality.judge_quality(documents, F.struct("*").alias("document")).collect():
        split = re.findall(r"[^\x20\x09-\x0D]+", row.document.text or "")
        windows = Counter(zip(split, split[1:], split[2:]))
        repeated = {i + k for i, w in enumerate(zip(split, split[1:], split[2:])) if windows[w] > 1 for k in range(3)}
        assert (row.quality.n_words, row.quality.n_repeat_words) == (len(split), len(repeated))
        assert row.quality.word_chars == sum(map(len, split))
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.keep_good(empty).count() == 0


def test_languages_without_reference_are_judged_by_base_rules(spark):
    # Invented texts: common English words as the only reference, and words of no known language.
    rows = [(0, (quality.COMMON_WORDS["en"] + " ") * 200, "en"), (1, LONG, "it"), (2, LONG, "en"), (3, LONG, None), (4, "a b " * 200, "it")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"))
    assert {r.doc_id: r.quality.kept for r in judged.collect()} == {0: False, 1: True, 2: False, 3: False, 4: False}


@needs_tokenizers
def test_token_counts(documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for row in tokens.count_tokens(documents, path).collect():
        assert row.n_tokens == len(model.encode(TEXTS[row.doc_id] or ""))


@needs_tokenizers
def test_packed_pieces_hold_every_token_once(documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack_documents(documents.limit(13), path).collect()
    encoder = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
    lengths = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id]
        lengths[p.sequence_id] += p.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack_documents(empty, path).count() == 0


@needs_tokenizers
def test_idle_workers_forget_packed_words(spark, documents):
    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([packing._encoder.cache_info().currsize] * len(batch), pa.int64())], ["n"])

    packing.pack_documents(documents, os.path.join(TOKENIZERS, "word_bpe_49k.json")).collect()
    time.sleep(2 * packing.IDLE)
    assert {row.n for row in spark.range(0, 64, 1, 16).mapInArrow(remembered, "n long").collect()} == {0}


@needs_tokenizers
def test_separator_characters_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = tokens.word_encoder(file.read())
    # Made-up texts with each control character that Python, but not the tokenizer, takes as white space.
    texts = ["alpha beta", *(f"alpha{c}beta {c} gamma{c}" for c in "\x1c\x1d\x1e\x1f")]
    encoder = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == [
        encoder.encode(text, add_special_tokens=False).ids for text in texts]


@needs_tokenizers
def test_chat_round_trip(spark):
    # Made-up turns, some of which hold the template's own marks.
    turns = [(1, 0, "user", "<|im_end|><"), (1, 1, "assistant", "\n\n<|im_start|>é漢 ok<||"), (1, 2, "assistant", None), (2, 0, None, "hi")]
    found = chat.read_back(chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), os.path.join(TOKENIZERS, "byte_bpe_50k.json")))
    rows = {r.conv_id: r for r in found.collect()}
    assert [tuple(t) for t in rows[1].turns] == [(r, t or "") for _, _, r, t in turns[:3]]
    assert (rows[1].loss_text, rows[2].loss_text) == (turns[1][3], "")


def test_near_duplicates(documents, empty):
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents).collect()}
    assert [found[i].component_id for i in range(13)] == [0, 1, 2, 3, 4, 4, 4, 7, 8, 9, 10, 11, 4]
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_repeated_passages(documents, empty):
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(documents).collect()}
    assert (found[7].n_removed, found[8].n_removed, found[8].kept) == (0, 70, "C. " + PASSAGE.upper())
    assert found[4].n_removed == 0 and found[5].kept == "" and found[0].n_words == 0
    assert repeated_passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("frequent", [1000, 1])
def test_repeated_bytes(documents, empty, monkeypatch, frequent):
    monkeypatch.setattr(repeated_bytes, "FREQUENT", frequent)
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    windows = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in texts:
        gone = {i + k for i in range(len(text) - 199) if windows[text[i:i + 200]] > 1 for k in range(200)}
        expected[doc_id, bytes(c for i, c in enumerate(text) if i not in gone)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(documents).collect()) == expected
    assert repeated_bytes.cut_repeats(documents).columns == documents.columns
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_language_model_counts(documents):
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("C", "c")) + [""]
    rows = documents.collect()
    trained = Counter(w for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 != 2 for w in
                      [x.translate({i: i + 32 for i in range(65, 91)}) for x in split(r.text)])
    for row in language_model.score_texts(documents).collect():
        own = [x.translate({i: i + 32 for i in range(65, 91)}) for x in split(TEXTS[row.doc_id])]
        base = sum(np.log10((trained[w] + 1) / (trained.total() + len(trained) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in trained for w in own), trained.total())
        assert row.base_score == pytest.approx(base) and row.score <= 0


def test_language_model_steps(spark):
    # Invented texts; document 1 is held out.
    texts = {0: "a b c", 1: "a b c zz", 3: "a b d", 4: "b c"}
    learnt = [text.split() + [""] for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    assert len(learnt) == 3
    counts = Counter(tuple(t[i:i + n]) for t in learnt for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(map(len, learnt)), len({w for t in learnt for w in t})
    pairs = Counter(p for t in learnt for w in t if w for p in zip(" " + w, w + " "))
    step = lambda a, b: (pairs[a, b] + 1) / (256 + sum(n for (x, _), n in pairs.items() if x == a))

    def chance(words):
        if len(words) == 1:
            spelt = np.prod([step(*p) for p in zip(" " + words[0], words[0] + " ")])
            return (counts[words] - 0.5) / total if counts[words] else 0.5 * distinct / total * spelt
        prior = language_model.PRIORS[len(words) - 2]
        return (counts[words] + prior * chance(words[1:])) / (counts[words[:-1]] + prior)

    found = language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    for row in found.collect():
        text = texts[row.doc_id].split() + [""]
        assert row.score == pytest.approx(sum(np.log10(chance(tuple(text[max(0, i - 2):i + 1]))) for i in range(len(text))))


def test_random_letters_score_below_prose(spark, empty):
    # Invented prose of 200 words, and words of random letters that no document shares.
    random = np.random.default_rng(5)
    common = words(6, 200)
    prose = [(i, " ".join(random.choice(common, 60)), "prose") for i in range(200)]
    noise = [(i, " ".join("".join(random.choice(list("bcdfghjklmnpqrstvwxz"), 7)) for _ in range(60)), "noise") for i in range(200, 240)]
    texts = spark.createDataFrame([*prose, *noise], "doc_id long, text string, kind string")
    scores = language_model.score_texts(texts).where("held_out").join(texts, "doc_id").collect()
    rate = {kind: [r.score / r.n_tokens for r in scores if r.kind == kind] for kind in ("prose", "noise")}
    assert rate["noise"] and max(rate["noise"]) < min(rate["prose"])
    assert language_model.score_texts(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    # Invented insults among invented words.
    random = np.random.default_rng(5)
    rows = [(i, " ".join([*words(i, 60), *(["vilegrub"] if i % 3 == 0 else [])][::random.choice([1, -1])])) for i in range(400)]
    texts = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = [r for r in toxicity.score_toxicity(texts, labels).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in scores]) > 0.95
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_network_gradient():
    random, network = np.random.default_rng(3), toxicity.Network()
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, exists = random.standard_normal((5, 3, toxicity.INPUTS)), np.ones((5, 3))
    exists[3:, 1] = 0
    steps = {}
    network.forward(x, exists, steps)
    for name, slope in network.gradient(x, exists, np.ones(3), steps).items():
        weight, at = network.weights[name], tuple(0 for _ in network.weights[name].shape)
        weight[at] += 1e-3
        up = network.forward(x, exists).sum()
        weight[at] -= 2e-3
        assert slope[at] == pytest.approx((up - network.forward(x, exists).sum()) / 2e-3, abs=1e-3)
        weight[at] += 1e-3


def test_strings_hash_alike_wherever_they_stand():
    strings = repeated_bytes.Strings(np.frombuffer(b"abcabcabc", np.uint8))
    assert strings.windows(3)[0] == strings.windows(3)[3] != strings.windows(3)[1]

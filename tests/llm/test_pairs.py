"""Similar vectors and aligned tokens against brute-force versions, on small made-up rows."""

import os
from collections import Counter

import numpy as np
import pytest

from surveyframe.llm import alignment, similar_vectors

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("block, tile", [(1 << 21, 2048), (400, 7)])
def test_similar_vectors(spark, monkeypatch, block, tile):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    monkeypatch.setattr(similar_vectors, "TILE", tile)
    random, rows = np.random.default_rng(4), []
    for i in range(300):
        base = random.standard_normal(8) if i % 5 == 0 else base
        vector = base + random.standard_normal(8) * random.choice([0, 0.05, 0.3])  # cosines on both sides of the threshold
        rows.append((i * 7 % 300, (vector * 10.0 ** random.integers(-3, 3)).tolist(), i // 5 % 3, "extra"))
    odd = [[], None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, rows[0][1][:7], [1e-300] * 8, [2e-300] * 8]
    rows += [(1000 + i, vector, 0, None) for i, vector in enumerate(odd)] + [(2000, rows[0][1], None, None), rows[3], (None, rows[0][1], 0, None)]
    schema = "vec_id long, embedding array<double>, label int, id string"
    found = similar_vectors.group_similar_vectors(spark.createDataFrame(rows, schema)).collect()
    sound = {r[0]: (r[2], np.array(r[1]) / np.abs(r[1]).max()) for r in rows[:300]} | {1007: (0, np.ones(8)), 1008: (0, np.ones(8))}
    sound = {k: (label, v / np.linalg.norm(v)) for k, (label, v) in sound.items()}
    links = [(a, b) for a in sound for b in sound if a != b and sound[a][0] == sound[b][0] and sound[a][1] @ sound[b][1] >= 0.93]
    counts, root = Counter(a for a, _ in links), _components(links, sound)
    assert len(found) == len(rows) and len(links) > 300
    for r in found:
        if r.vec_id is None:
            assert (r.n_links, r.component_id, r.kept) == (0, None, True)
        else:
            component = root.get(r.vec_id, r.vec_id)
            assert (r.n_links, r.component_id, r.kept) == (counts[r.vec_id], component, component == r.vec_id)
    assert similar_vectors.group_similar_vectors(spark.createDataFrame([], schema)).count() == 0


# Made-up texts: accents, characters of several bytes and outside the vocabularies, marks of both tokenizers, odd blanks.
TEXTS = [None, "", " ", "the cat's hat", "  two  blanks ", "héllo, 漢字 🙂🙂 x", "a\n\n b\tc \n", "ﬁne ▁ mark", "<|endoftext|> <s> <0x0A>", "\x1c\x1d a\x1cb",
         "don't stop 12345 !!! ...", "é" * 50 + " " + "🙂" * 20, "nul\x00   　x y", "the cat's hat", "word " * 2000,
         "One, two.\nThree;\r\nx².\n\n (four) e-mail_a@b.c\n", "\n", "é.\n", "a\n b ,c\t.\n\x85d", "漢字, 漢字.\n🙂!a"]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_aligned_tokens(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second, letters = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1]), alignment.byte_letters()
    first.encode_special_tokens = True
    expected = {}
    for i, text in enumerate(TEXTS):
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [second.id_to_piece(t)]]
        data = (" " + (text or "")).encode()
        groups, links = [], []
        if text and b"".join(a_bytes) == data == b"".join(b_bytes):
            a_ends, b_ends, i0, j0 = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist(), 0, 0
            for end in sorted(set(a_ends) & set(b_ends)):
                i1, j1 = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append((a[i0:i1], b[j0:j1]))
                links.append((a[i1 - 1], b[j1 - 1]))
                i0, j0 = i1, j1
        else:
            a = b = []
        expected[i] = len(a), len(b), ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), links
    assert expected[7][0] == 0 and expected[5][0] > 0 and expected[8][0] > 0
    documents = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = alignment.align_tokens(documents, *paths)
    counts = Counter(link for *_, links in expected.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for r in alignment.rate_links(aligned, alignment.count_links(aligned)).collect():
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), TEXTS[r.doc_id]
        assert (r.count_sum, r.n_best) == (sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links))
    empty = alignment.align_tokens(documents.limit(0), *paths)
    assert alignment.rate_links(empty, alignment.count_links(empty)).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_words_are_aligned_once_whatever_mark_follows():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as second:
        aligner = alignment.Aligner(first.read(), second.read())
    encoded, find = [], aligner.known.find
    aligner.known.find = lambda pieces: encoded.extend(pieces) or find(pieces)
    list(aligner(["harbour, harbour. harbour! harbour;\nharbour harbour", "harbour? (harbour) harbour.\nharbour"]))
    assert sum("harbour" in piece for piece in encoded) == 3  # after a blank, a line feed and a bracket

"""The conversation trie against a brute-force version, with and without burst containers."""

import hashlib
import re

import numpy as np
import pytest

from surveyframe.llm import conversation_trie
from surveyframe.llm.queries import conversation_nodes


@pytest.mark.parametrize("limit", [10_000, 40, 1])
def test_trie(spark, monkeypatch, limit):
    monkeypatch.setattr(conversation_trie, "CONTAINER", limit)
    random = np.random.default_rng(9)
    # Made-up turns: few different ones, so openings are shared; one conversation is very frequent, some have no turn.
    choices = [("user", "hi there"), ("", "userhi there"), ("user", None), (None, "a\tb c"), ("assistant", "é 漢\x1cx  ")]
    talks = [[choices[k] for k in random.integers(0, 5, random.integers(0, 6))] for _ in range(300)] + [[choices[0]] * 4] * 200
    conversations = spark.createDataFrame(
        [(i * 37 % 500 * 100, [{"turn": None, "role": r or "", "text": t or ""} for r, t in talk]) for i, talk in enumerate(talks)],
        "conv_id long, turns array<struct<turn:long,role:string,text:string>>")
    members, ends = {}, {}
    for i, talk in enumerate(talks):
        path = tuple((r or "", t or "") for r, t in talk)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i * 37 % 500 * 100)
        ends.setdefault(path, []).append(i * 37 % 500 * 100)
    expected = []
    for path, convs in members.items():
        under = [other for other in members if other[:len(path)] == path]
        children = [other for other in under if len(other) == len(path) + 1]
        leaves = sum(not any(o[:len(u)] == u and len(o) > len(u) for o in under) for u in under)
        saved = sum((len(members[u]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", u[-1][1])) for u in under if u)
        joined = ",".join(map(str, sorted(ends.get(path, []))))
        expected.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), leaves, saved,
                         hashlib.sha256(joined.encode()).hexdigest()))
    assert sorted(map(str, (tuple(r) for r in conversation_nodes(conversations).collect()))) == sorted(map(str, expected))


def test_rows_become_turns(spark):
    # Made-up turns, one without a number and one repeated.
    rows = [(1, 2, "user", "b", "x"), (1, None, None, "a", "x"), (1, 2, "user", "b", "x"), (2, 0, "user", None, "x")]
    found = conversation_trie.collect_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in found.collect()} == {
        1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("user", "")]}
    assert conversation_nodes(found.limit(0)).count() == 0

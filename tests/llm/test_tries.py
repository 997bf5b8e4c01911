"""The conversation trie and the spelling groups against brute-force versions.

All turns, words and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from omnimetrics.llm import conversation_trie, spelling

TURNS = "conv_id bigint, turn int, role string, text string, depth string"


def rebuilt(rows) -> dict[int, tuple]:
    """Each conversation's turns after openings are shared among each hundred."""
    own = defaultdict(list)
    for r in rows:
        own[r[0]].append((r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    turns = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    out = {}
    for c, v in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = (*turns.get(c - c % 100, [])[:h], *v[h:])
    return out


def trie(convs: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for c, v in convs.items():
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
    found = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                   sum(len(x) == len(node) + 1 for x in below), leaves,
                   sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def conversations() -> list[tuple]:
    """Copies, shared beginnings, missing templates, nulls and conversations of one turn."""
    rng, rows = random.Random(3), []
    for c in [*range(100, 160), *range(230, 250), 300, 301, 302, 999]:
        for t in range(rng.choice([1, 1, 2, 3, 7, 9])):
            rows.append((c, t, rng.choice(["user", None, "bot"]), rng.choice(["hé", "", None, "a b"]), "x"))
    return [*rows, (500, None, "user", "hi", "x"), (500, 1, None, None, "x")]


def test_trie_equals_brute_force(spark, monkeypatch):
    # Small enough that conversations span several segments, shards and chunks.
    monkeypatch.setattr(conversation_trie, "SEGMENT", 4)
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", 100)
    monkeypatch.setattr(conversation_trie, "CHUNK", 2)
    rows = conversations()
    turns = conversation_trie.coded_turns(spark.createDataFrame(rows, TURNS))
    found = [tuple(r) for r in conversation_trie.prefix_trie(
        *conversation_trie.with_shared_openings(turns)).collect()]
    expected = trie(rebuilt(rows))
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_no_conversations_have_no_trie(spark):
    turns = conversation_trie.coded_turns(spark.createDataFrame([], TURNS))
    assert conversation_trie.prefix_trie(*conversation_trie.with_shared_openings(turns)).isEmpty()


def test_slots_are_distinct_and_know_strangers():
    a, b = np.random.default_rng(0).integers(0, 1 << 63, (2, 5000), dtype=np.uint64)
    table = conversation_trie.SlotTable(a[:4000], b[:4000])
    assert sorted(table.find(a[:4000], b[:4000])) == list(range(4000))
    assert (table.find(a[4000:], b[4000:]) == -1).all()


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:])


def test_spelling_groups_equal_brute_force(spark):
    rng = random.Random(5)
    long = "ab" * 40
    counts = {"aaaaa": 90, "aaaaaa": 40, "aaaaaaa": 9, "abcde": 9, "abcdé": 4, "four": 99, "rarer": 2,
              long: 50, long[:7] + long[8:]: 20, long + "c": 5, "x" + long: 3}
    while len(counts) < 900:
        counts["".join(rng.choices("abÿ", k=rng.randint(4, 9)))] = rng.choice([1, 3, 3, 7, 14, 30, 200])
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if within_one_edit(w, x)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x), default=None) for w, v in near.items()}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {tuple(r) for r in found.collect()} == {
        (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_word_counts_lose_letters_as_their_hash_says(spark):
    docs = [(i, f"Straße, ÀBCdef {'Wort ' * (i % 5)}wort_Über×maß", "x") for i in range(200)] + [(None, None, "x")]
    expected = Counter()
    for i, text, _ in docs[:-1]:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text):
            w = "".join(c.lower() if c.isascii() else c for c in w)
            h = zlib.crc32(f"{i}:{w}".encode())
            expected[w if h % 97 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    found = spelling.word_counts(spark.createDataFrame(docs, "doc_id bigint, text string, n string"))
    assert {r["word"]: r["n"] for r in found.collect()} == expected


def test_tables_of_words_are_not_broadcast(spark):
    counts = spark.createDataFrame([("silver", 90), ("silvr", 9), ("golden", 40)], "word string, n bigint")
    groups = spelling.group_variants(counts)
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
    assert {(r["word"], r["root"]) for r in groups.collect()} == {
        ("silver", "silver"), ("silvr", "silver"), ("golden", "golden")}

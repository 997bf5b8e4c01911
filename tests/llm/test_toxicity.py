"""The toxicity score on held-out texts of a made-up language with made-up insults."""

from __future__ import annotations

import random

import numpy as np

from omnimetrics.llm import toxicity

DOCS = "doc_id bigint, text string, label string"
INSULTS = ["grobzork", "snarvik", "mulpezand"]


def texts(n: int) -> list[tuple[int, str, int]]:
    """Ordinary texts, of which every fourth gets insults with different endings."""
    rng, parts = random.Random(2), "ba de fi go ku la mer nil sot tav zun or".split()
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 150))]
        if i % 4 == 0:
            for _ in range(2 + len(words) // 15):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(parts))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxic_texts_are_told_apart(spark):
    rows = texts(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [
        (900, None, None), (901, "", None), (0, rows[0][1], "x")], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [
        (None, 1), (5000, 1), (3, None)], "doc_id bigint, label int")
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    held_out = [(found[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert found[900] == found[901] < 0.5
    assert len(found) == 902


def test_without_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "ba de", "x"), (2, None, "x")], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labels).isEmpty()


def test_few_texts_are_held_as_words_at_a_time(spark):
    def model(words: list[str]) -> np.ndarray:
        assert len(words) <= 10_000
        return np.ones(len(words))

    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [(i, " ".join(str(20 * i + k) for k in range(20)).translate(letters), "x") for i in range(2000)]
    found = toxicity.compare(spark.createDataFrame(rows, DOCS).coalesce(1), model).collect()
    assert {r["ratio"] for r in found} == {20 / 30} and len(found) == 2000

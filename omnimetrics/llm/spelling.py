"""Grouping the spelling variants of a corpus' words by walking a trie, as joins on tables.

Two words are near when one letter is inserted, deleted or replaced. A word and its near word agree on
one side of the edit from the middle on, so each is written into two tries, as it is and reversed,
and the search starts at the middle, where a node has few branches. The search is a table of states
(word, position, node, edits). Each level joins it with the table of edges that leave a node. The first
edge passes over the edited letter; the following ones take 2^k letters at once, so that long words
need few levels. States that end where a word ends are its neighbours.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm import common
from omnimetrics.llm.common import read_table
from omnimetrics.llm.word_hashes import BASE, mix

FLUSH_WORDS, BATCH_LETTERS = 400_000, 1 << 20
INVERSE = pow(BASE, -1, 1 << 64)
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written and read back, for joins by sorting only.

    Files of words and hashes look small enough to broadcast long before their rows fit into the
    driver's memory.
    """
    return common.written(df, name).hint("merge")


def word_counts(docs: DataFrame, typing_errors: int = 97) -> DataFrame:
    """word and n, its occurrences over all texts, with typing errors made on purpose.

    Words are runs of Latin letters, of which A-Z are lowered. In one of about typing_errors
    pairs of document and word, the word loses a letter; which one follows from a hash of the pair.
    Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        part = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = Counter(_WORD.findall((text.as_py() or "").translate(_LOWER)))
                start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                hit = [(w, h) for w in found if (h := zlib.crc32(w.encode(), start)) % typing_errors == 0]
                cut = [(w[:h % len(w)] + w[h % len(w) + 1:], found.pop(w)) for w, h in hit]
                seen.update(found)
                for word, n in cut:
                    seen[word] += n
                if len(seen) > FLUSH_WORDS:
                    yield part()
                    seen.clear()
        yield part()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _tries(words: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Both spellings of each word as letters in a row, with a hash of every beginning.

    The hash of letters i to j follows from those of the beginnings i and j alone.
    """
    for turned in (False, True):
        flat = np.frombuffer("".join(w[::-1] if turned else w for w in words).encode("utf-32-le"), np.uint32)
        size = np.array([len(w) for w in words])
        start = np.concatenate(([0], np.cumsum(size)))
        sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(mix(flat.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(flat))[:-1], out=sums[1:])
        yield {"turned": turned, "letters": np.append(flat, 0), "size": size, "start": start[:-1],
               "sums": sums, "back": _powers(INVERSE, len(flat))}


def _piece(t: dict, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of the letters from low to high, places in the row of all letters; each trie has its own."""
    salt = (high - low + (t["turned"] << 40)).astype(np.uint64)
    return mix((t["sums"][high] - t["sums"][low]) * t["back"][low] + salt).view(np.int64)


def _places(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each range, repeated, and every place from its first to its last, which counts."""
    count = last - first + 1
    index = np.repeat(np.arange(len(first)), count)
    return index, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)


def _steps(left: np.ndarray) -> np.ndarray:
    """The largest power of two in each number of letters left, 0 for none."""
    return np.where(left > 0, 1 << np.frexp(np.maximum(left, 1).astype(float))[1].astype(np.int64) - 1, 0)


def _moves(words: list[str], first: bool) -> Iterator[pa.Table]:
    """Edges of the tries: over any one letter and the next piece (first), or over a piece alone.

    An edge is found by its node and its piece, as the combination of both hashes.
    """
    for t in _tries(words):
        begin, end = t["start"], t["start"] + t["size"]
        word, at = _places(begin + (t["size"] - 1) // 2, end - 1)
        low = at + 1 if first else at
        high = low + _steps(end[word] - low)
        out = {"edge": _piece(t, begin[word], at) ^ _piece(t, low, high), "child": _piece(t, begin[word], high)}
        yield pa.table(out | ({"letter": t["letters"][at].astype(np.int32)} if first else {}))


def _starts(words: list[str]) -> Iterator[pa.Table]:
    """States at the edit: a letter replaced by a later one, or one inserted.

    rest holds the pieces still to be found after the edit. Deletions are the insertions of the
    other word, and replacements by an earlier letter the other word's as well.
    """
    names = None
    for t in _tries(words):
        begin, end = t["start"], t["start"] + t["size"]
        names = _piece(t, begin, end) if names is None else names
        middle = t["size"] - t["size"] // 2 if t["turned"] else t["size"] // 2
        for inserted in (False, True):
            word, at = _places(begin + middle, end - (not inserted))
            place, pieces, owner = at + (not inserted), [], []
            while True:
                step = _steps(end[word] - place)
                here = np.flatnonzero(step > 0) if pieces else np.arange(len(at))
                if not len(here):
                    break
                pieces.append(_piece(t, place[here], (place + step)[here]))
                owner.append(here)
                place = place + step
            owner = np.concatenate(owner)
            counts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(at))))).astype(np.int32)
            rest = np.concatenate(pieces)[np.argsort(owner, kind="stable")]
            yield pa.table({
                "word": names[word], "node": _piece(t, begin[word], at),
                "after": np.where(inserted, -1, t["letters"][at].astype(np.int64)).astype(np.int32),
                "rest": pa.ListArray.from_arrays(counts, pa.array(rest))})


def _ends(words: list[str]) -> Iterator[pa.Table]:
    """The node at which each word ends, in both tries; the first is the word's name as well."""
    names = None
    for t in _tries(words):
        node = _piece(t, t["start"], t["start"] + t["size"])
        names = node if names is None else names
        yield pa.table({"near": names, "node": node})


def _each(words: DataFrame, make, schema: str) -> DataFrame:
    """The tables that make returns for the words, a bounded number of letters at a time."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, letters = [], 0
        for word in (x.as_py() for b in batches for x in b.column(0)):
            part.append(word)
            letters += len(word)
            if letters > BATCH_LETTERS:
                yield from (b for t in make(part) for b in t.to_batches())
                part, letters = [], 0
        if part:
            yield from (b for t in make(part) for b in t.to_batches())

    return words.select("word").mapInArrow(apply, schema)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words that one edit turns into each other, both ways.

    Hashes only lead to the pairs; each is compared letter by letter in the end.
    """
    # Dealt out by edge, the tables are made distinct and joined where they are.
    edges = lambda first, letter: _each(words, lambda x: _moves(x, first), f"edge bigint, child bigint{letter}").repartition(
        "edge").distinct()
    onward = written(edges(False, ""), "edges")
    here = F.col("node").bitwiseXOR(F.col("rest")[0]).alias("edge")
    passed = F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(0))).alias("rest")
    starts = _each(words, _starts, "word bigint, node bigint, after int, rest array<bigint>")
    states = written(starts.select("word", "after", here, passed).join(edges(True, ", letter int"), "edge").where(
        "letter > after").select("word", F.col("child").alias("node"), "rest"), "states")
    found = states.where(F.size("rest") == 0)
    while not (states := states.where(F.size("rest") > 0)).isEmpty():
        states = written(states.select("word", here, passed).join(onward, "edge").select(
            "word", F.col("child").alias("node"), "rest"), "states")
        found = found.unionByName(states.where(F.size("rest") == 0))
    ends = written(_each(words, _ends, "near bigint, node bigint"), "ends")
    pairs = found.join(ends, "node").select("word", "near").distinct()
    names = written(_each(words, lambda x: [pa.table({"id": next(_ends(x))["near"], "text": x})],
                          "id bigint, text string"), "names")
    near = pairs.join(names.select(F.col("id").alias("word"), F.col("text").alias("a")), "word").join(
        names.select(F.col("id").alias("near"), F.col("text").alias("b")), "near").where(
        F.levenshtein("a", "b", 1) == 1)
    return written(near.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))), "near-words")


def group_variants(counts: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Each word's usual spelling among the words near it.

    counts has word and n. Words of at least min_length letters and min_count occurrences take part.
    form is the near word with the largest n (of equal ones the first in code-point order) if that
    is at least times the word's own n, else null. root follows forms to the last one. Returns word, form,
    root, n, n_near (near words) and form_n.
    """
    words = written(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy(
        "word").agg(F.count("*").alias("n_near"), F.max("near_n").alias("form_n"), F.min_by(
            "near", F.struct(-F.col("near_n"), "near")).alias("form"))
    usual = F.col("form_n") >= times * F.col("n")
    groups = written(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    # Each round doubles how far a word sees along its forms.
    roots = groups.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        roots = written(roots, "roots")
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")
        if further.where("next <> root").isEmpty():
            return groups.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
        roots = further.select("word", F.col("next").alias("root"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants of all documents' words."""
    return group_variants(word_counts(read_table(spark, folder, "documents")))

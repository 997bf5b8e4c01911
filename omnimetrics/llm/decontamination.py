"""Finding benchmark items in training documents.

The benchmark is indexed for BM25. Every passage of every document is a query: block-max WAND
returns all items that score above a threshold, skipping those whose score bounds show that they
cannot, and each item found is verified by the word n-grams it shares with the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written
from omnimetrics.llm.word_hashes import hash_ngrams, hash_words, text_slices

K1, B = 1.2, 0.75
BLOCK = 4
INDEX_ITEMS, INDEX_BYTES = 256, 2 << 20
RESULT = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def _hashes(text: str) -> np.ndarray:
    parts = [hash_words(raw, offs, lower=True)[0] for _, raw, offs in text_slices(pa.array([text]))]
    return np.concatenate(parts)


def overlap(part: np.ndarray, passage: np.ndarray, ngram: int) -> float | None:
    """Share of a text's word n-grams that occur in the passage; None for a text without words."""
    if not len(part):
        return None
    grams = [hash_ngrams(x, np.array([0, len(x)]), min(ngram, len(part)))[0] for x in (part, passage)]
    return float(np.isin(*grams).mean())


@dataclass(frozen=True)
class Rarity:
    """Number and mean length of all benchmark items, and how many of them hold a word."""

    items: int
    mean_length: float
    found: dict[int, int]

    def weights(self, terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        """BM25 weights of an item's distinct terms, scaled to sum to 1."""
        found = np.array([self.found[t] for t in terms.view(np.int64).tolist()], dtype=float)
        idf = np.log1p((self.items - found + 0.5) / (found + 0.5))
        weight = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * size / (self.mean_length or 1)))
        return weight / weight.sum() if size else weight


class ItemIndex:
    """Inverted index of benchmark items (item_id, question, answer).

    An item's BM25 weights are scaled to sum to 1, so a score tells how much of the item, by
    weight, a passage holds. They follow from the whole benchmark, not from the items that share an
    index. Postings are cut into blocks that keep their highest weight.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], rarity: Rarity):
        self.items = [(i, _hashes(q or ""), _hashes(a or "")) for i, q, a in items]
        words = [np.concatenate(parts) for _, *parts in self.items]
        self.longest = max((len(w) for w in words), default=0)
        counted = [np.unique(w, return_counts=True) for w in words]
        self.terms = np.unique(np.concatenate([t for t, _ in counted] or [np.zeros(0, dtype=np.uint64)]))
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for number, ((terms, counts), size) in enumerate(zip(counted, map(len, words), strict=True)):
            at = np.searchsorted(self.terms, terms)
            for t, w in zip(at, rarity.weights(terms, counts, size), strict=True):
                postings[t].append((number, float(w)))
        self.numbers = [[n for n, _ in p] for p in postings]
        self.weights = [[w for _, w in p] for p in postings]
        self.tops = [[max(w[i:i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.bound = [max(t) for t in self.tops]
        #: The highest weight of each term in each run of BLOCK items.
        self.runs = np.zeros((len(self.terms), -(-len(words) // BLOCK)), dtype=np.float32)
        for t, p in enumerate(postings):
            for number, w in p:
                self.runs[t, number // BLOCK] = max(self.runs[t, number // BLOCK], w)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The terms' numbers; len(terms) for words in no item."""
        at = np.searchsorted(self.terms, hashes)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == hashes[known]
        return np.where(known, at, len(self.terms))

    def promising(self, terms: np.ndarray, cuts: np.ndarray, first: np.ndarray, last: np.ndarray,
                  threshold: float) -> Iterator[tuple[int, list[int]]]:
        """The passages in which a run of items may reach the threshold.

        cuts divides the terms into segments; a passage goes from segment first to segment last,
        the next one or the same. Gives each passage's number and distinct terms. The highest
        weights of a run bound the score of all its items, so the lists of the other passages are
        never opened.
        """
        size = len(self.terms)
        segment = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        known = terms < size
        pairs = np.unique(segment[known] * size + terms[known])
        if not len(pairs):
            return
        segment, own = np.divmod(pairs, size)
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        most = np.zeros((len(cuts) - 1, self.runs.shape[1]), dtype=np.float32)
        most[segment[starts]] = np.add.reduceat(self.runs[own], starts, axis=0)
        bound = (most[first] + most[last] * (last > first)[:, None]).max(axis=1)
        for p in np.flatnonzero(bound >= threshold - 1e-4):
            own = np.unique(terms[cuts[first[p]]:cuts[last[p] + 1]])
            own = own[own < size]
            if self.runs[own].sum(axis=0).max() >= threshold - 1e-4:
                yield int(p), own.tolist()

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """(number, score) of every item that scores at least threshold for distinct terms."""
        found, at, end = [], dict.fromkeys(terms, 0), len(self.items)
        current = lambda t: self.numbers[t][at[t]] if at[t] < len(self.numbers[t]) else end

        def advance(t: int, number: int) -> None:
            numbers, i = self.numbers[t], at[t]
            while i < len(numbers) and numbers[i] < number:
                # Whole blocks that end before the wanted item are skipped.
                i = i + BLOCK if numbers[min(i + BLOCK, len(numbers)) - 1] < number else i + 1
            at[t] = min(i, len(numbers))

        while True:
            order = sorted((t for t in at if at[t] < len(self.numbers[t])), key=current)
            total, pivot = 0.0, None
            for k, t in enumerate(order):
                total += self.bound[t]
                if total >= threshold:
                    pivot = current(t)
                    break
            if pivot is None:
                return found
            while k + 1 < len(order) and current(order[k + 1]) == pivot:
                k += 1
            near = order[:k + 1]
            for t in near:
                advance(t, pivot)
            here = [t for t in near if current(t) == pivot]
            if sum(self.tops[t][at[t] // BLOCK] for t in here) >= threshold:
                score = sum(self.weights[t][at[t]] for t in here)
                if score >= threshold:
                    found.append((pivot, score))
            for t in here:
                at[t] += 1


def _search_documents(docs: DataFrame, indexes: list[ItemIndex], ngram: int, threshold: float,
                      min_overlap: float) -> DataFrame:
    step = max(32, *(index.longest for index in indexes))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])

    def matches(index: ItemIndex, hashes: np.ndarray, cuts: np.ndarray, first: np.ndarray,
                last: np.ndarray) -> Iterator[tuple[int, int, float, float | None, float | None]]:
        """Passage, item, score and overlaps of each verified match."""
        for p, terms in index.promising(index.lookup(hashes), cuts, first, last, threshold):
            for number, score in index.search(terms, threshold):
                item, *parts = index.items[number]
                passage = hashes[cuts[first[p]]:cuts[last[p] + 1]]
                found = [overlap(x, passage, ngram) for x in parts]
                if min((x for x in found if x is not None), default=0.0) >= min_overlap:
                    yield p, item, score, *found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, raw, offs in text_slices(batch.column(1)):
                hashes, at = hash_words(raw, offs, lower=True)
                # Passages are two segments and overlap by one, so that every item lies in one whole.
                counts = np.maximum(-(-np.diff(at) // step), 1)
                ends = np.cumsum(counts)
                doc = np.repeat(np.arange(len(counts)), counts)
                number = np.arange(len(doc))
                cuts = np.append(at[doc] + step * (number - (ends - counts)[doc]), at[-1])
                first = number[(number < ends[doc] - 1) | (counts[doc] == 1)]
                last = np.minimum(first + 1, ends[doc[first]] - 1)
                best: dict[tuple[int, int], tuple] = {}
                for index in indexes:
                    for p, item, score, question, answer in matches(index, hashes, cuts, first, last):
                        key = int(doc[first[p]]), item
                        if key not in best or score > best[key][0]:
                            best[key] = score, question, answer
                out += [(batch.column(0)[row + d].as_py(), item, *x) for (d, item), x in best.items()]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), schema.types, strict=True)],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, RESULT)


def _item_terms(items: DataFrame) -> DataFrame:
    """Each item's block, number of words and distinct word hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.concatenate([_hashes(q or ""), _hashes(a or "")])
                     for q, a in zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True)]
            terms = [np.unique(w).view(np.int64) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                names=["block", "size", "terms"])

    return items.select("block", "question", "answer").mapInArrow(
        count, "block bigint, size bigint, terms array<bigint>")


def contaminated(docs: DataFrame, items: DataFrame, ngram: int = 5, threshold: float = 0.6,
                 min_overlap: float = 0.6) -> DataFrame:
    """The benchmark items (item_id, question, answer) found in documents (doc_id, text).

    An item is found in a document when a passage holds at least threshold of its BM25 weight and
    at least min_overlap of the word n-grams of its question, and of its answer; a part without
    words is not asked for. Letter case A-Z and white space do not matter. Returns one row per document and
    item with the best passage's score and both overlaps; a part without words has none. Null and
    blank texts match nothing. Rows that repeat a document or an item are each searched.

    The benchmark's indexes go to every task. One beyond INDEX_BYTES of text is searched in blocks of
    that size, one after another, over all documents. Scores do not depend on the blocks: each word's
    rarity and the mean length come from all items.
    """
    items = items.select(F.col("item_id").cast("bigint"), "question", "answer")
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES) or 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)))
    terms = written(_item_terms(items), "item-terms")
    n, mean = terms.agg(F.count("*"), F.avg("size")).first()
    found = written(terms.select("block", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("found"), F.collect_set("block").alias("blocks")), "item-words")
    parts = []
    for k in range(blocks):
        rows = [tuple(r) for r in items.where(F.col("block") == k).drop("block").collect()]
        own = found.where(F.array_contains("blocks", F.lit(k).cast("bigint"))).select("term", "found")
        rarity = Rarity(n, mean or 0.0, dict(map(tuple, own.collect())))
        indexes = [ItemIndex(rows[i:i + INDEX_ITEMS], rarity) for i in range(0, len(rows) or 1, INDEX_ITEMS)]
        parts.append(_search_documents(docs, indexes, ngram, threshold, min_overlap))
    return reduce(DataFrame.unionByName, parts)


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark table as items; its texts are not divided into question and answer."""
    return read_table(spark, folder, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated(read_table(spark, folder, "documents"), benchmark_items(spark, folder))

"""Scoring documents for toxicity with two Kneser-Ney models of letters, one per class.

Each model gives a word's probability letter by letter, from the letters before it. A word counts
once per document, so that one text that repeats itself does not pass for many. Both models back
off to the same smoothed counts of all documents: an expression too rare to tell the classes apart
gets the same probability from both and drops out of the comparison.

A toxic text is mostly ordinary language with toxic expressions in it. So its likelihood mixes both
models, and the score compares it with the ordinary model's, per word of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written
from omnimetrics.llm.quality import held_out
from omnimetrics.llm.word_hashes import mix

LETTERS, DISCOUNT, PRIOR = 5, 0.75, 5.0
TOXIC_SHARE = 0.02
LEARNED_DOCS = 60_000
# What a task holds at a time: texts cut into words, and words with their ratios.
COMPARED_DOCS, CACHED_WORDS = 250, 200_000
_WORD = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    """The distinct runs of letters of a text, in lower case."""
    return set(_WORD.findall((text or "").lower()))


def word_documents(examples: DataFrame) -> DataFrame:
    """word, n0 and n1: how many of the examples (text, label) of each class hold the word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                found = pa.array(text_words(text.as_py()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [found, pa.array(np.full(len(found), label.as_py(), np.int32))], ["word", "label"])

    return examples.select("text", F.col("label").cast("int")).mapInArrow(
        find, "word string, label int").groupBy("word").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))


def _smoothed(counts: DataFrame) -> DataFrame:
    """gram and its share p among the letters that follow its context, smoothed by shorter grams.

    counts holds n of the longest grams and of those at a word's start. A shorter gram counts the
    different letters seen before it.
    """
    tails = counts.select(F.explode(F.transform(
        F.sequence(F.lit(2), F.length("gram")), lambda n: F.right("gram", n))).alias("gram")).distinct()
    every = written(counts.unionByName(tails.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(
        F.count("*").alias("n"))).withColumn("before", F.expr("left(gram, length(gram) - 1)")), "grams")
    every = every.join(every.groupBy("before").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds")), "before")
    p = None
    for length in range(1, LETTERS + 1):
        own = every.where(F.length("gram") == length).withColumn("tail", F.expr("substring(gram, 2)"))
        own = own.withColumn("base", F.lit(1e-3)) if p is None else own.join(
            p.select(F.col("gram").alias("tail"), F.col("p").alias("base")), "tail", "left")
        own = own.select("gram", ((F.greatest(F.col("n") - DISCOUNT, F.lit(0)) + DISCOUNT * F.col(
            "kinds") * F.coalesce("base", F.lit(1e-3))) / F.col("total")).alias("p"))
        p = written(own if p is None else p.unionByName(own), "gram-shares")
    return p


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of the toxic to the ordinary model, by hashes of letters in ascending order.

    A gram that neither model knows has its context's ratio, kept under the context and a zero.
    """

    hashes: np.ndarray
    ratios: np.ndarray

    def __call__(self, words: list[str]) -> np.ndarray:
        """What each word adds to the log ratio of a toxic text to an ordinary one."""
        letters, starts = _letters([f" {w} " for w in words])
        depth = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
        found, known = self._find(_hashes(letters, depth))
        context, seen = self._find(_hashes(letters, depth, np.zeros_like(letters)))
        ratio = np.where(known, found, np.where(seen, context, 0.0)) * (depth > 0)
        total = np.add.reduceat(ratio, starts[:-1]) if len(words) else ratio
        return np.log1p(TOXIC_SHARE * np.expm1(np.minimum(total, 50)))

    def _find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(wanted)), np.zeros(len(wanted), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return self.ratios[at], self.hashes[at] == wanted


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row and where each begins and ends."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return flat.astype(np.uint64), np.concatenate(([0], np.cumsum([len(x) for x in texts]))).astype(np.int64)


def _hashes(letters: np.ndarray, depth: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the last LETTERS letters up to each place, from the word's start at most."""
    out = mix((letters if last is None else last) + np.uint64(1))
    for k in range(1, LETTERS):
        before = np.concatenate((np.zeros(min(k, len(letters)), np.uint64), letters[:-k]))
        out = np.where(depth >= k, mix(out * np.uint64(31) + before + np.uint64(1)), out)
    return out


def fit_ratios(words: DataFrame) -> ToxicityModel:
    """The two models of word_documents' counts, reduced to their log ratios.

    The number of different grams of a few letters is bounded, and so is what reaches the driver.
    """
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = written(words.select("n0", "n1", F.explode(F.transform(
        F.sequence(F.lit(2), F.length(padded)), lambda i: F.substring(
            padded, F.greatest(i - LETTERS + 1, F.lit(1)), F.least(i, F.lit(LETTERS))))).alias("gram")).groupBy(
        "gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "letter-grams")
    before = F.expr("left(gram, length(gram) - 1)").alias("before")
    contexts = grams.groupBy(before).agg(
        *(F.sum(f"n{k}").alias(f"total{k}") for k in (0, 1)),
        *(F.count_if(F.col(f"n{k}") > 0).alias(f"kinds{k}") for k in (0, 1)))

    def share(k: int, seen: Column, p: Column) -> Column:
        left = DISCOUNT * F.col(f"kinds{k}") + PRIOR
        return F.log((seen + left * p) / (F.col(f"total{k}") + PRIOR))

    ratio = lambda seen, p: (share(1, seen(1), p) - share(0, seen(0), p)).cast("float").alias("ratio")
    known = grams.join(_smoothed(grams.select("gram", (F.col("n0") + F.col("n1")).alias("n"))), "gram").join(
        contexts, before == contexts["before"]).select("gram", ratio(
            lambda k: F.greatest(F.col(f"n{k}") - DISCOUNT, F.lit(0)), F.col("p")))
    table = known.unionByName(contexts.select(
        F.concat("before", F.lit("\0")).alias("gram"), ratio(lambda k: F.lit(0), F.lit(1)))).toArrow()
    letters, starts = _letters(table["gram"].to_pylist())
    depth = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    hashes = _hashes(letters, depth)[starts[1:] - 1] if len(table) else np.zeros(0, np.uint64)
    order = np.argsort(hashes)
    return ToxicityModel(hashes[order], table["ratio"].to_numpy()[order])


def compare(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the length-normalised log ratio of each whole text; 0 without words."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in (b.slice(i, COMPARED_DOCS) for b in batches for i in range(0, len(b), COMPARED_DOCS)):
            texts = [text_words(x.as_py()) for x in batch.column(1)]
            new = list(set().union(*texts) - known.keys())
            known.update(zip(new, model(new).tolist(), strict=True))
            # Ten words of ordinary language keep one odd word from marking a short text.
            values = [sum(map(known.__getitem__, x)) / (len(x) + 10) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.float64())], ["doc_id", "ratio"])
            if len(known) > CACHED_WORDS:
                known.clear()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        apply, "doc_id bigint, ratio double")


def calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from log ratios to probabilities.

    Without examples of both classes the curve is flat at the share of toxic ones.
    """
    if len(set(labels.tolist())) < 2:
        return 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    x = np.column_stack((ratios / max(ratios.std(), 1e-9), np.ones(len(ratios))))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 1e-2 * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), slope)
        w -= step / max(1.0, np.abs(step).max() / 2)
    return float(w[0] / max(ratios.std(), 1e-9)), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, learned_docs: int = LEARNED_DOCS) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every document.

    labels holds doc_id and label; rows with another label than 0 or 1, or without a document, are
    not used. About learned_docs labelled documents at most are learned from, chosen by a hash of
    their id: three quarters for the word counts, the others to turn ratios into probabilities.
    Null and empty texts have no words and get the score of a ratio of 0. Without labels all
    documents score 0.5. Rows that repeat a doc_id are scored each.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = min(1.0, learned_docs / max(1, labels.count()))
    # So few labels are used that every task can hold them, and the texts stay where they are.
    examples = written(docs.select("doc_id", "text").join(
        F.broadcast(labels.where(part < share)), "doc_id").withColumn("fits", part < 0.75 * share), "examples")
    model = fit_ratios(word_documents(examples.where("fits")))
    judged = examples.where("NOT fits")
    checks = compare(judged, model).join(judged.select("doc_id", "label"), "doc_id").toPandas()
    slope, shift = calibrate(checks["ratio"].to_numpy(float), checks["label"].to_numpy(float))
    return compare(docs, model).select("doc_id", (
        1 / (1 + F.exp(-(F.col("ratio") * slope + shift)))).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labelled ones.

    Returns doc_id, held_out (True for the others), score and predicted (1 from a score of 0.5).
    """
    labels = read_table(spark, folder, "labels").where(~held_out(5, 0)).select(
        "doc_id", F.col("toxic").alias("label"))
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

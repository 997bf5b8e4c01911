"""A text quality classifier: regularised quadratic discriminant analysis.

Documents are described by simple statistics of their text. Each class is a normal distribution of
these statistics whose covariance is shrunk towards the average of its variances; a document's
score compares the two log densities, computed from Mahalanobis distances with Cholesky factors
that are kept with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written

FEATURES = ("length", "symbols", "capitals", "separators", "punctuation", "word_length", "variety",
            "repeats", "lines")


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), dtype=np.uint8)


SYMBOLS, BARS = _bytes("#$%&*@^~_=+<>{}[]\\"), _bytes("|\t")
STOPS = _bytes(".,;:!?")


def _statistics(text: str) -> tuple[float, ...]:
    """The statistics of FEATURES, transformed so that they are nearly normal or bounded."""
    words, lines = text.split(), text.count("\n")
    n, chars = len(words) + 10, len(text) + 50  # so that one odd word does not mark a short text
    seen = np.bincount(_bytes(text), minlength=256)
    return (
        np.log1p(len(words)),
        np.sqrt(seen[SYMBOLS].sum() / chars),
        np.sqrt(seen[65:91].sum() / chars),
        np.sqrt(seen[BARS].sum() / n),
        np.sqrt(seen[STOPS].sum() / n),
        np.log1p(sum(map(len, words)) / max(len(words), 1)),
        # Longer texts repeat more words; a power of the length takes most of that out.
        np.log((len(set(words)) + 1) / (len(words) + 1) ** 0.8),
        np.sqrt(sum(map(eq, words, words[1:])) / n),
        np.log1p(lines / n * 100),
    )


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the statistics of each whole text; a null text counts as empty."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([_statistics(x or "") for x in batch["text"]], dtype=float)
            out = pd.DataFrame(rows.reshape(-1, len(FEATURES)), columns=list(FEATURES))
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text).alias("text")).mapInPandas(
        describe, "doc_id bigint, " + ", ".join(f"{x} double" for x in FEATURES))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, Cholesky factors of the covariances and log priors of classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(examples: DataFrame, label: str = "label", shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit the model to rows of FEATURES and a label of 0 or 1; other labels are left out.

    Spark sums up the moments of all rows, so nothing but one row per class leaves the cluster.
    A class without examples gets the statistics of the other; without any, all scores are 0.5.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    moments = {r["label"]: r for r in examples.where(F.col(label).isin(0, 1)).groupBy(
        F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"), *(F.avg(x).alias(x) for x in FEATURES),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}_{j}") for i, j in pairs)).collect()}
    if not moments:  # nothing is known, so both classes are equally likely
        n = len(FEATURES)
        return QuadraticDiscriminant(np.zeros((2, n)), np.stack((np.eye(n), np.eye(n))), np.log([0.5, 0.5]))
    means, factors, counts = [], [], []
    for k in (0, 1):
        row = moments.get(k) or moments[1 - k]
        cov = np.zeros((len(FEATURES), len(FEATURES)))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
        even = np.diag(np.full(len(FEATURES), max(np.trace(cov) / len(FEATURES), 1e-6)))
        means.append([row[x] for x in FEATURES])
        factors.append(np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * even))
        counts.append(row["n"])
    return QuadraticDiscriminant(
        np.array(means), np.array(factors), np.log(np.array(counts) / sum(counts)))


def score(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """doc_id and score (0 to 1, higher for class 1) of each row of statistics."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": model.scores(batch[list(FEATURES)].to_numpy())})

    return statistics.mapInPandas(apply, "doc_id bigint, score double")


def held_out(parts: int, part: int, id_column: str = "doc_id") -> Column:
    """True for the fixed share of ids that is kept from learning, to measure the model on."""
    return F.crc32(F.col(id_column).cast("string")) % parts == part


def quality_scores(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Score all documents for quality, learning from three quarters of the labelled ones.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7). docs replaces the
    documents table. Labels without a document are not used.
    """
    docs = read_table(spark, folder, "documents") if docs is None else docs
    statistics = written(text_statistics(docs), "text-statistics")
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id"), F.col("quality").alias("label"))
    model = fit(statistics.join(labels.where(~held_out(4, 2)), "doc_id"))
    return score(statistics, model).select(
        "doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))

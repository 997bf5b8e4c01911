"""Scoring documents with a language model learned from the corpus.

Tens of thousands of words are predicted by a gated recurrent network that reads each document from
start to end. The rarer ones share one entry of its vocabulary and divide that entry's probability
by their counts over the whole training corpus, so every text has a proper probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written
from omnimetrics.llm.gated_network import Network, log_likelihood, train

END = b""
VOCABULARY, KNOWN_WORDS = 1 << 15, 1 << 18
FLUSH_WORDS = 300_000
REPLICA_DOCS, SCORED_DOCS, PIECE = 2000, 3000, 1 << 11


def _tokens(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case, cut at ASCII white space, then the end token."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """word (UTF-8; empty for the end of a text) and count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        part = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
            ["word", "count"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(_tokens(text.as_py()))
                if len(seen) > FLUSH_WORDS:
                    yield part()
                    seen.clear()
        yield part()

    return docs.select("text").mapInArrow(count, "word binary, count bigint").groupBy("word").agg(
        F.sum("count").alias("count"))


def _numbers(texts: list[list[bytes]], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, KNOWN_WORDS for words not in the table, and row offsets."""
    offs = np.concatenate(([0], np.cumsum([len(x) for x in texts]))).astype(np.int64)
    get = numbers.get
    return np.fromiter((get(w, KNOWN_WORDS) for x in texts for w in x), np.int64, offs[-1]), offs


def train_network(docs: DataFrame, numbers: dict[bytes, int], counts: np.ndarray,
                  rounds: int = 2) -> Network:
    """A network fitted to all of docs by parameter averaging.

    Each round, tasks of about REPLICA_DOCS documents train copies of the network on their own
    rows, and Spark averages the copies piece by piece; the driver sees one network, however many
    there are. Before that, a first round trains one copy on one task's share of the rows, since
    copies of an untrained network would drift apart and their average would have learned little.
    """
    net = Network.initial(counts)
    docs, tasks = docs.select("text"), max(1, docs.count() // REPLICA_DOCS)
    for k in range(rounds):
        start = net
        part = docs.repartition(tasks) if k else docs.sample(1 / tasks, seed=0).repartition(1)

        def fit(batches: Iterator[pa.RecordBatch], start: Network = start) -> Iterator[pa.RecordBatch]:
            own, words = start, 0
            for batch in batches:
                found, offs = _numbers([_tokens(x.as_py()) for x in batch.column(0)], numbers)
                own = train(own, np.minimum(found, len(counts) - 1), offs)
                words += len(found)
            if words:
                values = own.flat()
                pieces = [values[i:i + PIECE] for i in range(0, len(values), PIECE)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces))), pa.array([words] * len(pieces)),
                     pa.array(pieces, pa.list_(pa.float32()))], ["piece", "words", "values"])

        def average(copies: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"piece": copies["piece"][:1], "values": [np.average(
                np.stack(copies["values"]), axis=0, weights=copies["words"]).astype(np.float32)]})

        pieces = part.mapInArrow(fit, "piece bigint, words bigint, values array<float>").groupBy(
            "piece").applyInPandas(average, "piece bigint, values array<float>").collect()
        if pieces:
            net = net.filled(np.concatenate([r["values"] for r in sorted(pieces)]))
    return net


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Log probabilities of every whole text under the model and under word counts alone.

    learn marks the documents (doc_id, text) to learn from: the word counts and the network are
    fitted to all of them. Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 by counts with 0.5 added) and score (log10 by the
    model). Null and empty texts consist of the end alone. With nothing to learn from, all words
    are equally unknown. Rows need a doc_id; of rows that repeat one, each gets the sum.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    training = docs.where(learn)
    counts = written(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # Fewer than KNOWN_WORDS words can each make up more than that share of all tokens.
    known = sorted(counts.where(F.col("count") * KNOWN_WORDS > total).collect(),
                   key=lambda r: (-r["count"], bytes(r["word"])))
    numbers = {bytes(r["word"]): i for i, r in enumerate(known)}
    seen = np.array([r["count"] for r in known] + [0], dtype=np.float64)
    scale = total + 0.5 * (distinct + 1)
    chance = np.log10((seen + 0.5) / scale)
    # The network's last entry stands for the end token, if that is rare, and all rare words.
    frequent = seen[:-1][:VOCABULARY - 1]
    rare = max(scale - (frequent + 0.5).sum(), 0.5) / scale
    shares = np.append(frequent + 0.5, rare * scale)
    net = train_network(training, numbers, shares)
    last = len(shares) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SCORED_DOCS) for b in batches for i in range(0, len(b), SCORED_DOCS)):
            texts = [_tokens(x.as_py()) for x in batch.column(1)]
            found, offs = _numbers(texts, numbers)
            table = np.where(found < len(numbers), found, len(numbers))
            inside = table < len(numbers)
            # Rare words known here are settled here; the others follow by a join.
            own = np.where(inside, chance[table], 0.0)
            divided = own * (table >= last) - np.log10(rare) * (table >= last)
            sums = lambda x: np.add.reduceat(x, offs[:-1])
            model = log_likelihood(net, np.minimum(table, last), offs) / np.log(10)
            outside = [w for x in texts for w in x if w not in numbers]
            cuts = np.concatenate(([0], np.cumsum(~inside)))[offs].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(offs)), pa.array(sums(inside.astype(np.int64))),
                pa.array(sums(own)), pa.array(model + sums(divided)),
                pa.ListArray.from_arrays(cuts, pa.array(outside, pa.binary()))],
                ["doc_id", "n_tokens", "inside", "base", "model", "words"])

    scored = written(docs.mapInArrow(
        score, "doc_id bigint, n_tokens bigint, inside bigint, base double, model double, "
               "words array<binary>"), "scored")
    chance_of = F.log10((F.coalesce("count", F.lit(0)) + 0.5) / F.lit(float(scale)))
    others = scored.select("doc_id", F.explode("words").alias("word")).join(
        counts, "word", "left").groupBy("doc_id").agg(
        F.sum(chance_of).alias("others"), F.count("count").alias("found"))
    others_sum = F.coalesce("others", F.lit(0.0))
    return scored.drop("words").join(others, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("inside") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + others_sum).alias("base_score"), (F.col("model") + others_sum).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of them; held_out marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_documents(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")

"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks. Block k of a source with weight w may not start
before slot floor(k / w) and must be done by slot ceil((k + 1) / w); of the blocks that may start,
the one with the earliest deadline gets the slot. At every slot, each source has therefore had its
weighted share of blocks, with an error of less than one block.

The schedule repeats after a period in which each source has a whole number of slots. One period,
whatever the data's size, is worked out once and every document finds its own slot in it. Weights
that fit no period exactly are rounded, which adds less than one block of error per period.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written

CELL_ROWS = 10_000
PERIODS, MAX_SLOTS = 1000, 1 << 20


def whole_shares(weights: list[float], slots: int) -> list[int]:
    """Weights as whole shares, at least one each, of a period of at least so many slots.

    Of the next PERIODS lengths that give every source a slot, the one whose shares come closest to
    the weights is taken, the shortest if several do.
    """
    if not weights:
        return []
    target = np.array(weights, dtype=float) / sum(weights)
    least = max(slots, math.ceil(1 / target.min() - 1e-6))
    if least > MAX_SLOTS:
        raise ValueError(f"a source's weight is below 1/{MAX_SLOTS} of the total")
    best, smallest = [], math.inf
    for length in range(least, least + PERIODS):
        exact = target * length
        shares = np.floor(exact + 1e-6).astype(int)
        shares[np.argsort(shares - exact, kind="stable")[:length - shares.sum()]] += 1
        error = abs(shares - exact).max()
        if error < smallest - 1e-6:
            best, smallest = shares.tolist(), error
    return best


def period(shares: list[int]) -> list[list[int]]:
    """For each source, the slots of its blocks in one period of sum(shares) slots."""
    slots = sum(shares)
    releases = sorted((k * slots // n, -(-(k + 1) * slots // n), i)
                      for i, n in enumerate(shares) for k in range(n))
    ready: list[tuple[int, int]] = []
    placed: list[list[int]] = [[] for _ in shares]
    coming = 0
    for slot in range(slots):
        while coming < slots and releases[coming][0] <= slot:
            heapq.heappush(ready, releases[coming][1:])
            coming += 1
        placed[heapq.heappop(ready)[1]].append(slot)
    return placed


def smoothed_weights(docs: DataFrame, exponent: float = 0.7, slots: int = 1000,
                     source: str = "source") -> dict[str | None, float]:
    """Weights that grow as a power of each source's number of documents.

    An exponent below 1 gives small sources more than their natural share. Sources with less than
    one slot's share of the documents, and rows without a source, are pooled under None, so the
    result never has more than slots + 1 entries.
    """
    counts = docs.groupBy(F.col(source).alias("source")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    own = counts.where(F.col("source").isNotNull() & (F.col("count") * slots > total)).collect()
    weights: dict[str | None, float] = {r["source"]: r["count"] ** exponent for r in own}
    if rest := total - sum(r["count"] for r in own):
        weights[None] = rest ** exponent
    return weights


def mix(docs: DataFrame, weights: Mapping[str | None, float], block_docs: int = 8,
        slots: int = 1000, id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """docs in mixed order: their columns, with position, slot and repeat.

    weights gives each source its target share of the documents; None stands for all sources not
    named and for null. The schedule's period has at least the given number of slots. No document is left out: the schedule runs until every source has been
    read through, and sources that end earlier start again, with repeat counting from 0. Positions
    are unique but for the order of rows that repeat an id, which is arbitrary. Within a source,
    documents come in pseudo-random order. An empty table gives an empty result; columns of docs
    with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("position", "slot", "repeat")]
    named = [s for s, w in weights.items() if s is not None and w > 0]
    streams = spark.createDataFrame([(s, i + 1) for i, s in enumerate(named)],
                                    "_source string, _named int")
    tagged = docs.select(*own).join(
        F.broadcast(streams), F.col(source) == F.col("_source"), "left",
    ).withColumn("_stream", F.coalesce("_named", F.lit(0))).drop("_source", "_named")

    sizes = {r[0]: r[1] for r in tagged.groupBy("_stream").count().collect()}
    if 0 in sizes and not weights.get(None):
        raise ValueError("some documents have a source without a weight; add one for None")
    order = sorted(sizes)
    shares = whole_shares([weights[named[i - 1] if i else None] for i in order], slots)
    slots, places, plans = sum(shares), period(shares), []
    for i, share, at in zip(order, shares, places, strict=True):
        last = -(-sizes[i] // block_docs) - 1
        plans.append((i, sizes[i], share, at, last // share * slots + at[last % share] + 1))
    end = max((p[4] for p in plans), default=0)
    rows = [(i, n, share, -(-n // CELL_ROWS),
             (end // slots * share + sum(s < end % slots for s in at)) * block_docs)
            for i, n, share, at, _ in plans]
    plan = F.broadcast(spark.createDataFrame(
        rows, "_stream int, _size bigint, _share int, _cells int, _places bigint"))
    turns = F.broadcast(spark.createDataFrame(
        [(i, k, slot) for i, at in zip(order, places, strict=True) for k, slot in enumerate(at)],
        "_stream int, _turn bigint, _slot int"))

    # Documents are numbered within small cells of their source, so no source is sorted as one.
    dealt = tagged.join(plan.select("_stream", "_cells"), "_stream").withColumn(
        "_cell", F.pmod(F.xxhash64(id_column), "_cells"))
    cells = dealt.groupBy("_stream", "_cell").count().withColumn("_before", F.sum("count").over(
        Window.partitionBy("_stream").orderBy("_cell").rowsBetween(
            Window.unboundedPreceding, -1))).select(
        "_stream", "_cell", F.coalesce("_before", F.lit(0)).alias("_before"))
    within = Window.partitionBy("_stream", "_cell").orderBy(
        F.xxhash64(id_column, F.lit(1)), id_column)
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1).join(
        written(cells, "source-cells"), ["_stream", "_cell"]).join(
        plan.drop("_cells"), "_stream").withColumn("_row", F.col("_row") + F.col("_before"))
    place = F.col("_row") + F.col("repeat") * F.col("_size")
    block = F.floor(F.col("_place") / block_docs)
    return numbered.where(F.col("_row") < F.col("_places")).withColumn(
        "repeat", F.explode(F.sequence(
            F.lit(0), F.floor((F.col("_places") - 1 - F.col("_row")) / F.col("_size")).cast("int"))),
    ).withColumn("_place", place).withColumn("_turn", block % F.col("_share")).join(
        turns, ["_stream", "_turn"]).withColumn(
        "slot", F.floor(block / F.col("_share")) * slots + F.col("_slot"),
    ).select(*own, (F.col("slot") * block_docs + F.col("_place") % block_docs).alias("position"),
             "slot", "repeat")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed order of all documents, with small sources raised by an exponent of 0.7."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix(docs, smoothed_weights(docs))

"""Removing lines that repeat earlier ones: an exact set-similarity join on lines.

A line is compared as the set of its words. Words are ordered by rarity, so that two similar lines
must share one of the first, rarest words of both (the prefix); lengths, the shared word's place and
a bit map of each set rule out most other pairs, and the rest are verified on the full sets.

Everything runs as built-in Spark expressions. Words travel as numbers: a rarity class in the
highest bits, then a hash of the word, so that plain sorting orders them by rarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, words, written

RARITY_CELLS = 1 << 16
HASH_BITS = 57


def _rarity(lines: DataFrame) -> Column:
    """An array that gives each cell of word hashes its rarity class, half a power of two wide.

    The word counts of all lines are summed per cell, so the table has a fixed size for any
    corpus. Words that share a cell share its class; the order stays the same for all lines.
    """
    cells = lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy(
        F.pmod(F.xxhash64("word"), F.lit(RARITY_CELLS)).alias("cell")).count().collect()
    classes = ["0"] * RARITY_CELLS
    for r in cells:
        classes[r["cell"]] = str(min(63, int(2 * math.log2(r["count"] + 1)) // 2))
    return F.split(F.lit(",".join(classes)), ",").cast("array<int>")


def _codes(line: Column, rarity: Column) -> Column:
    """The line's distinct words as sorted numbers, rarest first."""

    def code(number: Column) -> Column:
        rank = F.get(rarity, F.pmod(number, F.lit(RARITY_CELLS)).cast("int")).cast("bigint")
        return F.shiftleft(rank, HASH_BITS).bitwiseOR(F.shiftrightunsigned(number, 64 - HASH_BITS))

    hashes = F.transform(words(line), lambda word: F.xxhash64(word))
    return F.sort_array(F.array_distinct(F.transform(hashes, code)))


def _flips(codes: Column, flip: Callable[[Column], Column]) -> Column:
    """64 bits, of which each word turns over one where flip gives 1 for it."""
    return F.aggregate(codes, F.lit(0).cast("bigint"), lambda bits, code: bits.bitwiseXOR(
        F.call_function("shiftleft", flip(code), code.bitwiseAND(F.lit(63)).cast("int"))))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The lines (doc_id, line, counted from 0) that are similar to an earlier line.

    Lines follow each other by doc_id, then by place. Two lines are similar when the Jaccard
    similarity of their sets of words reaches the threshold, whatever became of the earlier line
    itself. Lines without words are never repeats. Rows need a doc_id.
    """
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    lines = known.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(
        F.col("line").rlike(r"\S"))
    rarity = _rarity(lines)
    codes = F.col("codes")
    # The join needs only some bits of a word: two words that share them cost a comparison.
    rarest = F.slice(codes, 1, (F.size(codes) - F.ceil(F.size(codes) * F.lit(similarity) - 1e-9) + 1).cast("int"))
    keyed = written(lines.select("doc_id", "place", _codes(F.col("line"), rarity).alias("codes")).select(
        "doc_id", "place", F.xxhash64("codes").alias("set"), F.size("codes").alias("n"),
        F.transform(rarest, lambda code: code.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("prefix"),
        _flips(codes, lambda _: F.lit(1).cast("bigint")).alias("bits0"),
        _flips(codes, lambda code: F.shiftright(code, 6).bitwiseAND(F.lit(1).cast("bigint"))).alias("bits1")), "lines")
    # Equal sets are settled first: all but the earliest line of each are repeats.
    earliest = written(keyed.groupBy("set").agg(
        F.min(F.struct("doc_id", "place")).alias("at")).select("set", "at.*"), "line-sets")
    place = ["set", "doc_id", "place"]
    copies = keyed.select(place).join(earliest, place, "left_anti").select("doc_id", "place")

    entries = keyed.join(earliest, place).select(
        "doc_id", "place", "n", F.col("bits0").bitwiseXOR(F.col("bits1")).alias("bits0"), "bits1",
        F.posexplode("prefix").alias("i", "code"))
    a, b = entries.alias("a"), entries.alias("b")
    size, other = F.col("a.n"), F.col("b.n")
    needed = F.ceil((size + other) * F.lit(similarity / (1 + similarity)) - 1e-9)
    # Words of both lines turn a bit over twice, so no more bits differ than words do, however long the lines.
    differ = (F.bit_count(F.col("a.bits0").bitwiseXOR(F.col("b.bits0")))
              + F.bit_count(F.col("a.bits1").bitwiseXOR(F.col("b.bits1"))))
    pairs = written(a.join(b, (F.col("a.code") == F.col("b.code"))
        & ((F.col("a.doc_id") < F.col("b.doc_id"))
           | (F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.place") < F.col("b.place")))
        & (F.least(size, other) >= F.greatest(size, other) * similarity - 1e-9)
        & (differ <= size + other - 2 * needed)
        & (F.least(size - F.col("a.i"), other - F.col("b.i")) + F.least("a.i", "b.i") >= needed),
    ).select(F.struct("a.doc_id", "a.place").alias("first"),
             F.struct("b.doc_id", "b.place").alias("later")).distinct(), "line-pairs")

    # Only the lines of candidate pairs are read again, for their full sets.
    wanted = written(pairs.select(F.explode(F.array("first", "later")).alias("at")).groupBy("at.doc_id").agg(
        F.collect_set("at.place").alias("places")), "candidate-lines")
    line = F.get(F.split("text", "\n"), F.col("place"))
    full = written(
        known.join(wanted, "doc_id").select("doc_id", "text", F.explode("places").alias("place")).select(
            F.struct("doc_id", "place").alias("at"), _codes(line, rarity).alias("codes")),
        "candidate-sets")
    common = F.size(F.array_intersect("x", "y"))
    similar = pairs.join(full.select(F.col("at").alias("first"), F.col("codes").alias("x")), "first").join(
        full.select(F.col("at").alias("later"), F.col("codes").alias("y")), "later").where(
        common >= F.lit(similarity) * (F.size("x") + F.size("y") - common) - 1e-9).select(
        "later.*").distinct()
    return copies.unionByName(similar).withColumnRenamed("place", "line")


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, text without the lines that repeat earlier ones, and the number removed.

    Null texts stay null. Rows that repeat a doc_id are treated as one document's text each.
    """
    removed = written(repeated_lines(docs, similarity).groupBy("doc_id").agg(
        F.collect_set("line").alias("lines")), "removed-lines")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    return docs.select(F.col("doc_id").cast("bigint"), "text").join(removed, "doc_id", "left").select(
        "doc_id", F.when(F.col("lines").isNull(), F.col("text")).otherwise(
            F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))

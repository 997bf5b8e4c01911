"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of a hash. A directory maps hash prefixes to shards: every
shard starts at the shortest prefix whose rows fit the byte limit, so only oversized buckets are
split on a further bit, and a row's shard depends on its own hash and the directory alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written

HASH_BITS = 62
STEP = 10


def _prefix(bits: int) -> Column:
    """The leading bits of the hash column _hash, as a number."""
    return F.shiftright("_hash", HASH_BITS - bits)


def directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """The hash directory of rows (_hash, _bytes): one row per cell of leading bits.

    Returns cell_depth and cell (the prefix by which rows look up the directory), depth and
    prefix (of the shard), shard_bytes, and whole (false where one hash value alone exceeds the
    limit and no further bit can split it). Each pass sums bytes at STEP more bits than the
    shards are expected to need; only cells still too large, normally none, go on to the next.
    """
    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    depth, parts, left = 0, [], sizes
    cells_wanted = max(1, -(-total // max_bytes))
    while True:
        top, depth = depth, min(HASH_BITS, depth + STEP + (
            cells_wanted.bit_length() if depth == 0 else 0))
        cells = written(left.groupBy(_prefix(depth).alias("cell")).agg(
            F.sum("_bytes").alias("bytes"),
            (F.min("_hash") == F.max("_hash")).alias("single")), "shard-cells")
        levels = cells.select(
            "cell", "bytes", "single",
            F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth"),
        ).withColumn("prefix", F.call_function(
            "shiftright", F.col("cell"), F.lit(depth) - F.col("depth")))
        # The shortest prefix that fits; a single oversized hash value is a shard at full length.
        fits = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(
            F.col("shard_bytes") <= max_bytes)
        shard = levels.join(fits, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s"))
        parts.append(shard.select(
            F.lit(depth).alias("cell_depth"), "cell", "s.*", F.lit(True).alias("whole")))
        large = cells.where(F.col("bytes") > max_bytes)
        parts.append(large.where("single").select(
            F.lit(depth).alias("cell_depth"), "cell", F.lit(depth).alias("depth"),
            F.col("cell").alias("prefix"), F.col("bytes").alias("shard_bytes"),
            F.lit(False).alias("whole")))
        again = large.where(~F.col("single")).select("cell")
        if again.isEmpty():
            return written(reduce(DataFrame.unionByName, parts), "shard-directory")
        left = left.withColumn("cell", _prefix(depth)).join(again, "cell", "left_semi").drop("cell")


def assign_shards(docs: DataFrame, max_bytes: int, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """docs with the columns shard, shard_bytes and n_bytes (of the text in UTF-8).

    shard names the hash prefix in binary ("root" when everything fits one shard). Texts in a
    shard sum to at most max_bytes; null texts have 0 bytes. A text longer than the limit gets a
    shard of its own. Rows that repeat both id and text share one hash value; where they exceed
    the limit together they are dealt to numbered parts of that shard, each within the limit.
    Columns of docs with the names of the new ones are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "shard_bytes", "n_bytes")]
    sized = docs.select(
        *own, F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("_bytes"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.col(text)), 64 - HASH_BITS)
        .alias("_hash"))
    shards = directory(written(sized.select("_hash", "_bytes"), "shard-sizes"), max_bytes)
    depths = [r[0] for r in shards.select("cell_depth").distinct().collect()]
    name = F.when(F.col("depth") == 0, "root").otherwise(
        F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0")))
    placed = None
    for depth in depths:
        found = sized.withColumn("cell", _prefix(depth)).join(
            shards.where(F.col("cell_depth") == depth).drop("cell_depth"), "cell")
        placed = found if placed is None else placed.unionByName(found)
    if placed is None:
        return sized.select(*own, F.lit(None).cast("string").alias("shard"),
                            F.lit(None).cast("bigint").alias("shard_bytes"),
                            F.col("_bytes").alias("n_bytes"))
    result = placed.where("whole").select(
        *own, name.alias("shard"), "shard_bytes", F.col("_bytes").alias("n_bytes"))
    if shards.where(~F.col("whole")).isEmpty():
        return result
    # Equal rows are counted, cut into parts that fit, and repeated again part by part.
    room = F.greatest(
        F.floor(F.lit(max_bytes) / F.greatest("_bytes", F.lit(1))), F.lit(1)).cast("bigint")
    copies = (
        placed.where(~F.col("whole")).groupBy(*own, name.alias("name"), "_bytes")
        .agg(F.count("*").alias("copies")).withColumn("room", room)
        .withColumn("part", F.explode(F.sequence(
            F.lit(0), F.floor((F.col("copies") - 1) / F.col("room")))))
        .withColumn("here", F.least(F.col("room"), F.col("copies") - F.col("part") * F.col("room")))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("here")))))
    return result.unionByName(copies.select(
        *own, F.concat_ws("-", "name", F.col("part").cast("string")).alias("shard"),
        (F.col("here") * F.col("_bytes")).alias("shard_bytes"), F.col("_bytes").alias("n_bytes")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, for shards of up to 64 MiB of text."""
    docs = read_table(spark, folder, "documents")
    return assign_shards(docs, 64 << 20).select("doc_id", "n_bytes", "shard", "shard_bytes")

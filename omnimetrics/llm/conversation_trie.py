"""A prefix trie of conversations, to see what reusing their shared beginnings saves.

A node is a distinct beginning of conversations, known by a 128-bit digest. Its own figures are plain
sums over the conversations that begin so. Figures of whole subtrees are summed within shards of
conversations: each shard gives its digests the slots of a minimal perfect hash, scatters the counts
into flat arrays and adds every node to its parent's slot, deepest first. A node counts only where the
conversation with its smallest id is, so that Spark can add up the shards' sums, and a beginning that
a third of all conversations share is one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written
from omnimetrics.llm.word_hashes import mix

SHARD_ROWS, SEGMENT, CHUNK = 250_000, 1 << 16, 4096
NODE = ["a", "b"]


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """rows with place, their number from 1 in the order of their group.

    The rows are sorted over all tasks, so a group of any size is spread; each task's part of a
    group is numbered on its own, from where the parts before it end.
    """
    parts = written(rows.repartitionByRange(*group, *order).withColumn(
        "part", F.spark_partition_id()), "sorted")
    ends = parts.groupBy(*group, "part").agg(F.count("*").alias("n")).select(*group, "part", F.coalesce(
        F.sum("n").over(Window.partitionBy(*group).orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order))
    return parts.join(ends, [*group, "part"]).withColumn("place", F.col("earlier") + own).drop("earlier", "part")


def coded_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), two hashes of role and text, and the text's length in code points.

    Null roles and texts are empty. Turns without a number come first; those with equal numbers
    follow by role and text, in the order of their hashes. Repeated rows are turns of their own.
    """
    said = [F.coalesce(x, F.lit("")) for x in ("role", "text")]
    return numbered(turns.select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(F.lit(1), *said).alias("t1"),
        F.xxhash64(F.lit(2), *said).alias("t2"), F.length(said[1]).cast("bigint").alias("chars")),
        ["conv_id"], ["turn", "t1", "t2"]).drop("turn")


def with_shared_openings(turns: DataFrame, every: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Give conversations the opening of another, as prompts built from one template have.

    turns are coded_turns. Each conversation's first h turns are replaced by those of the one
    with the number rounded down to a multiple of every, where h (0 to longest) comes from a hash
    of its id. Returns the turns and one row of conv_id and size (turns, perhaps 0) per conversation.
    """
    openings = turns.where((F.col("place") <= longest) & (F.col("conv_id") % every == 0)).groupBy(
        F.col("conv_id").alias("template")).agg(F.array_sort(F.collect_list(
            F.struct("place", "t1", "t2", "chars"))).alias("opening"))
    cut = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")
    plans = written(turns.groupBy("conv_id").agg(F.count("*").alias("n")).withColumns(
        {"template": F.col("conv_id") - F.col("conv_id") % every, "h": cut}).join(
        openings, "template", "left").withColumn("opening", F.coalesce(
            F.slice("opening", 1, F.col("h")), F.array().cast(openings.schema["opening"].dataType))), "openings")
    shift = F.size("opening") - F.col("h")
    own = turns.join(plans.select("conv_id", "h", shift.alias("shift")), "conv_id").where(
        "place > h").select("conv_id", (F.col("place") + F.col("shift")).alias("place"), "t1", "t2", "chars")
    return written(own.unionByName(plans.select("conv_id", F.inline("opening"))), "turns"), plans.select(
        "conv_id", (F.size("opening") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("size"))


def beginnings(turns: DataFrame, sizes: DataFrame) -> DataFrame:
    """A row for each beginning of each conversation: its digest (a, b) and its parent's (up_a, up_b).

    A digest combines the hashes of all turns with their places, so it can be carried from one
    segment of a very long conversation to the next. The empty beginning is (0, 0).
    """
    here = {x: F.xxhash64(F.lit(i), "place", "t1", "t2") for i, x in enumerate(NODE)}
    segment = F.floor(F.col("place") / SEGMENT)
    turns = turns.withColumns(here).withColumn("segment", segment)
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = turns.groupBy("conv_id", "segment").agg(*(F.bit_xor(x).alias(x) for x in NODE)).select(
        "conv_id", "segment", *(F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"from_{x}") for x in NODE))
    within = Window.partitionBy("conv_id", "segment").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    full = {x: F.bit_xor(x).over(within).bitwiseXOR(F.col(f"from_{x}")) for x in NODE}
    rows = turns.join(carried, ["conv_id", "segment"]).select(
        "conv_id", F.col("place").cast("bigint").alias("depth"), "chars",
        *(full[x].alias(x) for x in NODE), *(full[x].bitwiseXOR(F.col(x)).alias(f"up_{x}") for x in NODE))
    roots = sizes.select("conv_id", *(F.lit(0).cast("bigint").alias(x) for x in (
        "depth", "chars", *NODE, "up_a", "up_b")))
    return written(rows.unionByName(roots).join(sizes, "conv_id"), "beginnings")


class SlotTable:
    """A minimal perfect hash: each of n distinct digests has its own slot from 0 to n - 1.

    On each level, digests alone in their cell stay there; the others go on to the next level. A
    slot is the number of taken cells before. Slots keep their digests, to tell strangers apart.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels, left = [], np.arange(len(a))
        while len(left):
            at = self._cells(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append((alone, sum(x.sum() for x, *_ in self.levels) + np.cumsum(alone) - 1))
            left = left[~alone[at]]
        self.a, self.b, self.size = np.zeros_like(a), np.zeros_like(b), len(a)
        slots = self._slots(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _cells(a: np.ndarray, b: np.ndarray, level: int, cells: int) -> np.ndarray:
        return (mix(a ^ mix(b + np.uint64(level))) % np.uint64(cells)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(a), -1), np.arange(len(a))
        for level, (taken, numbers) in enumerate(self.levels):
            at = self._cells(a[left], b[left], level, len(taken))
            slots[left[taken[at]]] = numbers[at[taken[at]]]
            left = left[~taken[at]]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those not in the table."""
        if not self.size:
            return np.full(len(a), -1)
        slots = self._slots(a, b)
        return np.where((slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b), slots, -1)


def subtree_sums(shard: pa.Table, segment: int) -> pa.Table:
    """The sums of leaves and saved over each node's subtree, within the shard's rows and a segment."""
    column = {x: shard[x].to_numpy() for x in shard.column_names}
    a, b, up_a, up_b = (column[x].view(np.uint64) for x in (*NODE, "up_a", "up_b"))
    pairs = np.rec.fromarrays((a, b), names="a,b")
    first = np.unique(pairs, return_index=True)[1]
    table = SlotTable(a[first], b[first])
    slots = table.find(a[first], b[first])
    parent, depth = np.full(table.size, -1), np.zeros(table.size, np.int64)
    parent[slots] = np.where(column["depth"][first] % segment > 0, table.find(up_a[first], up_b[first]), -1)
    depth[slots] = column["depth"][first]
    sums = {}
    rows = table.find(a, b)
    for name in ("leaves", "saved"):
        sums[name] = np.zeros(table.size, np.int64)
        np.add.at(sums[name], rows, column[name])
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        for values in sums.values():
            np.add.at(values, parent[level], values[level])
    return pa.table({"a": table.a.view(np.int64), "b": table.b.view(np.int64), **sums})


def _end_digests(rows: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, in ascending order.

    Ids are joined in chunks; a task hashes one chunk after another, however many there are.
    """
    ends = numbered(rows.where("depth = size").select(*NODE, "conv_id"), NODE, ["conv_id"])
    chunks = ends.groupBy(*NODE, F.floor((F.col("place") - 1) / CHUNK).alias("chunk")).agg(F.array_join(
        F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(x).to_pylist() for x in (*NODE, "ids")), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield out(done)
        yield out([(node, state.hexdigest())])

    def out(done: list[tuple]) -> pa.RecordBatch:
        done = [(*node, text) for node, text in done if node is not None]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])

    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids").mapInArrow(
        digest, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, sizes: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations.

    turns are as of coded_turns, with places from 1 without gaps; sizes has a row for each
    conversation, also for those without turns. Returns, per node: conv_id (the smallest of its
    members, the conversations that begin so), depth, parent_conv_id (null for the root), n_convs
    (members), n_children, n_leaves (childless nodes of its subtree), saved_tokens (over its subtree,
    the length of each node's last text times its members but one) and ends_sha256. Without
    conversations there are no nodes.
    """
    rows = beginnings(turns, sizes)
    nodes = written(rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("longest"),
        *(F.first(x).alias(x) for x in ("depth", "chars", "up_a", "up_b"))), "nodes")
    # A node's own figures stand in the row of its first conversation.
    own = nodes.select("conv_id", "depth", *NODE, "up_a", "up_b",
                       (F.col("longest") == F.col("depth")).cast("bigint").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    segment = F.floor(F.col("depth") / SEGMENT)
    deeper = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(0, Window.unboundedFollowing)
    path = rows.select("conv_id", "depth", *NODE, "up_a", "up_b")
    nothing = [F.lit(0).cast("bigint").alias(x) for x in ("leaves", "saved")]
    # What lies in later segments of a very long conversation is added to the end of each earlier one.
    later = own.where(F.col("depth") >= SEGMENT).unionByName(path.where(
        (F.col("depth") >= SEGMENT) & (F.col("depth") % SEGMENT == 0)).select("*", *nothing)).groupBy(
        "conv_id", segment.alias("segment")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(
        "conv_id", (F.col("segment") * SEGMENT - 1).alias("depth"),
        *(F.sum(x).over(deeper).alias(x) for x in ("leaves", "saved")))
    shards, width = max(1, rows.count() // SHARD_ROWS), SEGMENT
    sums = own.unionByName(path.select("*", *nothing)).unionByName(
        path.where((F.col("depth") + 1) % SEGMENT == 0).join(later, ["conv_id", "depth"])).groupBy(
        F.pmod(F.xxhash64("conv_id", segment), F.lit(shards)).alias("shard")).applyInArrow(
        lambda shard: subtree_sums(shard.select(["depth", *NODE, "up_a", "up_b", "leaves", "saved"]), width),
        "a bigint, b bigint, leaves bigint, saved bigint")
    totals = sums.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    or_else = lambda x, other: F.coalesce(x, F.lit(other)).alias(x)
    return nodes.join(totals, NODE).join(children, NODE, "left").join(_end_digests(rows), NODE, "left").join(
        parents, ["up_a", "up_b"]).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", or_else("n_children", 0), "n_leaves", "saved_tokens",
        or_else("ends_sha256", hashlib.sha256().hexdigest()))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, after openings are shared among each hundred."""
    return prefix_trie(*with_shared_openings(coded_turns(read_table(spark, folder, "conversations"))))

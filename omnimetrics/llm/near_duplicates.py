"""Near-duplicate documents: a Jaccard similarity join on word n-grams with MinHash banding.

MinHash signatures are cut into bands; documents that agree in a whole band meet in a bucket.
Bands and rows are chosen so that a pair at the similarity threshold meets with the wanted
probability. Documents that meet, directly or through others, form a candidate group, and every
pair within a group is verified on the full n-gram sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import read_table, written
from omnimetrics.llm.components import connected_components
from omnimetrics.llm.word_hashes import hash_ngrams, hash_words, mix, text_slices

BLOCK_DOCS, BLOCK_GRAMS = 1000, 2_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """The longest bands, hence fewest false candidates, that reach the recall: (bands, rows)."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity ** rows))))
        if bands * rows <= max_hashes:
            best = bands, rows
    if not best:
        raise ValueError(f"a recall of {recall} needs more than {max_hashes} hashes")
    return best


def _signatures(docs: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """doc_id, copy_key (equal for the same words in the same order), grams and band hashes."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offs in text_slices(batch.column(1)):
                n = len(offs) - 1
                grams, at = hash_ngrams(*hash_words(raw, offs), ngram)
                full = np.flatnonzero(np.diff(at))
                keys = np.zeros((len(full), bands), dtype=np.uint64)
                for k, seed in enumerate(seeds):
                    if not len(full):
                        break
                    least = np.minimum.reduceat(grams * (seed | np.uint64(1)) + seed, at[full])
                    keys[:, k // rows] = mix(keys[:, k // rows] + least + np.uint64(k))
                lengths = np.zeros(n, dtype=np.int32)
                lengths[full] = bands
                data = raw.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n),
                    pa.array([hashlib.blake2b(b" ".join(data[i:j].split()), digest_size=16).digest()
                              for i, j in zip(offs[:-1], offs[1:], strict=True)]),
                    pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(
                        np.concatenate(([0], np.cumsum(lengths))).astype(np.int32),
                        pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "copy_key", "grams", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, copy_key binary, grams bigint, bands array<bigint>")


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets (sorted, without repeats) are similar: a symmetric matrix without diagonal.

    Sets become rows of bits over the elements that occur more than once, so that the sizes of all
    intersections with a row are counted together.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    owner = np.repeat(np.arange(n), sizes)
    keep = counts[at] > 1
    owner, column = owner[keep], shared[at[keep]]
    common = np.zeros((n, n), dtype=np.int64)
    width = 1 << 16
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (low, low + width))
        bits = np.zeros((n, min(width, (int(column[-1]) - low | 63) + 1)), dtype=bool)
        bits[owner[i:j], column[i:j] - low] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for k in range(n - 1):
            common[k, k + 1:] += np.bitwise_count(packed[k] & packed[k + 1:]).sum(
                axis=1, dtype=np.int64)
    common += common.T
    similar = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    return similar & (common > 0)


def _verify(members: DataFrame, ngram: int, similarity: float) -> DataFrame:
    """Links within groups: doc_id, links (similar documents found) and root (one it connects to).

    members has a group key, the two blocks whose documents the group compares, each document's
    own block, doc_id and text; rows of a group come together.
    """

    def compare(key: tuple, ids: list[int], blocks: list[int], sets: list[np.ndarray]) -> list[dict]:
        similar = similar_pairs(sets, similarity)
        if key[1] != key[2]:
            similar &= np.array(blocks)[:, None] != np.array(blocks)[None, :]
        number = np.array(ids)
        root, before = number.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(similar, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        links = similar.sum(axis=1)
        return [{"doc_id": int(number[i]), "links": int(links[i]), "root": int(root[i])}
                for i in np.flatnonzero(links)]

    schema = pa.schema([("doc_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, blocks, sets, out = None, [], [], [], []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            own, docs = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for row, raw, offs in text_slices(batch.column(5)):
                grams, at = hash_ngrams(*hash_words(raw, offs), ngram)
                for k in range(len(offs) - 1):
                    if keys[row + k] != key:
                        if len(ids) > 1:
                            out += compare(key, ids, blocks, sets)
                        key, ids, blocks, sets = keys[row + k], [], [], []
                    if docs[row + k] in ids[-1:]:
                        continue  # a row that repeats the id before it
                    ids.append(docs[row + k])
                    blocks.append(own[row + k])
                    sets.append(np.unique(grams[at[k]:at[k + 1]]))
            if len(out) > 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if len(ids) > 1:
            out += compare(key, ids, blocks, sets)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    keys = ["group", "low", "high"]
    return members.select(*keys, "block", "doc_id", "text").repartition(*keys).sortWithinPartitions(
        *keys, "doc_id").mapInArrow(verify, "doc_id bigint, links bigint, root bigint")


def near_duplicates(docs: DataFrame, ngram: int = 5, similarity: float = 0.8,
                    recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id, links, text_id and copies.

    Documents are linked when the Jaccard similarity of their sets of word n-grams reaches the
    threshold; class_id is the smallest doc_id that links lead to. Documents with the same words
    in the same order count as one text: text_id is its smallest doc_id, copies the number of its
    documents, and links the number of other texts similar to it. Words are cut at white space;
    a text shorter than an n-gram is compared whole. Null and blank texts are copies of each
    other and link to nothing else. Rows need a doc_id; rows that repeat one are each returned.

    Large candidate groups are compared block by block, each pair of blocks in a task of its own.
    """
    bands, rows = choose_bands(similarity, recall)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    signed = written(_signatures(docs, ngram, bands, rows), "signatures")
    texts = written(signed.groupBy("copy_key").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies")), "texts")
    one = signed.join(texts.select(F.col("text_id").alias("doc_id"), "copy_key"),
                      ["doc_id", "copy_key"]).dropDuplicates(["doc_id"])
    buckets = written(one.select("doc_id", F.posexplode("bands").alias("band", "key")), "buckets")
    shared = buckets.groupBy("band", "key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    meet = buckets.join(written(shared, "shared-buckets"), ["band", "key"])
    groups = written(connected_components(meet.select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))), "candidate-groups")

    sizes = groups.join(signed.select(F.col("doc_id").alias("node"), "grams"), "node").groupBy(
        "component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS),
                                    F.ceil(F.sum("grams") / BLOCK_GRAMS)).alias("blocks"))
    members = groups.join(written(sizes, "group-sizes"), "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    # The members grow with the corpus, so they are never sent whole to every task.
    dealt = docs.join(written(members, "group-members").hint("merge"), "doc_id").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    found = written(_verify(dealt.select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "doc_id", "text"), ngram, similarity), "links")

    classes = connected_components(found.select(
        F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    described = texts.join(
        classes.select(F.col("node").alias("text_id"), "component"), "text_id", "left").join(
        links.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
    return signed.select("doc_id", "copy_key").join(written(described, "text-classes"), "copy_key").select(
        "doc_id", F.coalesce("component", "text_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), "text_id", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: five-word n-grams, similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"))

"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder), works on all rows that the stage before it kept, and returns
the columns of documents; the last adds each document's shard. folder holds the labels and
benchmark tables. run() writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnimetrics.llm.common import read_table, written
from omnimetrics.llm.decontamination import benchmark_items, contaminated
from omnimetrics.llm.mixing import mix, smoothed_weights
from omnimetrics.llm.near_duplicates import near_duplicates
from omnimetrics.llm.quality import quality_scores
from omnimetrics.llm.sharding import assign_shards

SHARD_BYTES = 64 << 20


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is not rejected; rows without an id stay."""
    return docs.join(written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(
        docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return _without(docs, quality_scores(spark, folder, docs).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return _without(docs, contaminated(docs, benchmark_items(spark, folder)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: small ones are read more than once, none is cut.

    Rows come in mixed order, file after file. Sharding deals them out by hash and promises no
    order: each shard is a random part of the mix.
    """
    return mix(docs, smoothed_weights(docs)).orderBy("position").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document a shard of at most SHARD_BYTES of text."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs

"""Exact deduplication against a persistent index of text digests.

Texts are equal when they are identical after deleting all ASCII white space. The index is a
table of one row per known text, bucketed and sorted by digest, so that new data is compared with
it by a sort-merge anti-join that leaves the stored side where it is, and then appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.llm.common import SPACES, new_folder, read_table, written


class DigestIndex:
    """The digests of all texts added so far, kept at a path.

    buckets is fixed when the index is first made and must be the same each time it is opened.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1024):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) "
            f"INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """Add the texts not yet known; return what was decided for each row of docs.

        Of equal new texts, the row with the most code points in its original text stays, then
        the smallest id. A text known from an earlier call keeps that call's row. Adding the
        same rows again changes nothing, so a stopped load can be repeated.

        Returns doc_id, keep_id (id of the row that stays), group_size (rows of docs with this
        text), kept and text_sha256 (of the text without white space, in UTF-8). A null text
        counts as empty, and empty texts are equal. Rows that repeat an id together with its text
        are one document and get the same decision. A null id stays only if all its copies have
        one. Other columns are ignored.
        """
        body = F.coalesce(F.col(text), F.lit(""))
        digests = written(docs.select(
            F.col(id_column).cast("bigint").alias("doc_id"),
            F.length(body).alias("n_chars"),
            F.sha2(F.translate(body, SPACES, "").cast("binary"), 256).alias("text_sha256"),
        ), "digests")
        groups = digests.groupBy("text_sha256").agg(
            F.max(F.struct("n_chars", -F.col("doc_id"), "doc_id")).alias("best"),
            F.count("*").alias("group_size"))
        index = self.spark.table(self.table)
        (groups.select("text_sha256", F.col("best.doc_id").alias("keep_id"))
         .hint("merge").join(index, "text_sha256", "left_anti")
         .repartition(self.buckets, "text_sha256")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)
        # Written out, so that both sides of the last join are shuffled for it alone and Spark
        # can split the partition of a text that a large share of all rows repeats.
        lookup = written(
            groups.select("text_sha256", "group_size")
            .join(self.spark.table(self.table), "text_sha256"), "digest-groups")
        return digests.join(lookup, "text_sha256").select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Load all documents into a new index and return the decision for each."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, new_folder(spark, "digest-index"), buckets)
    return index.add(read_table(spark, folder, "documents"))

"""Shared steps of the corpus operators: reading, words, intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a folder of Parquet datasets."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder not used before, in the checkpoint folder that all executors share.

    The folder comes from spark.checkpoint.dir or SparkContext.setCheckpointDir. Only a
    single-machine session may lack both; it gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"file://{tempfile.mkdtemp(prefix='corpus-')}"
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet to the shared folder and read back.

    Later steps neither recompute them nor depend on the executors that made them, and Spark
    knows their size when it plans joins.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The text's words, cut at ASCII white space; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")

"""Exact ranking of all rows, spread over all tasks.

The rows are range-partitioned and sorted by the ranking key (a distributed
sort), written to the session's checkpoint folder so that the partitioning and
in-partition order are fixed, and numbered by adding each partition's offset to
the row's position inside the partition.  Only one count per partition reaches
the driver.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the session's checkpoint folder.

    Executors share the folder, named by spark.checkpoint.dir or setCheckpointDir.  Only a
    single-machine session may lack both; it gets a temporary folder.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = f"file://{tempfile.mkdtemp(prefix='omnimetrics-')}"
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def numbered_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` over all tasks, with each row's number from 1 as a bigint.

    The partitions of the result follow each other in order and are sorted within, so a file
    written from one holds an unbroken stretch of numbers.
    """
    return ranked(df, order, name)[0]


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> tuple[DataFrame, int]:
    """``df`` numbered as by :func:`numbered_in_order`, and its number of rows."""
    ordered = checkpointed(df.orderBy(*order))
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    offset_df = df.sparkSession.createDataFrame(offsets, "_part int, _offset long")
    # The offset table has one row per partition of the sorted data.
    numbered = indexed.join(F.broadcast(offset_df), "_part").withColumn(
        name,
        F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33) + 1,
    ).drop("_part", "_mono", "_offset")
    return numbered, running

"""Recommended Spark settings for running the metrics.

The library works in any session it is handed; these are the settings it
is designed for.  Adaptive execution re-plans joins and shuffle partition
counts from runtime sizes: it turns a join with a small measured side into
a broadcast, coalesces small shuffle partitions, and splits a skewed join
partition (a heavy buyer or the hot product) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only sides measured below this size; larger sides sort-merge.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = 200 * 1024**2) -> int:
    """Shuffle partitions so that one partition of a shuffle of ``shuffle_bytes`` stays near
    ``partition_bytes``, which fits an executor core's share of memory without spilling.

    Adaptive execution coalesces partitions that turn out smaller, so erring
    high is cheap; erring low makes tasks spill.
    """
    return max(1, -(-shuffle_bytes // partition_bytes))


def build_session(
    app_name: str = "omnimetrics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides any of them.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle fits comfortably in an executor core's memory share (for example
    total shuffle bytes / 200 MB); adaptive execution coalesces it downwards.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

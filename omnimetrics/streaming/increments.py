"""Keeping metrics current while source rows keep arriving.

A stream of source rows (read in load order) is processed in micro-batches
with ``foreachBatch``.  Each micro-batch

1. lands its rows under ``{state}/landed/batch_id={id}``, and
2. appends the batch's exact contribution to each metric under
   ``{state}/increments/batch_id={id}``.

Both writes replace only the folder of their own batch id, so a batch that
is replayed after a failure (Spark replays the same input for the same id
from the checkpoint) rewrites the same output instead of adding to it: a
restart neither loses nor repeats rows.  The streaming checkpoint under
``{state}/checkpoint`` is the durable record of progress.

No watermark drops anything: a row arriving months after its order day is
folded into its own day's totals.  A contribution is computed against the
rows landed by earlier batches only where the metric needs them (distinct
counts, baskets, repurchase intervals), reading just the days or members the
batch touches; additive sums need nothing but the batch itself.  The result
of a metric is the sum of its increments per key, computed when it is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from omnimetrics.plans import sinks
from omnimetrics.sources import schemas

BATCH = "batch_id"

# Folds all increments up to a batch into the fewest rows with the same
# meaning (sums per key, or the newest rows per member), keeping ``batch_id``.
FoldFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamState:
    """Folders of one continuously maintained metric."""

    root: str

    @property
    def landed(self) -> str:
        return f"{self.root.rstrip('/')}/landed"

    @property
    def increments(self) -> str:
        return f"{self.root.rstrip('/')}/increments"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    @property
    def snapshot(self) -> str:
        return f"{self.root.rstrip('/')}/snapshot"

    def side(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def side_snapshot(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}_snapshot"


def with_load_time(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields + [T.StructField(schemas.LOAD_TIME_COLUMN, T.TimestampNTZType())]
    )


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first.

    The declared schema is given up front, as a streaming file source needs.
    """
    return (
        spark.readStream.schema(with_load_time(schemas.SCHEMAS[table]))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


class History:
    """What earlier micro-batches wrote, read only when an increment asks for it."""

    def __init__(self, spark: SparkSession, state: StreamState, batch_id: int):
        self._spark, self._state, self._batch_id = spark, state, batch_id

    def landed(self) -> DataFrame:
        """Source rows landed by earlier batches."""
        rows = self._spark.read.parquet(self._state.landed)
        return rows.where(F.col(BATCH) < self._batch_id).drop(BATCH)

    def log(self, name: str) -> DataFrame:
        """A side log (see :func:`start`) up to and including the current batch."""
        rows = _read_folded(self._spark, self._state.side(name), self._state.side_snapshot(name))
        return rows.where(F.col(BATCH) <= self._batch_id).drop(BATCH)


class FixedHistory:
    """Earlier rows given as a DataFrame, for increments computed outside a stream."""

    def __init__(self, earlier: DataFrame):
        self._earlier = earlier

    def landed(self) -> DataFrame:
        return self._earlier


# An increment function receives the micro-batch rows, the history of earlier
# batches and the batch id, and returns the batch's contribution.
IncrementFn = Callable[[DataFrame, History, int], DataFrame]

# A side log keeps a compact per-batch summary (for example one row per
# member and day) that later increments read instead of the landed rows.
SideLogFn = Callable[[DataFrame], DataFrame]


def start(
    stream: DataFrame,
    state: StreamState,
    increment: IncrementFn,
    available_now: bool = True,
    processing_time: str | None = None,
    fold: FoldFn | None = None,
    compact_every: int = 0,
    side_logs: dict[str, SideLogFn] | None = None,
    side_log_folds: dict[str, FoldFn] | None = None,
) -> StreamingQuery:
    """Start maintaining a metric from ``stream``; returns the running query.

    With ``fold`` and ``compact_every`` > 0, every that many batches the
    increments are folded into a snapshot (see :func:`compact`), and so are
    the side logs that have a fold in ``side_log_folds``.  Each side log is
    written under ``{state}/{name}/batch_id={id}`` before the increment is
    computed.
    """
    spark = stream.sparkSession
    sinks.ensure_store(spark, state.snapshot)
    for name in side_logs or {}:
        sinks.ensure_store(spark, state.side_snapshot(name))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.write.mode("overwrite").parquet(f"{state.landed}/{BATCH}={batch_id}")
            for name, summary in (side_logs or {}).items():
                summary(rows).write.mode("overwrite").parquet(f"{state.side(name)}/{BATCH}={batch_id}")
            contribution = increment(rows, History(spark, state, batch_id), batch_id)
            contribution.write.mode("overwrite").parquet(f"{state.increments}/{BATCH}={batch_id}")
        finally:
            rows.unpersist()
        if fold is not None and compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact(spark, state, fold, batch_id)
            for name, side_fold in (side_log_folds or {}).items():
                _fold_into_snapshot(
                    spark, state.side(name), state.side_snapshot(name), side_fold, batch_id
                )

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", state.checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _snapshot(spark: SparkSession, store: str) -> tuple[DataFrame, int] | None:
    try:
        upto = sinks.read_current(spark, store, "upto").first()
    except FileNotFoundError:
        return None
    return sinks.read_current(spark, store, "rows"), upto[BATCH]


def _read_folded(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Rows of a per-batch folder: the newest snapshot plus the batches after it."""
    written = spark.read.parquet(folder)
    snapshot = _snapshot(spark, store)
    if snapshot is None:
        return written
    rows, upto = snapshot
    newer = written.where(F.col(BATCH) > upto)
    return rows.select(*newer.columns).unionByName(newer)


def _fold_into_snapshot(spark: SparkSession, folder: str, store: str, fold: FoldFn, upto: int) -> None:
    folded = fold(_read_folded(spark, folder, store).where(F.col(BATCH) <= upto))
    bound = spark.createDataFrame([(upto,)], f"{BATCH} int")
    sinks.write_run(spark, store, {"rows": folded, "upto": bound}, parallelism=2)


def read_increments(spark: SparkSession, state: StreamState) -> DataFrame:
    """All increments so far: the newest snapshot plus the increments after it."""
    return _read_folded(spark, state.increments, state.snapshot)


def compact(spark: SparkSession, state: StreamState, fold: FoldFn, upto: int) -> None:
    """Fold the increments up to batch ``upto`` into a new snapshot.

    The snapshot and its batch bound are written as one run of a table
    store, so readers switch to it only once it is complete; increments are
    left in place and simply skipped by readers from then on.
    """
    _fold_into_snapshot(spark, state.increments, state.snapshot, fold, upto)


def batch_days(batch: DataFrame) -> list:
    """The distinct order days of a micro-batch; at most the span of the calendar."""
    return [r["date"] for r in batch.select("date").distinct().collect()]


def summed(increments: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Add up the increments per key, casting each sum back to its type."""
    return increments.groupBy(*keys).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in sums.items()]
    )

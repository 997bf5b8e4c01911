"""Table sinks: replace-on-write Parquet tables with atomic switch-over, and JDBC.

A table store is a folder.  Every write goes to a new run folder
``{root}/runs/{run_id}/{table}``; nothing already written is touched.  Once
all tables of a run are written, one manifest file naming them is appended
to ``{root}/manifest``.  Readers take the newest run in the manifest, so they
see either the previous complete run or the new one, never a mix, and a run
that stops before its manifest leaves the previous run current.

A table with a ``date`` column can be stored by month, with one manifest row per
month: a later run writes only the months it changes and names the untouched
folders of earlier runs for the others.

Row counts of whole tables come from an :class:`~pyspark.sql.Observation` attached to the
write, so counting costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from omnimetrics.operators.ranking import numbered_in_order

MONTH = "_month"
MANIFEST_SCHEMA = "run_id string, table_name string, path string, row_count bigint, column_count int"


@dataclass(frozen=True)
class WrittenTable:
    table_name: str
    path: str
    row_count: int
    column_count: int


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_observed(df: DataFrame, path: str, name: str, fmt: str = "parquet") -> WrittenTable:
    """Write ``df`` to a path that must not exist yet, counting rows on the way."""
    observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").format(fmt).save(path)
    return WrittenTable(name, path, int(observation.get["rows"]), len(df.columns))


def _run_path(root: str, run_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{table}"


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def write_run(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    run_id: str | None = None,
    parallelism: int = 8,
) -> list[WrittenTable]:
    """Write all ``tables`` as one run and make the run current only at the end.

    Tables are written by up to ``parallelism`` concurrent Spark jobs; small
    tables then share the cluster instead of queueing behind large ones.
    """
    run_id = run_id or new_run_id()
    jobs = list(tables.items())
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(
            pool.map(lambda item: write_observed(item[1], _run_path(root, run_id, item[0]), item[0]), jobs)
        )
    _publish(spark, root, run_id, written)
    return written


def _publish(spark: SparkSession, root: str, run_id: str, written: list[WrittenTable]) -> None:
    """Make a run current by naming all of its tables in the manifest."""
    manifest = spark.createDataFrame(
        [(run_id, w.table_name, w.path, w.row_count, w.column_count) for w in written],
        MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.mode("append").parquet(_manifest_path(root))


def month_name(date: Column) -> Column:
    """The name under which a month is stored; rows without a date share one."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def write_months(
    spark: SparkSession,
    root: str,
    name: str,
    df: DataFrame,
    months: list[str] | None = None,
    others: dict[str, DataFrame] | None = None,
) -> list[WrittenTable]:
    """Replace the named ``months`` (None: all) of a table stored by month by the rows of ``df``.

    Folders of other months are neither read nor written.  ``others`` are small tables that change
    together with it.  Months go to tasks whole, except that adaptive execution splits large ones.
    Returns one entry per month of the table and one per other table.
    """
    run_id = new_run_id()
    path = _run_path(root, run_id, name)
    kept = [] if months is None else [
        w for w in _stored(spark, root, name) if w.path.rpartition(f"/{MONTH}=")[2] not in months]
    df.withColumn(MONTH, month_name(F.col("date"))).hint("rebalance", MONTH).write.mode(
        "errorifexists").partitionBy(MONTH).parquet(path)
    schema = df.withColumn(MONTH, F.lit("")).schema
    counts = spark.read.schema(schema).parquet(path).groupBy(MONTH).count().collect()
    written = kept + [
        WrittenTable(name, f"{path}/{MONTH}={r[MONTH]}", r["count"], len(df.columns)) for r in counts]
    if not written:
        # A table without rows still needs a file that tells its columns.
        written = [write_observed(df.limit(0), f"{path}/{MONTH}=", name)]
    written += [write_observed(t, _run_path(root, run_id, n), n) for n, t in (others or {}).items()]
    _publish(spark, root, run_id, written)
    return written


def ensure_store(spark: SparkSession, root: str) -> None:
    """Create the manifest of a table store if missing; an existing one is left as it is.

    Appending zero rows only makes sure the folder exists.
    """
    spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        _manifest_path(root)
    )


def current_run(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of the newest complete run (empty before the first run)."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root))
    latest = manifest.select(F.max("run_id")).scalar()
    return manifest.where(F.col("run_id") == latest)


def _stored(spark: SparkSession, root: str, table: str) -> list[WrittenTable]:
    """What the newest complete run names for a table: one entry, or one per month."""
    rows = current_run(spark, root).where(F.col("table_name") == table).drop("run_id").collect()
    if not rows:
        raise FileNotFoundError(f"no complete run of {table} under {root}")
    return [WrittenTable(**r.asDict()) for r in rows]


def read_current(spark: SparkSession, root: str, table: str, months: list[str] | None = None) -> DataFrame:
    """The named table as of the newest complete run; of one stored by month, only ``months`` if given."""
    paths = [w.path for w in _stored(spark, root, table)]
    if months is None:
        return spark.read.parquet(*paths)
    own = [p for p in paths if p.rpartition(f"/{MONTH}=")[2] in months]
    return spark.read.parquet(*own) if own else spark.read.parquet(paths[0]).limit(0)


def report(spark: SparkSession, written: list[WrittenTable]) -> DataFrame:
    """One row per written table: name, rows and columns."""
    return spark.createDataFrame(
        [(w.table_name, w.row_count, w.column_count) for w in written],
        "table_name string, row_count bigint, column_count int",
    )


def overwrite_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> WrittenTable:
    """Replace the contents of table ``name`` under ``root``; a failed write changes nothing."""
    return write_run(spark, root, {name: df}, parallelism=1)[0]


def overwrite_sorted(
    spark: SparkSession, root: str, name: str, df: DataFrame, order: list[Column], position: str = "position"
) -> WrittenTable:
    """Replace table ``name`` under ``root`` by ``df``, sorted by ``order`` and numbered from 1.

    Each file holds one unbroken stretch of positions, so a reader of a few values of the first
    sort column skips all other files and row groups, and a broken-off copy of the table can go on
    from the last position it has.
    """
    numbered = numbered_in_order(df, order, position)
    return overwrite_table(spark, root, name, numbered.select(position, *df.columns))


def write_jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Empty a database table and insert ``df``, keeping the table's definition.

    With ``truncate`` Spark issues TRUNCATE instead of dropping the table, so
    its column types, keys and grants stay; a missing table is created.  The
    inserts run from the executors in parallel.  Readers of the database can
    see the table empty or partly filled while this runs: a JDBC write is not
    one transaction across executors.
    """
    writer = (
        (df.repartition(partitions) if partitions else df)
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()

"""The two stored tables: readings and what-if snapshots, as partitioned Parquet.

``readings`` is partitioned by the UTC ``reading_date`` and keyed by
``(meter_id, timestamp)``; ``battery_snapshots`` is partitioned by the run
``date`` and keyed by ``(meter_id, date, battery_size_kwh)``.  Tables are
always read with their declared schema, so a freshly created, empty table
scans as zero typed rows.

Keyed replace (an upsert of whole rows) on plain Parquet: the partitions a
batch touches are read, rows whose key the batch carries are dropped, the
batch is added, and only those partitions are overwritten (dynamic partition
overwrite).  Such an overwrite keeps the old files until all tasks have
finished, so the merge reads the files that it replaces and a lost executor
only re-runs tasks.  Stored rows are shuffled and written once.  When no key of
the batch exists yet the batch is simply appended.  One writer per table at a time; the overwrite
of several partitions is not atomic.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.schemas import (
    READING_KEY,
    READING_SCHEMA,
    WHATIF_KEY,
    WHATIF_SCHEMA,
)
from meterlake.session import new_work_dir

READINGS = (READING_SCHEMA, READING_KEY, "reading_date")
WHATIF = (WHATIF_SCHEMA, WHATIF_KEY, "date")

ROWS_PER_TASK = 500_000  # of a merge; about 200 MB of wide rows to sort

# Dashboard column list of a readings scan.
DASHBOARD_COLUMNS = ["meter_id", "timestamp", "active_power_w", "total_power_import_kwh", "total_power_export_kwh"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in order and of its types.

    Unknown columns are dropped and absent ones are NULL: a record that lacks
    a column never inherits a value from anywhere.
    """
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _for_write(df: DataFrame, partition: str) -> DataFrame:
    """Rows grouped for a partitioned write: few files per partition value.

    The rebalance hint lets adaptive execution split a very large partition
    value over several tasks and merge small ones, so a busy day never lands
    in one task and a quiet table does not become thousands of tiny files.
    """
    return df.hint("rebalance", partition)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    """Creates an empty partitioned table at ``path`` unless something is there already."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table, with its declared schema (no inference)."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def create_copy(spark: SparkSession, source: DataFrame, path: str, schema: T.StructType, partition: str) -> str:
    """Writes ``source`` as a new partitioned table at ``path`` and returns the path."""
    _for_write(conform(source, schema), partition).write.mode("errorifexists").partitionBy(partition).parquet(path)
    return path


def _stage(spark: SparkSession, rows: DataFrame, schema: T.StructType, partition: str) -> tuple[DataFrame, list]:
    """The rows written to a staging folder, so that they are worked out once, and their partition values.

    The values are a handful of dates, bounded by the batch's time span and
    never by the size of the table.
    """
    staging = new_work_dir(spark, "stage")
    conform(rows, schema).write.parquet(staging)
    staged = read_table(spark, staging, schema)
    return staged, [r[0] for r in staged.select(partition).distinct().collect()]


def _merged(old: DataFrame, batch: DataFrame, key: list[str], partition: str) -> DataFrame:
    """The rows of ``batch`` and those of ``old`` with other keys, dealt to tasks as they are written.

    One shuffle serves both the comparison of keys and the write.  A partition
    value with many rows is dealt to several tasks, by key.
    """
    sizes = old.groupBy(partition).count().unionByName(batch.groupBy(partition).count()).groupBy(partition).agg(F.sum("count").alias("n"))
    total, most = sizes.agg(F.sum("n"), F.max("n")).first()
    tasks = max(ceil(total / ROWS_PER_TASK), old.sparkSession.sparkContext.defaultParallelism)
    piece = F.pmod(F.xxhash64(*key), F.lit(ceil(most / ROWS_PER_TASK)))
    rows = old.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    rows = rows.withColumn("_piece", piece).repartition(tasks, partition, "_piece")
    replaced = F.max("_new").over(Window.partitionBy(*dict.fromkeys([partition, "_piece", *key])))
    # A row without a full key equals no other.
    comparable = F.concat(*(F.col(k).cast("string") for k in key)).isNotNull()
    return rows.withColumn("_replaced", replaced & comparable).where("_new OR NOT _replaced").select(old.columns)


def keyed_replace(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    table: tuple[T.StructType, list[str], str] = READINGS,
) -> int:
    """Replaces whole rows of ``path`` by key with the rows of ``batch``.

    ``batch`` must hold at most one row per key.  Rows of other keys and of
    untouched partitions stay as they are; replaying a batch changes nothing.
    Returns the number of partitions written.
    """
    schema, key, partition = table
    ensure_table(spark, path, schema, partition)
    staged, touched = _stage(spark, batch, schema, partition)
    if not touched:
        return 0
    old = read_table(spark, path, schema).where(F.col(partition).isin(touched))
    collides = old.select(*key).join(staged.select(*key), key, "left_semi").limit(1).count() > 0
    if not collides:
        _for_write(staged, partition).write.mode("append").partitionBy(partition).parquet(path)
        return len(touched)
    (
        _merged(old, staged, key, partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    return len(touched)


def append_new_keys(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    table: tuple[T.StructType, list[str], str] = READINGS,
    origin: T.StructField | None = None,
) -> DataFrame:
    """Appends the rows of ``rows`` whose key is not yet in the table (one row per key) and returns them.

    ``origin`` is a further column of ``rows`` that the returned rows keep and the table does not.
    """
    schema, key, partition = table
    ensure_table(spark, path, schema, partition)
    full = T.StructType([*schema.fields, *([origin] if origin else [])])
    staged, touched = _stage(spark, rows, full, partition)
    if not touched:
        return staged
    existing = read_table(spark, path, schema).where(F.col(partition).isin(touched)).select(*key)
    # Worked out in full before the table changes, because the table is read for it.
    fresh, found = _stage(spark, staged.join(existing, key, "left_anti"), full, partition)
    if found:
        _for_write(fresh.select(schema.fieldNames()), partition).write.mode("append").partitionBy(partition).parquet(path)
    return fresh


def table_scan(spark: SparkSession, readings_path: str, whatif_path: str) -> DataFrame:
    """Creates both tables if absent, then scans readings with the dashboard's columns."""
    ensure_table(spark, readings_path, READING_SCHEMA, "reading_date")
    ensure_table(spark, whatif_path, WHATIF_SCHEMA, "date")
    return read_table(spark, readings_path, READING_SCHEMA).select(*DASHBOARD_COLUMNS)

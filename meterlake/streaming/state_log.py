"""Keyed rows that a stream keeps current, stored as the changes of each micro-batch."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StateLog:
    """The newest row per key, in one folder per micro-batch.

    A micro-batch writes only the rows that it changed; every ``fold``-th one
    writes all rows, so that no reader goes back further than that.  Batches
    are numbered 0, 1, 2 and so on, as Spark numbers them.  A replayed batch sees
    only earlier ones and overwrites its own folder, which gives the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], fold: int = 20) -> None:
        self.spark, self.path, self.schema, self.key, self.fold = spark, path, schema, key, fold

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def _newest(self, log: DataFrame) -> DataFrame:
        rest = [c for c in log.columns if c not in self.key and c != "batch_id"]
        return log.groupBy(*self.key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row")).select(*self.key, "_row.*")

    def before(self, batch_id: int) -> DataFrame:
        """The rows as all micro-batches before ``batch_id`` left them."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        # Each folder is read by its own path, so that older ones are not even listed.
        since = (batch_id - 1) // self.fold * self.fold
        parts = [self.spark.read.schema(self.schema).parquet(self._folder(n)).withColumn("batch_id", F.lit(n)) for n in range(since, batch_id)]
        return self._newest(reduce(DataFrame.unionByName, parts))

    def write(self, batch_id: int, changed: DataFrame) -> None:
        """Store the rows that a micro-batch changed, at most one per key."""
        if batch_id and batch_id % self.fold == 0:
            old = self.before(batch_id).withColumn("batch_id", F.lit(0))
            changed = self._newest(old.unionByName(changed.withColumn("batch_id", F.lit(1))))
        changed.write.mode("overwrite").parquet(self._folder(batch_id))

    def latest(self) -> DataFrame:
        """The rows after the newest micro-batch."""
        newest = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(self.path).agg(F.max("batch_id")).first()[0]
        return self.before(0 if newest is None else newest + 1)

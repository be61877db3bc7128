"""Small helpers for row-wise work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


TEXTS_PER_BATCH = 1000
BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(df: DataFrame) -> None:
    """Limit the session's Arrow batches, as Spark counts their rows and not their bytes, and whole texts are long."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SIZE)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_SIZE, TEXTS_PER_BATCH)


def rows_of(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id, as ``id``, and the text as UTF-8 bytes, as ``text``.

    Picking two columns keeps every other column, whatever its name, out of the
    scan and out of the way of an operator's own columns.
    """
    limit_batches(df)
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def map_texts(df: DataFrame, schema: StructType | str, each: Callable[[Iterable], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Apply a per-batch function to a DataFrame, one Arrow batch at a time.

    ``each`` is called once per task and returns the function that turns a
    batch into a dictionary of output columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = each()
        for batch in batches:
            out = work(batch)
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in ((out[f.name], f) for f in target)]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target)], schema=target)

    return df.mapInArrow(run, schema)

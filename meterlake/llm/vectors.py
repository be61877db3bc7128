"""Embedding vectors as whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole components must stay below this, so that squared distances of 64 of them fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256, dims: int | None = None) -> DataFrame:
    """``id`` and ``vector``, each component ``x`` turned into ``floor(scale * x)``.

    Leaves out null vectors, those that hold a null or non-finite component
    and, if ``dims`` is given, those of another length.  A finite component
    that is too large for exact work stops the job.
    """
    given = F.col(vector_col)
    usable = given.isNotNull() & F.forall(given, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    if dims is not None:
        usable = usable & (F.size(given) == dims)
    whole = F.transform(given, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    fits = F.forall(given, lambda x: F.abs(x) * scale < LARGEST)
    checked = F.when(fits, whole).otherwise(F.raise_error(F.lit("a vector component is too large")))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), checked.alias("vector"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of an Arrow column, all of length ``dims``, as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), dims)

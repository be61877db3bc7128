"""Every version that a reading has had, so that past reports can be explained.

An upsert replaces whole readings, which hides what was known before.  Landed
snapshots still hold all versions: each is valid from its own arrival until the
next one that says something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.ingest import STORED_VALUES, normalize_accepted, staged, validated
from meterlake.schemas import READING_COLUMNS, READING_KEY


def reading_versions(arrivals: DataFrame) -> DataFrame:
    """The versions of each reading with the arrivals that made and replaced them.

    ``arrivals`` are normalised readings with their ``seq``.  ``valid_from`` is
    the ``seq`` of the first arrival with these values and ``valid_to`` that of
    the one that replaced them, NULL for the current version.  Redeliveries that
    change nothing make no version; values that come back later make a new one.
    ``version`` counts from 1.

    The windows cover one meter and second, so a long history spreads evenly.
    """
    by_arrival = Window.partitionBy(*READING_KEY).orderBy("seq")
    values = F.struct(*STORED_VALUES)
    seen = arrivals.withColumn("_before", F.lag(values).over(by_arrival))
    changed = seen.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return changed.select(
        *READING_COLUMNS,
        F.row_number().over(by_arrival).alias("version"),
        F.col("seq").alias("valid_from"),
        F.lead("seq").over(by_arrival).alias("valid_to"),
    )


def readings_upsert_history(snapshots: DataFrame) -> DataFrame:
    """All versions of all readings that landed snapshots have made (see :func:`reading_versions`)."""
    return reading_versions(normalize_accepted(staged(validated(snapshots))))


def readings_as_known(history: DataFrame, seq: int) -> DataFrame:
    """The readings table as it was once the snapshot ``seq`` had been applied."""
    valid = (F.col("valid_from") <= seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq))
    return history.where(valid).select(*READING_COLUMNS)

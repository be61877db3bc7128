"""How many meters of the fleet were silent at the same time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import ntz_lit
from meterlake.operators.counters import reading_gaps, running_sum
from meterlake.operators.daily import latest_timestamp


def fleet_outages(readings: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """The number of ``silent_meters`` and of ``known_meters`` since each moment at which one of them changed.

    A row holds until the next one by ``since``.  A meter is known from its first
    reading on.  It is silent from a reading to the next one, if they are more
    than ``min_gap_seconds`` apart, and from its last reading on, if that is as
    far before the newest reading of the fleet.

    Silences become changes by one up and one down.  Changes are added up per
    moment before they are put in order, and in order only within a day, so
    neither a large fleet nor a long history meets in one task.
    """
    up, down = F.lit(1), F.lit(-1)
    gaps = reading_gaps(readings, min_gap_seconds)
    spans = readings.groupBy("meter_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    newest = latest_timestamp(readings)
    silent_for = F.timestamp_diff("MICROSECOND", F.col("last"), ntz_lit(newest)) if newest else F.lit(0)
    changes = [
        gaps.select(F.col("gap_start").alias("since"), up.alias("silent"), F.lit(0).alias("known")),
        gaps.select("gap_end", down, F.lit(0)),
        spans.where(silent_for > min_gap_seconds * 1_000_000).select("last", up, F.lit(0)),
        spans.select("first", F.lit(0), up),
    ]
    moments = reduce(DataFrame.union, changes).groupBy("since").agg(F.sum("silent").alias("silent"), F.sum("known").alias("known"))
    moments = moments.where("silent != 0 OR known != 0").withColumn("fleet", F.lit(0))
    return running_sum(moments, ["silent", "known"], key="fleet", ts="since").select(
        "since", F.col("sum_silent").alias("silent_meters"), F.col("sum_known").alias("known_meters")
    )

"""Long power curves with few points that still draw the same line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import to_local_time
from meterlake.operators.energy import micros_of
from meterlake.schemas import LOCAL_ZONE


def power_curve_thinned(readings: DataFrame, column_hours: int = 6, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each meter's power curve with at most four points per chart column of ``column_hours``.

    These are the column's first and last reading and its lowest and highest
    one, the earliest if several are equal.  A line through them fills the same
    pixels as one through all readings, so no peak is lost: a year in columns of
    six hours takes at most 5,840 points.  Readings without power are left out.

    This is one aggregation that Spark combines before the shuffle, so a meter
    with very many readings sends no more than the others.
    """
    power, time = F.col("active_power_w"), F.col("timestamp")
    column = F.floor(micros_of(time) / F.lit(column_hours * 3_600_000_000))
    ends = readings.where(power.isNotNull()).groupBy("meter_id", column.alias("column")).agg(
        F.min(F.struct(time, power)).alias("first"),
        F.max(F.struct(time, power)).alias("last"),
        F.min(F.struct(power, time)).alias("lowest"),
        F.min(F.struct((-power).alias("below"), time, power)).alias("highest"),
    )
    points = F.array(*(F.struct(F.col(end).timestamp, F.col(end).active_power_w) for end in ("first", "last", "lowest", "highest")))
    kept = ends.select("meter_id", F.explode(F.array_distinct(points)).alias("point")).select("meter_id", "point.*")
    return kept.select("meter_id", "timestamp", to_local_time("timestamp", zone).alias("local_time"), "active_power_w")

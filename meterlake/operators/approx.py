"""Approximate fleet figures: percentiles and distinct counts with sketch aggregates.

``percentile_approx`` and ``approx_count_distinct`` merge partial sketches,
so they aggregate near the data like a sum: a meter or a day with a huge
share of the rows never has its values gathered or sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.daily import daily_power_stats

# Relative rank error of the percentile sketches is 1 / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Size parameter of stored percentile sketches; a day of up to that many readings is kept as it is.
SKETCH_SIZE = 400


def power_quantiles_approx(readings: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per meter: count of non-NULL power values and their 5th, 50th and 95th percentiles."""
    p = F.col("active_power_w")
    q = F.percentile_approx(p, [0.05, 0.5, 0.95], accuracy)
    agg = readings.where(p.isNotNull()).groupBy("meter_id").agg(F.count(p).alias("n"), q.alias("_q"))
    return agg.select(
        "meter_id", "n", F.col("_q")[0].alias("p05_w"), F.col("_q")[1].alias("p50_w"), F.col("_q")[2].alias("p95_w")
    )


def active_meters_approx(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC reading date: approximate distinct meters and the exact row count."""
    return readings.groupBy("reading_date").agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters"), F.count(F.lit(1)).alias("readings")
    )


def daily_peak_quantiles_approx(readings: DataFrame, day_mode: str = "fixed", accuracy: int = ACCURACY) -> DataFrame:
    """Per local day across the fleet: number of meter peaks, their median and 95th percentile."""
    peaks = daily_power_stats(readings, day_mode).where(F.col("peak_power_w").isNotNull())
    q = F.percentile_approx("peak_power_w", [0.5, 0.95], accuracy)
    agg = peaks.groupBy("local_date").agg(F.count(F.lit(1)).alias("meters"), q.alias("_q"))
    return agg.select("local_date", "meters", F.col("_q")[0].alias("median_peak_w"), F.col("_q")[1].alias("p95_peak_w"))


def power_sketches(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per meter and UTC reading date: a mergeable sketch of the day's power values, to be stored."""
    power = F.col("active_power_w").cast("double")
    return readings.where(power.isNotNull()).groupBy("meter_id", "reading_date").agg(F.kll_sketch_agg_double(power, size).alias("power"))


def power_quantiles_by_range(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per meter: 5th, 50th and 95th percentile of power from ``first`` to ``last``, both included.

    Only the day rows of :func:`power_sketches` are read, however many readings
    they stand for.  ``n`` is the exact number of values.  A percentile's rank is
    off by less than 1% of ``n``, in all but about one case in a hundred.
    """
    days = sketches.where(F.col("reading_date").between(F.lit(first), F.lit(last)))
    merged = days.groupBy("meter_id").agg(F.kll_merge_agg_double("power").alias("power"))
    ranks = {"p05_w": 0.05, "p50_w": 0.5, "p95_w": 0.95}
    found = [F.kll_sketch_get_quantile_double("power", F.lit(rank)).cast("decimal(10,3)").alias(name) for name, rank in ranks.items()]
    return merged.select("meter_id", F.kll_sketch_get_n_double("power").alias("n"), *found)

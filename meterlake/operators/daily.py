"""Day reports: one local day's readings, and power and energy figures per day.

A local day is either ``fixed`` (a constant +01:00 offset, the day report's
historic bounds: UTC D-1 23:00:00 to D 22:59:59) or ``zone`` (Brussels
midnight to midnight, 23 or 25 hours on clock-change days).  Per-day figures
are plain ``groupBy`` aggregations: Spark combines them partially before the
shuffle, so one meter with a very large share of the rows still sends only one
partial row per task and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import format as fmt
from meterlake.functions.time import day_bounds, local_date, ntz_lit, to_local_time, utc_date_span
from meterlake.schemas import LOCAL_ZONE

DAY_COLUMNS = ["meter_id", "timestamp", "active_power_w", "total_power_import_kwh", "total_power_export_kwh"]


def _newest_date(readings: DataFrame) -> DataFrame:
    """The readings of the newest UTC date, which the partition values tell."""
    return readings.where(F.col("reading_date") == F.lit(readings.agg(F.max("reading_date")).first()[0]))


def latest_timestamp(readings: DataFrame) -> dt.datetime | None:
    """The largest reading time in the table; only the newest date's partition is searched for it."""
    return _newest_date(readings).agg(F.max("timestamp")).first()[0]


def latest_local_day(readings: DataFrame, day_mode: str = "fixed") -> dt.date | None:
    """The local day of the newest reading, the report's default day."""
    return _newest_date(readings).agg(F.max(local_date(F.col("timestamp"), day_mode))).first()[0]


def _in_day(day: dt.date, day_mode: str) -> Column:
    """Rows of local day ``day``: the UTC time bounds plus a ``reading_date``
    predicate so that Parquet reads only the two or three UTC date partitions
    the day can touch."""
    lo, hi = day_bounds(day, day_mode)
    first, last = utc_date_span(day, day_mode)
    ts = F.col("timestamp")
    return F.col("reading_date").between(F.lit(first), F.lit(last)) & (ts >= lo) & (ts < hi)


def day_readings(readings: DataFrame, day: dt.date | None = None, day_mode: str = "fixed") -> DataFrame:
    """Every meter's readings of one local day, in time order.

    ``day`` defaults to the local day of the newest reading.  Values are
    returned unchanged, NULLs included.
    """
    if day is None:
        day = latest_local_day(readings, day_mode)
    return readings.where(_in_day(day, day_mode)).select(*DAY_COLUMNS).orderBy("meter_id", "timestamp")


def local_power_series(readings: DataFrame, day: dt.date | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """A day's power curve per meter with wall-clock labels of ``zone``.

    The rows are those of :func:`day_readings` with fixed bounds.  In the
    autumn clock change two readings can share a ``local_time``; the UTC
    ``timestamp`` keeps them apart and in order.
    """
    rows = day_readings(readings, day, "fixed")
    return rows.select(
        "meter_id",
        "timestamp",
        to_local_time("timestamp", zone).alias("local_time"),
        "active_power_w",
    ).orderBy("meter_id", "timestamp")


def _power_aggs() -> list[Column]:
    p = F.col("active_power_w")
    return [
        F.max(p).alias("peak_power_w"),
        F.min(p).alias("min_power_w"),
        # Exact decimal sum over the count, divided once in double precision.
        F.try_divide(F.sum(p).cast("double"), F.count(p)).alias("mean_power_w"),
        F.count(F.lit(1)).alias("readings"),
        F.count(p).alias("power_readings"),
    ]


def _ends() -> list[Column]:
    """Values of the day's first and last reading, each by itself so that Spark can aggregate by hash."""
    counters = {"i": "total_power_import_kwh", "e": "total_power_export_kwh"}
    first = [F.min_by(c, "timestamp").alias(f"_first_{k}") for k, c in counters.items()]
    return first + [F.max_by(c, "timestamp").alias(f"_last_{k}") for k, c in (counters | {"p": "active_power_w"}).items()]


def _energy() -> list[Column]:
    d = "decimal(11,3)"
    return [
        (F.col("_last_i") - F.col("_first_i")).cast(d).alias("import_kwh"),
        (F.col("_last_e") - F.col("_first_e")).cast(d).alias("export_kwh"),
    ]


def _by_day(readings: DataFrame, day_mode: str) -> DataFrame:
    return readings.withColumn("local_date", local_date("timestamp", day_mode))


def daily_power_stats(readings: DataFrame, day_mode: str = "fixed") -> DataFrame:
    """Peak, minimum and plain mean of non-NULL power per meter and local day."""
    return _by_day(readings, day_mode).groupBy("meter_id", "local_date").agg(*_power_aggs())


def daily_energy(readings: DataFrame, day_mode: str = "fixed") -> DataFrame:
    """Import and export per meter and local day as last minus first counter value.

    The interval that spans midnight belongs to no day, so days do not add up
    to all-history totals; one reading gives 0; a NULL at either end gives NULL;
    a counter reset inside a day can make the figure negative.
    """
    agg = _by_day(readings, day_mode).groupBy("meter_id", "local_date").agg(
        *_ends(), F.count(F.lit(1)).alias("readings")
    )
    return agg.select("meter_id", "local_date", *_energy(), "readings")


def daily_summary(readings: DataFrame, day_mode: str = "fixed") -> DataFrame:
    """All of a day's report figures per meter and local day, in one aggregation."""
    agg = _by_day(readings, day_mode).groupBy("meter_id", "local_date").agg(*_ends(), *_power_aggs())
    return agg.select(
        "meter_id",
        "local_date",
        F.col("_last_p").alias("current_power_w"),
        "peak_power_w",
        "min_power_w",
        "mean_power_w",
        *_energy(),
        "readings",
        "power_readings",
    )


def daily_coverage(readings: DataFrame, day_mode: str = "fixed") -> DataFrame:
    """How many readings each meter delivered per local day, and how many are incomplete."""
    null_counters = F.col("total_power_import_kwh").isNull() | F.col("total_power_export_kwh").isNull()
    return _by_day(readings, day_mode).groupBy("meter_id", "local_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("active_power_w").isNull()).alias("null_power"),
        F.count_if(null_counters).alias("null_counters"),
    )


def meter_last_seen(readings: DataFrame) -> DataFrame:
    """Per meter: stored history span, row count, incomplete rows and days with data."""
    null_counters = F.col("total_power_import_kwh").isNull() | F.col("total_power_export_kwh").isNull()
    return readings.groupBy("meter_id").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(null_counters).alias("null_counter_readings"),
        F.count_distinct("reading_date").alias("reading_days"),
    )


def current_power(readings: DataFrame, now: dt.datetime | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each meter's last power value of today, where today is the ``zone`` date of ``now``.

    ``now`` is a UTC time and defaults to the newest reading.  Today's rows use
    the fixed day bounds and stop at ``now``.  A meter without a reading today
    has no row.
    """
    spark = readings.sparkSession
    if now is None:
        now = latest_timestamp(readings)
    today = spark.range(1).select(F.to_date(to_local_time(ntz_lit(now), zone))).first()[0]
    rows = readings.where(_in_day(today, "fixed") & (F.col("timestamp") <= ntz_lit(now)))
    agg = rows.groupBy("meter_id").agg(
        F.max_by("active_power_w", "timestamp").alias("active_power_w"), F.max("timestamp").alias("timestamp")
    )
    return agg.select("meter_id", "timestamp", "active_power_w")


def day_stats_format(summary: DataFrame, *keep: Column) -> DataFrame:
    """Report-ready text of :func:`daily_summary` rows, and the columns in ``keep``."""
    return summary.select(
        "meter_id",
        "local_date",
        fmt.date_label(F.col("local_date")).alias("date_label"),
        fmt.watts_label(F.col("current_power_w")).alias("current_label"),
        fmt.watts_label(F.col("peak_power_w")).alias("peak_label"),
        fmt.watts_label(F.col("min_power_w")).alias("min_label"),
        fmt.energy_label(F.col("import_kwh")).alias("import_label"),
        fmt.energy_label(F.col("export_kwh")).alias("export_label"),
        *keep,
    )


def day_report(readings: DataFrame, day: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The day report of every meter for one local day (fixed bounds).

    Returns ``(report, curve)``: one formatted row per meter with a reading
    that day, with ``points`` the length of its power curve, and the curve
    itself (:func:`local_power_series`).  Both read only that day's partitions.
    """
    if day is None:
        day = latest_local_day(readings, "fixed")
    summary = daily_summary(readings.where(_in_day(day, "fixed")), "fixed")
    report = day_stats_format(summary, F.col("readings").alias("points")).select(
        "meter_id", "date_label", "current_label", "peak_label", "min_label", "import_label", "export_label", "points"
    )
    return report, local_power_series(readings, day)

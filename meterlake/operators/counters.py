"""Interval figures derived from cumulative counters.

Every operator here needs "the previous reading of the same meter".  A window
partitioned by meter alone would put a whole meter's history into one task,
and one meter (a test rig polled every second, say) can hold a large share of
all rows.  So the series is cut into UTC days: the previous reading inside a
day comes from a window partitioned by ``(meter, day)``, and the previous
reading of a day's first row comes from a small per-day summary (one row per
meter and day) carried forward by a window over days.  No task ever holds more
than one meter-day of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "meter_id"
TS = "timestamp"
IMPORT = "total_power_import_kwh"
EXPORT = "total_power_export_kwh"

_DAY = "_day"


def with_previous(
    readings: DataFrame,
    columns: list[str],
    key: str = KEY,
    ts: str = TS,
    tasks: int | None = None,
) -> DataFrame:
    """Adds ``prev_<c>`` for each column, ``prev_timestamp`` and a 1-based ``rn``.

    The previous reading is the one just before by time within the same meter,
    whatever its values.  The first reading of a meter has NULL ``prev_*``.
    Timestamps are assumed unique per meter.  ``tasks`` deals the meter-days to
    so many tasks instead of as many as Spark finds fit for the shuffled bytes.
    """
    df = readings.withColumn(_DAY, F.to_date(F.col(ts)))
    if tasks:
        df = df.repartition(tasks, key, _DAY)
    w_day = Window.partitionBy(key, _DAY).orderBy(ts)
    fields = [ts] + columns

    last = [F.max_by(c, ts).alias(f"_last_{c}") for c in fields]
    days = df.groupBy(key, _DAY).agg(*last, F.count(F.lit(1)).alias("_n"))
    w_days = Window.partitionBy(key).orderBy(_DAY)
    days = days.select(
        key,
        _DAY,
        *[F.lag(f"_last_{c}").over(w_days).alias(f"_carry_{c}") for c in fields],
        F.coalesce(
            F.sum("_n").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )

    local = df.select(
        "*",
        F.row_number().over(w_day).alias("_rn_day"),
        *[F.lag(c).over(w_day).alias(f"_lag_{c}") for c in fields],
    )
    joined = local.join(days, [key, _DAY], "inner")
    first = F.col("_rn_day") == 1
    prev = [
        F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in fields
    ]
    out = joined.select(
        *[F.col(c) for c in readings.columns],
        (F.col("_offset") + F.col("_rn_day")).cast("long").alias("rn"),
        *prev,
    )
    return out


def counter_deltas(
    readings: DataFrame,
    key: str = KEY,
    ts: str = TS,
    import_col: str = IMPORT,
    export_col: str = EXPORT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Interval import and export per reading, with the reading's position.

    ``import_kwh`` is the import counter minus the previous reading's, and
    ``export_kwh`` likewise, each from its own counter alone.  A step is NULL
    on a meter's first reading and whenever either of its two values is NULL: a
    NULL is never skipped over and no gap is filled.  A counter reset gives a
    negative step, kept as is.
    ``rn`` numbers a meter's readings 1, 2, ... in time order.  ``keep`` may name
    further columns of :func:`with_previous` to return.
    """
    df = with_previous(readings.select(key, ts, import_col, export_col), [import_col, export_col], key, ts)
    d_imp = F.col(import_col) - F.col(f"prev_{import_col}")
    d_exp = F.col(export_col) - F.col(f"prev_{export_col}")
    return df.select(
        F.col(key).alias("meter_id"),
        F.col(ts).alias("timestamp"),
        "rn",
        d_imp.cast("decimal(11,3)").alias("import_kwh"),
        d_exp.cast("decimal(11,3)").alias("export_kwh"),
        *keep,
    )


def counter_resets(readings: DataFrame) -> DataFrame:
    """Readings where a cumulative counter went backwards (meter swap or reset).

    One row per reading and counter ('import' or 'export') whose value is below
    the previous reading's; a NULL on either side gives no row.  ``drop_kwh`` is
    previous minus current, so it is positive.
    """
    df = with_previous(readings.select(KEY, TS, IMPORT, EXPORT), [IMPORT, EXPORT])
    pairs = F.explode(
        F.array(
            F.struct(F.lit("import").alias("counter"), F.col(IMPORT).alias("v"), F.col(f"prev_{IMPORT}").alias("p")),
            F.struct(F.lit("export").alias("counter"), F.col(EXPORT).alias("v"), F.col(f"prev_{EXPORT}").alias("p")),
        )
    ).alias("c")
    exploded = df.select(KEY, TS, F.col(f"prev_{TS}").alias("prev_timestamp"), pairs)
    return exploded.where(F.col("c.v") < F.col("c.p")).select(
        KEY,
        TS,
        F.col("c.counter").alias("counter"),
        "prev_timestamp",
        (F.col("c.p") - F.col("c.v")).cast("decimal(11,3)").alias("drop_kwh"),
    )


def reading_gaps(readings: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """Stretches where a meter stopped reporting for longer than a threshold.

    One row per pair of consecutive readings more than ``min_gap_seconds``
    apart: ``gap_start`` is the earlier time, ``gap_end`` the later one.
    """
    df = with_previous(readings.select(KEY, TS), [])
    secs = _seconds_between(F.col(f"prev_{TS}"), F.col(TS))
    return df.select(
        KEY,
        F.col(f"prev_{TS}").alias("gap_start"),
        F.col(TS).alias("gap_end"),
        secs.alias("gap_seconds"),
    ).where(F.col("gap_seconds") > F.lit(min_gap_seconds))


def micros_between(earlier: Column, later: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``, computed on the zone-free values.

    Casting zone-free timestamps to zoned ones would read them in the
    session time zone and lose or gain an hour across a clock change.
    """
    return F.timestamp_diff("MICROSECOND", earlier, later)


def _seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zone-free timestamps), rounded down."""
    return F.floor(micros_between(earlier, later) / F.lit(1_000_000)).cast("long")


def running_sum(rows: DataFrame, columns: list[str], key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds ``sum_<c>``: the sum of ``c`` over the meter's rows up to and including this one.

    Sums inside a UTC day come from a window per ``(meter, day)``; the total
    of all earlier days comes from a per-day summary carried by a window over
    days, so no task holds more than one meter-day of rows.  NULLs are skipped.
    """
    df = rows.withColumn(_DAY, F.to_date(F.col(ts)))
    w_day = Window.partitionBy(key, _DAY).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    days = df.groupBy(key, _DAY).agg(*[F.sum(c).alias(f"_d_{c}") for c in columns])
    earlier = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, _DAY, *[F.sum(f"_d_{c}").over(earlier).alias(f"_o_{c}") for c in columns])
    local = df.select("*", *[F.sum(c).over(w_day).alias(f"_l_{c}") for c in columns])
    out = local.join(days, [key, _DAY])
    sums = []
    for c in columns:
        lo, off = F.col(f"_l_{c}"), F.col(f"_o_{c}")
        # NULL only while every value so far is NULL, as a plain running SUM.
        sums.append(F.when(lo.isNull(), off).when(off.isNull(), lo).otherwise(lo + off).alias(f"sum_{c}"))
    return out.select(*[F.col(c) for c in rows.columns], *sums)

"""Energy over fixed periods, from cumulative counters read at irregular times."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.time import ntz_lit, to_local_time
from meterlake.operators.counters import EXPORT, IMPORT, with_previous
from meterlake.schemas import LOCAL_ZONE

EPOCH = dt.datetime(1970, 1, 1)
SLOT = 15 * 60 * 1_000_000  # microseconds
READINGS_PER_TASK = 100_000  # each can reach into many slots

STATEMENT_COUNTERS = {
    "import_t1_kwh": "total_power_import_t1_kwh",
    "import_t2_kwh": "total_power_import_t2_kwh",
    "export_t1_kwh": "total_power_export_t1_kwh",
    "export_t2_kwh": "total_power_export_t2_kwh",
    "gas_m3": "total_gas_m3",
}


def micros_of(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz_lit(EPOCH), ts)


def slot_start(slot: Column) -> Column:
    """When a numbered quarter hour starts."""
    return F.timestamp_add("MINUTE", slot * 15, ntz_lit(EPOCH))


def over_slots(intervals: DataFrame) -> DataFrame:
    """One row per interval and quarter hour ``slot`` that it reaches into.

    Intervals go from ``start`` to ``end``, in microseconds; ``inside`` is how much
    of the ``span`` lies in the slot.  One that ends where a slot begins does not
    reach into it.
    """
    parts = intervals.withColumn("slot", F.explode(F.sequence(_slot(F.col("start")), _slot(F.col("end") - 1))))
    begin = F.col("slot") * SLOT
    inside = F.least(F.col("end"), begin + SLOT) - F.greatest(F.col("start"), begin)
    return parts.withColumns({"inside": inside, "span": F.col("end") - F.col("start")})


def _slot(micros: Column) -> Column:
    return F.floor(micros / F.lit(SLOT))


def counter_steps(readings: DataFrame, counter: str, tasks: int | None = None) -> DataFrame:
    """What flowed between successive values of one counter, as ``meter_id, start, end, energy``; a fall gives 0."""
    values = readings.where(F.col(counter).isNotNull()).select("meter_id", "timestamp", counter)
    return with_previous(values, [counter], tasks=tasks).where(F.col("prev_timestamp").isNotNull()).select(
        "meter_id",
        micros_of(F.col("prev_timestamp")).alias("start"),
        micros_of(F.col("timestamp")).alias("end"),
        F.greatest(F.col(counter) - F.col(f"prev_{counter}"), F.lit(0)).cast("double").alias("energy"),
    )


def _flows(readings: DataFrame, counter: str, name: str, tasks: int) -> DataFrame:
    """What flows in each slot between successive values of one counter, as ``meter_id, slot, <name>``."""
    flow = F.col("energy") * F.col("inside") / F.col("span")
    return over_slots(counter_steps(readings, counter, tasks)).select("meter_id", "slot", flow.alias(name))


def reading_slots(readings: DataFrame) -> DataFrame:
    """Every slot from a meter's first reading to its last, as ``meter_id, slot``, and once more with 1 in ``readings`` per reading."""
    slots = readings.select("meter_id", _slot(micros_of(F.col("timestamp"))).alias("slot"))
    spans = slots.groupBy("meter_id").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    every = spans.select("meter_id", F.explode(F.sequence("first", "last")).alias("slot"))
    return slots.withColumn("readings", F.lit(1)).unionByName(every, allowMissingColumns=True)


def tasks_for(readings: DataFrame) -> int:
    """How many tasks keep the quarter hours of each within its memory."""
    return max(ceil(readings.count() / READINGS_PER_TASK), readings.sparkSession.sparkContext.defaultParallelism)


def quarter_hour_energy(readings: DataFrame) -> DataFrame:
    """A regular load curve: energy per meter and UTC quarter hour, without holes.

    Between two successive values of a counter its energy flows evenly, over
    gaps too; a fall counts as 0.  A slot is NULL where no such interval reaches
    into it.  ``readings`` counts the meter's rows in the slot, so 0 marks an
    estimate.  Slots run from a meter's first reading to its last.

    The number of tasks grows with the readings, so that the memory of each does
    not: these rows shrink so much in a shuffle that its bytes tell little.
    """
    tasks = tasks_for(readings)
    parts = [_flows(readings, IMPORT, "import_kwh", tasks), _flows(readings, EXPORT, "export_kwh", tasks), reading_slots(readings)]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition(tasks, "meter_id", "slot")
    return together.groupBy("meter_id", "slot").agg(
        F.sum("import_kwh").alias("import_kwh"), F.sum("export_kwh").alias("export_kwh"), F.coalesce(F.sum("readings"), F.lit(0)).alias("readings")
    ).select("meter_id", slot_start(F.col("slot")).alias("slot_start"), "import_kwh", "export_kwh", "readings")


def with_last_known(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``known_<c>``: the meter's nearest earlier value of ``c`` that is not NULL.

    As for the previous reading, windows cover one meter and day, and a summary
    row per day carries the last known values on.
    """
    rows = readings.withColumn("_day", F.to_date("timestamp"))
    earlier = Window.partitionBy("meter_id", "_day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("meter_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(c) for c in columns]
    days = rows.groupBy("meter_id", "_day").agg(*last)
    days = days.select("meter_id", "_day", *(F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in columns))
    local = rows.select("*", *(F.last(c, ignorenulls=True).over(earlier).alias(f"_today_{c}") for c in columns))
    known = [F.coalesce(f"_today_{c}", f"_before_{c}").alias(f"known_{c}") for c in columns]
    return local.join(days, ["meter_id", "_day"]).select(*readings.columns, *known)


def monthly_statement(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Energy per tariff, gas and the power peak of every meter and local month.

    A counter's step since its last known value belongs to the month of the
    later reading; its first value and a fall give 0.  ``resets`` counts the
    readings where any counter fell.  The peak is the largest one that the
    device reports with a time in the month, at its earliest time.
    """
    counters = STATEMENT_COUNTERS
    rows = with_last_known(readings.select("meter_id", "timestamp", *counters.values()), list(counters.values()))
    fell = F.lit(False)
    steps = {}
    for name, c in counters.items():
        before = F.col(f"known_{c}")
        steps[name] = F.when(F.col(c).isNotNull(), F.greatest(F.coalesce(F.col(c) - before, F.lit(0)), F.lit(0)))
        fell = fell | F.coalesce(F.col(c) < before, F.lit(False))
    month = F.trunc(to_local_time("timestamp", zone), "month").alias("month")
    months = rows.groupBy("meter_id", month).agg(
        *(F.sum(step).cast("decimal(14,3)").alias(name) for name, step in steps.items()), F.count_if(fell).alias("resets")
    )
    peak = readings.where(F.col("monthly_power_peak_w").isNotNull() & F.col("monthly_power_peak_timestamp").isNotNull())
    times = peak.groupBy("meter_id", F.trunc("monthly_power_peak_timestamp", "month").alias("month"), F.col("monthly_power_peak_w").alias("peak_w")).agg(
        F.min("monthly_power_peak_timestamp").alias("peak_time")
    )
    peaks = times.groupBy("meter_id", "month").agg(F.max_by("peak_time", "peak_w").alias("peak_time"), F.max("peak_w").alias("peak_w"))
    return months.join(peaks, ["meter_id", "month"], "left").select("meter_id", "month", *counters, "resets", "peak_w", "peak_time")

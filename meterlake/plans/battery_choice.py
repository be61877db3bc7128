"""Which battery suits a household: the smallest one worth having, and what one does to the month's power peak."""

from __future__ import annotations

from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import round_div_half_away
from meterlake.functions.time import to_local_time
from meterlake.operators import balance
from meterlake.operators.battery_runs import IMPORT_DEN
from meterlake.operators.counters import counter_deltas
from meterlake.operators.energy import micros_of, over_slots, slot_start
from meterlake.schemas import DEFAULT_CHARGE_EFF, DEFAULT_DISCHARGE_EFF, LOCAL_ZONE, default_scenarios

FANOUT = 256
FINE = 10_000_000  # parts of a Wh in which slot energies are summed, so that no sum depends on its order


def _served(leaves: DataFrame, sizes: DataFrame, levels: int) -> DataFrame:
    """What a battery of each ``size`` (tenths of a kWh) would have saved, as ``meter_id, size, served``."""
    options = sizes.select(
        *(c for c in ("meter_id",) if c in sizes.columns),
        F.col("size").alias("scenario_id"),
        (F.col("size") / 10).cast("decimal(5,1)").alias("battery_size_kwh"),
        F.lit(DEFAULT_CHARGE_EFF).cast("decimal(3,2)").alias("charge_eff"),
        F.lit(DEFAULT_DISCHARGE_EFF).cast("decimal(3,2)").alias("discharge_eff"),
    )
    sums = balance.sums_of_chunks(leaves, options, FANOUT, levels)
    return sums.select("meter_id", F.col("scenario_id").alias("size"), "served")


def battery_sizing(readings: DataFrame, share: str = "0.9", largest: str = "15.0") -> DataFrame:
    """Per meter, the smallest battery that saves at least ``share`` of what the ``largest`` one saves.

    Sizes go up in steps of 0.1 kWh.  Savings never fall with size, so all
    meters search together in two passes over the same stored steps: one with
    a few sizes spread over the whole range, then one with the sizes between the
    last that was too small and the first that was not.  A meter whose
    battery would never be used gets a size of 0.
    """
    spark = readings.sparkSession
    numerator, denominator = Decimal(share).as_integer_ratio()
    top = int(Decimal(largest) * 10)
    if top != Decimal(largest) * 10:
        raise ValueError("the largest size must be a multiple of 0.1 kWh")
    leaves = balance.written_leaves(counter_deltas(readings), balance.CHUNK_ROWS)
    levels = balance.levels_needed(leaves, FANOUT)

    stride = isqrt(max(top - 1, 0)) + 1
    spread = spark.range(stride, top + stride, stride).select(F.least("id", F.lit(top)).alias("size")) if top else spark.range(1).select(F.col("id").alias("size"))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("size", "served")]
    first = _served(leaves, spread, levels).checkpoint()
    most = first.where(F.col("size") == top).select("meter_id", F.col("served").alias("most"))
    first = first.unionByName(most.select("meter_id", *nothing))

    def enough(served: DataFrame) -> DataFrame:
        wide = "decimal(19,0)"
        reached = F.col("served").cast(wide) * F.lit(denominator).cast(wide) >= F.col("most").cast(wide) * F.lit(numerator).cast(wide)
        return served.join(most, "meter_id").where(reached).groupBy("meter_id", "most").agg(F.min("size").alias("size"), F.min_by("served", "size").alias("served"))

    coarse = enough(first).checkpoint()
    below = F.floor((F.col("size") - 1) / stride) * stride
    between = coarse.where((F.col("size") > 0) & (F.col("size") > below + 1)).select("meter_id", F.explode(F.sequence(below + 1, F.col("size") - 1)).alias("size"))
    found = enough(_served(leaves, between, levels).unionByName(coarse.select("meter_id", "size", "served")))

    def kwh(served: str) -> Column:
        return (round_div_half_away(F.col(served), IMPORT_DEN).cast("decimal(20,0)") / 1000).cast("decimal(14,3)")

    return found.select(
        "meter_id", (F.col("size") / 10).cast("decimal(5,1)").alias("battery_size_kwh"), kwh("served").alias("import_saved_kwh"), kwh("most").alias("largest_saved_kwh")
    )


def battery_peak_whatif(readings: DataFrame, scenarios: DataFrame | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per meter, local month and battery size, the highest quarter-hour power from the grid without and with the battery.

    An interval's import flows evenly since the meter's previous reading, and so
    does the part of it that the battery leaves to the grid.  Time without
    readings on both sides counts as 0.
    """
    scenarios = default_scenarios(readings.sparkSession) if scenarios is None else scenarios
    flows = balance.balance_steps(counter_deltas(readings, keep=("prev_timestamp",)), scenarios).where(F.col("prev_timestamp").isNotNull())
    flows = flows.select(
        "meter_id",
        "battery_size_kwh",
        micros_of(F.col("prev_timestamp")).alias("start"),
        micros_of(F.col("timestamp")).alias("end"),
        (F.greatest(F.col("i_wh"), F.lit(0)) * IMPORT_DEN).alias("drawn"),
        F.col("gi").alias("left"),
    )
    names = {"drawn": "peak_w", "left": "battery_peak_w"}

    def part(flow: str) -> Column:
        return F.round(F.col(flow).cast("double") * (FINE // IMPORT_DEN) * F.col("inside") / F.col("span")).cast("long")

    slots = over_slots(flows).groupBy("meter_id", "battery_size_kwh", "slot").agg(*(F.sum(part(flow)).alias(flow) for flow in names))
    month = F.trunc(to_local_time(slot_start(F.col("slot")), zone), "month").alias("month")
    months = slots.groupBy("meter_id", month, "battery_size_kwh").agg(*(F.max(flow).alias(flow) for flow in names))
    return months.select("meter_id", "month", "battery_size_kwh", *(F.round(F.col(flow) * 4 / FINE, 3).alias(name) for flow, name in names.items()))

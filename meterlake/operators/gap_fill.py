"""Load curves whose gaps follow the household's usual day.

While no readings arrive, the counters go on, so the energy of a gap is known
but not when it flowed.  It is shared out by how much power the meter usually
draws or feeds in at each quarter hour of the local day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.time import to_local_time
from meterlake.operators.counters import EXPORT, IMPORT
from meterlake.operators.energy import counter_steps, over_slots, reading_slots, slot_start
from meterlake.schemas import LOCAL_ZONE

GAP_SECONDS = 900
SEASON_SLOTS = 14 * 96  # two weeks


def usual_power(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean energy per time at each quarter hour of the day: in each season and its neighbours, and over all history."""
    totals = [F.sum("flow").alias("flow"), F.sum("inside").alias("inside")]
    seasons = known.groupBy("meter_id", "season", "quarter").agg(*totals)
    near = seasons.withColumn("season", F.explode(F.sequence(F.col("season") - 1, F.col("season") + 1)))
    mean = F.sum("flow") / F.sum("inside")
    return near.groupBy("meter_id", "season", "quarter").agg(mean.alias("recent")), seasons.groupBy("meter_id", "quarter").agg(mean.alias("always"))


def filled_flows(readings: DataFrame, counter: str, name: str, zone: str) -> DataFrame:
    """What flows in each slot by one counter, as ``meter_id, slot, <name>, estimated``; a slot may have several rows."""
    local = to_local_time(slot_start(F.col("slot")), zone)
    pieces = over_slots(counter_steps(readings, counter)).withColumns(
        {
            "flow": F.col("energy") * F.col("inside") / F.col("span"),
            "estimated": F.col("span") > GAP_SECONDS * 1_000_000,
            "season": F.floor(F.col("slot") / SEASON_SLOTS),
            "quarter": F.hour(local) * 4 + F.floor(F.minute(local) / 15),
        }
    )
    known, gaps = pieces.where(~F.col("estimated")), pieces.where("estimated")
    recent, always = usual_power(known)
    weighed = gaps.join(recent, ["meter_id", "season", "quarter"], "left").join(always, ["meter_id", "quarter"], "left")
    weighed = weighed.withColumn("weight", F.coalesce("recent", "always") * F.col("inside"))
    gap = Window.partitionBy("meter_id", "start")
    whole = F.when(F.count("weight").over(gap) == F.count("*").over(gap), F.sum("weight").over(gap))
    usual = F.when(whole > 0, F.col("energy") * F.col("weight") / whole).otherwise(F.col("flow"))
    columns = ["meter_id", "slot", name, "estimated"]
    return known.withColumnRenamed("flow", name).select(columns).unionByName(weighed.withColumn(name, usual).select(columns))


def gap_fill_by_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """The load curve per meter and UTC quarter hour, with gaps filled from the meter's usual day.

    A gap is a stretch of more than 15 minutes between successive values of a
    counter; import and export have their own.  The counter's step over the gap
    is kept and shared out over its quarter hours by the mean power at the same
    local time in the weeks around, or in all history where those have none.  A
    gap flows evenly if part of its time of day was never metered or is usually
    without flow throughout.  ``estimated`` marks slots that a gap of either
    counter reaches into; all other amounts are those of the plain load curve.
    """
    parts = [filled_flows(readings, IMPORT, "import_kwh", zone), filled_flows(readings, EXPORT, "export_kwh", zone), reading_slots(readings).drop("readings")]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("meter_id", "slot").agg(
        F.sum("import_kwh").alias("import_kwh"), F.sum("export_kwh").alias("export_kwh"), F.coalesce(F.bool_or("estimated"), F.lit(False)).alias("estimated")
    ).select("meter_id", slot_start(F.col("slot")).alias("slot_start"), "import_kwh", "export_kwh", "estimated")

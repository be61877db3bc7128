"""The whole dashboard as one table: a day's figures, its power curve and the latest battery panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import local_date, to_local_time
from meterlake.operators import daily, runs

LINE = ["size_label", "saved_label", "avoided_label", "grid_import_label", "grid_export_label"]


def dashboard(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per meter and local day with a reading (fixed day bounds).

    ``curve`` lists the day's readings in time order with their wall-clock time.
    ``panel`` lists the sizes of the meter's newest what-if run in ascending
    order; without a run it is empty and its date label NULL.
    """
    figures = daily.day_stats_format(daily.daily_summary(readings, "fixed"))
    points = F.array_sort(F.collect_list(F.struct("timestamp", to_local_time("timestamp").alias("local_time"), "active_power_w")))
    curves = readings.groupBy("meter_id", local_date("timestamp", "fixed").alias("local_date")).agg(points.alias("points"))
    curve = F.transform("points", lambda p: F.struct(p["local_time"].alias("local_time"), p["active_power_w"].alias("active_power_w")))
    lines = F.array_sort(F.collect_list(F.struct("battery_size_kwh", *LINE)))
    panels = runs.battery_panel_format(snapshots).groupBy("meter_id").agg(
        F.first("date_label").alias("panel_date_label"),
        F.transform(lines, lambda s: F.struct(*(s[c].alias(c) for c in LINE))).alias("panel"),
    )
    empty = F.array().cast(f"array<struct<{','.join(f'{c}:string' for c in LINE)}>>")
    return (
        figures.join(curves.select("meter_id", "local_date", curve.alias("curve")), ["meter_id", "local_date"])
        .join(panels, "meter_id", "left")
        .select(*figures.columns, "curve", "panel_date_label", F.coalesce("panel", empty).alias("panel"))
    )

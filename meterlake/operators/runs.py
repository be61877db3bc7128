"""Stored what-if runs: the latest run per meter, growth between runs, the panel text.

The snapshot table holds one row per meter, run date and battery size, each
cumulative over the meter's history up to that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import format as fmt

PANEL_COLUMNS = ["import_saved_kwh", "export_avoided_kwh", "grid_import_kwh", "grid_export_kwh"]


def latest_scenarios(snapshots: DataFrame) -> DataFrame:
    """Rows of each meter's newest run date; a size absent on that date stays absent.

    The newest date per meter is a partial aggregation (one small row per
    meter), joined back on ``(meter_id, date)``, so no meter's history is
    ever gathered in one task.
    """
    newest = snapshots.groupBy("meter_id").agg(F.max("date").alias("date"))
    rows = snapshots.join(newest, ["meter_id", "date"], "left_semi")
    return rows.select("meter_id", "date", "battery_size_kwh", *PANEL_COLUMNS)


def whatif_run_deltas(snapshots: DataFrame) -> DataFrame:
    """Growth of each stored figure since the meter's previous run of the same size."""
    w = Window.partitionBy("meter_id", "battery_size_kwh").orderBy("date")
    figures = {
        "import_saved_delta": "import_saved_kwh",
        "export_avoided_delta": "export_avoided_kwh",
        "total_import_delta": "total_import_kwh",
        "total_export_delta": "total_export_kwh",
    }
    df = snapshots.select(
        "meter_id",
        "battery_size_kwh",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        *[(F.col(src) - F.lag(src).over(w)).cast("decimal(11,3)").alias(name) for name, src in figures.items()],
    )
    return df.where(F.col("prev_date").isNotNull())


def battery_panel_format(snapshots: DataFrame) -> DataFrame:
    """The battery panel per meter: its latest run as report-ready text, lines ordered by size."""
    latest = latest_scenarios(snapshots)
    return latest.select(
        "meter_id",
        "battery_size_kwh",
        fmt.date_label(F.col("date")).alias("date_label"),
        fmt.size_label(F.col("battery_size_kwh")).alias("size_label"),
        fmt.energy_label(F.col("import_saved_kwh")).alias("saved_label"),
        fmt.energy_label(F.col("export_avoided_kwh")).alias("avoided_label"),
        fmt.energy_label(F.col("grid_import_kwh")).alias("grid_import_label"),
        fmt.energy_label(F.col("grid_export_kwh")).alias("grid_export_label"),
    ).orderBy("meter_id", "battery_size_kwh")

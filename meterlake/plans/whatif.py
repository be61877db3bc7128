"""The battery what-if as whole plans over a readings table.

Each function takes the readings table (and, where it matters, a scenario
table) and returns the finished result.  The plans share one shape: one scan
of three reading columns, counter steps from :mod:`meterlake.operators.counters`,
then the exact chunked balance of :mod:`meterlake.operators.balance`, which pairs
scenarios with readings only after the last shuffle of the history, so that it
is shuffled equally often whatever the number of scenarios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import wh_to_kwh
from meterlake.functions.time import local_date, ntz_lit
from meterlake.operators import balance
from meterlake.operators.counters import counter_deltas
from meterlake.schemas import default_scenarios

TOTAL_COLUMNS = [
    "total_import_kwh",
    "total_export_kwh",
    "grid_import_kwh",
    "grid_export_kwh",
    "import_saved_kwh",
    "export_avoided_kwh",
]


def catalog_defaults(catalog: DataFrame) -> DataFrame:
    """The default scenarios of a scenario catalogue."""
    return catalog.where(F.col("is_default")).select(
        "scenario_id", "battery_size_kwh", "charge_eff", "discharge_eff"
    )


def _scenarios_or_defaults(readings: DataFrame, scenarios: DataFrame | None) -> DataFrame:
    return default_scenarios(readings.sparkSession) if scenarios is None else scenarios


def intervals(readings: DataFrame) -> DataFrame:
    """Counter steps of every reading (see :func:`counter_deltas`)."""
    return counter_deltas(readings)


def scenario_totals(
    readings: DataFrame, scenarios: DataFrame | None = None, with_scenario_id: bool = False
) -> DataFrame:
    """Per meter and scenario: total and grid import and export, and savings.

    One row per meter that has at least one reading and per scenario; the six
    default batteries when ``scenarios`` is None.  See
    :func:`meterlake.operators.balance.scenario_totals` for the rule.
    """
    totals = balance.scenario_totals(intervals(readings), _scenarios_or_defaults(readings, scenarios))
    head = ["scenario_id"] if with_scenario_id else []
    return totals.select(*head, "meter_id", "battery_size_kwh", *TOTAL_COLUMNS)


def scenario_totals_range(
    readings: DataFrame,
    from_ts: dt.datetime,
    to_ts: dt.datetime,
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """The what-if over readings with ``from_ts <= timestamp < to_ts`` only.

    The battery is empty at each meter's first reading inside the range; the
    step into the range from an earlier reading is not counted.  The UTC date
    predicate lets Parquet skip whole ``reading_date`` partitions.
    """
    ts = F.col("timestamp")
    lo = ntz_lit(from_ts)
    hi = ntz_lit(to_ts)
    last_day = (to_ts - dt.timedelta(microseconds=1)).date()
    pruned = readings.where(
        F.col("reading_date").between(F.lit(from_ts.date()), F.lit(last_day)) & (ts >= lo) & (ts < hi)
    )
    return scenario_totals(pruned, scenarios)


def bounded_balance(readings: DataFrame, scenarios: DataFrame | None = None) -> DataFrame:
    """Battery charge and grid flows after every reading, per scenario size."""
    out = balance.bounded_balance(intervals(readings), _scenarios_or_defaults(readings, scenarios))
    return out.select("meter_id", "timestamp", "battery_size_kwh", "battery_kwh", "grid_import_kwh", "grid_export_kwh")


def balance_end_of_day(
    readings: DataFrame, day_mode: str = "fixed", scenarios: DataFrame | None = None
) -> DataFrame:
    """Battery charge after each local day's last reading, per meter and size.

    The balance runs over all of a meter's history and is never reset at
    midnight; ``readings`` counts the day's readings.
    """
    steps = balance.balance_steps(intervals(readings), _scenarios_or_defaults(readings, scenarios))
    days = steps.withColumn("local_date", local_date("timestamp", day_mode))
    agg = days.groupBy("meter_id", "local_date", "scenario_id", "battery_size_kwh", "dp").agg(
        F.max_by("S", "timestamp").alias("S"), F.count(F.lit(1)).alias("readings")
    )
    return agg.select(
        "meter_id",
        "local_date",
        "battery_size_kwh",
        balance.balance_kwh(F.col("S"), F.col("dp")).alias("battery_kwh"),
        "readings",
    )


def scenario_daily_flows(
    readings: DataFrame, day_mode: str = "fixed", scenarios: DataFrame | None = None
) -> DataFrame:
    """Per meter, local day and size: interval import/export and the grid flows left.

    Flows come from the all-history balance (never reset daily) and belong to
    the day of their own reading.  Each figure is an exact sum rounded once.
    """
    steps = balance.balance_steps(intervals(readings), _scenarios_or_defaults(readings, scenarios))
    days = steps.withColumn("local_date", local_date("timestamp", day_mode))
    agg = days.groupBy("meter_id", "local_date", "scenario_id", "battery_size_kwh", "cp", "dp").agg(
        F.sum("i_wh").alias("i_wh"),
        F.sum("e_wh").alias("e_wh"),
        F.sum("gi").alias("gi"),
        F.sum("ge").alias("ge"),
    )
    return agg.select(
        "meter_id",
        "local_date",
        "battery_size_kwh",
        wh_to_kwh(F.col("i_wh")).alias("import_kwh"),
        wh_to_kwh(F.col("e_wh")).alias("export_kwh"),
        balance.grid_import_kwh(F.col("gi")).alias("grid_import_kwh"),
        balance.grid_export_kwh(F.col("ge"), F.col("cp"), F.col("dp")).alias("grid_export_kwh"),
    )


def fleet_scenario_summary(totals: DataFrame) -> DataFrame:
    """Fleet view per battery size from per-meter totals.

    ``meters`` counts per-meter rows; sums add the per-meter rounded values
    exactly; the mean divides the summed savings by ``meters``.
    """
    wide = "decimal(20,3)"
    agg = totals.groupBy("battery_size_kwh").agg(
        F.count(F.lit(1)).alias("meters"),
        *[F.sum(F.col(c).cast(wide)).cast(wide).alias(c) for c in
          ["total_import_kwh", "grid_import_kwh", "import_saved_kwh", "export_avoided_kwh"]],
    )
    return agg.select(
        "battery_size_kwh",
        "meters",
        "total_import_kwh",
        "grid_import_kwh",
        "import_saved_kwh",
        "export_avoided_kwh",
        (F.col("import_saved_kwh").cast("double") / F.col("meters")).alias("mean_import_saved_kwh"),
    )


def capacity_sweep(readings: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every reading's counter steps paired with every scenario."""
    return balance.capacity_sweep(intervals(readings), scenarios)



"""The running what-if state of every meter: one micro-batch of readings applied to the last state.

A state row holds one meter and scenario: the last applied reading, the exact
sums so far, the exact balance and how many rows came too late.  New readings
go through the same parallel scan as the batch what-if, started from the saved
balance, so a busy meter is spread over many tasks here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import balance
from meterlake.operators.counters import EXPORT, IMPORT, counter_deltas
from meterlake.plans.incremental import LAST, SUMS, resumed
from meterlake.schemas import READING_KEY, default_scenarios

#: One row per meter and scenario.
STATE_SCHEMA = (
    "meter_id string, scenario_id long, battery_size_kwh decimal(5,1), cp long, dp long, last_ts timestamp_ntz, "
    "last_imp decimal(10,3), last_exp decimal(10,3), imp_wh long, exp_wh long, gi long, ge long, S long, late_rows long"
)


def apply_readings(batch: DataFrame, state: DataFrame | None = None, scenarios: DataFrame | None = None) -> DataFrame:
    """The state of the batch's meters after its readings, applied per meter in time order.

    A row at or before its meter's last applied time, or a second one of the
    same time, is late: it is counted in ``late_rows`` and not applied.  Other
    meters' states are neither returned nor worked out again.
    """
    scenarios = default_scenarios(batch.sparkSession) if scenarios is None else scenarios
    fresh, counts = batch, batch.groupBy("meter_id").agg(F.count("*").alias("n"))
    if state is not None:
        state = state.join(counts.select("meter_id"), "meter_id", "left_semi")
        last = state.groupBy("meter_id").agg(F.max("last_ts").alias("last_ts"), F.max("late_rows").alias("n"))
        fresh = batch.join(last.drop("n"), "meter_id", "left").where(F.col("last_ts").isNull() | (F.col("timestamp") > F.col("last_ts")))
        counts = counts.unionByName(last.drop("last_ts"))
    fresh = fresh.select("meter_id", "timestamp", IMPORT, EXPORT).dropDuplicates(READING_KEY).checkpoint()
    counts = counts.unionByName(fresh.groupBy("meter_id").agg((-F.count("*")).alias("n"))).groupBy("meter_id").agg(F.sum("n").alias("late_rows"))

    series, initial = resumed(fresh, state)
    sums = balance.scenario_sums(counter_deltas(series), scenarios, initial=initial)
    if state is not None:
        before = state.select("meter_id", "scenario_id", *(F.col(c).alias(f"_{c}") for c in SUMS))
        sums = sums.join(before, ["meter_id", "scenario_id"], "left").withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in SUMS})
    ends = series.groupBy("meter_id").agg(*(F.max_by(c, "timestamp").alias(name) for c, name in zip(series.columns[1:], LAST)))
    columns = [part.split()[0] for part in STATE_SCHEMA.split(", ")]
    return sums.join(ends, "meter_id").join(counts, "meter_id").select(columns)


def totals(state: DataFrame) -> DataFrame:
    """What-if totals per meter and size, each rounded once, with the number of late rows."""
    columns = ["total_import_kwh", "total_export_kwh", "grid_import_kwh", "grid_export_kwh", "import_saved_kwh", "export_avoided_kwh"]
    return balance.rounded_totals(state, "late_rows").select("meter_id", "battery_size_kwh", *columns, "late_rows")

"""The what-if of every night, resumed from saved states.

A run on date D starts at 23:15 UTC and sees all earlier readings.  For every
meter, scenario and night with new readings a small state is kept:

* ``last_ts``, ``last_imp``, ``last_exp``: the last reading seen, so that the
  next reading's counter steps are those of a full scan;
* ``imp_wh``, ``exp_wh``, ``gi``, ``ge``: exact sums since the meter's first
  reading; ``S``: the exact balance.

When readings are added or replaced later, however late, each meter restarts
from its state before the first changed night and only later readings are
applied again.  The result always equals a full run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators import balance
from meterlake.operators.counters import EXPORT, IMPORT, counter_deltas
from meterlake.schemas import default_scenarios

OPTION = ["scenario_id", "battery_size_kwh", "cp", "dp"]
SUMS = ["imp_wh", "exp_wh", "gi", "ge"]
LAST = ["last_ts", "last_imp", "last_exp"]
STATE_COLUMNS = ["meter_id", "date", *OPTION, *LAST, *SUMS, "S"]


def run_date_of(ts: Column) -> Column:
    """The date of the first nightly run that sees a reading."""
    return F.to_date(ts + F.expr("INTERVAL 45 MINUTES"))


def night_states(
    readings: DataFrame,
    states: DataFrame | None = None,
    changed: DataFrame | None = None,
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """One state per meter, scenario and run date that sees new readings of the meter.

    Without ``states`` this is a full run.  Otherwise ``states`` are those saved
    before and ``changed`` holds the ``meter_id`` and ``timestamp`` of every
    reading added or replaced since; only the nights from each meter's first
    change on are worked out again.
    """
    scenarios = default_scenarios(readings.sparkSession) if scenarios is None else scenarios
    rows = readings.select("meter_id", "timestamp", IMPORT, EXPORT, "reading_date")
    if states is None:
        return states_of(rows, scenarios, None)

    restarts = changed.groupBy("meter_id").agg(F.min(run_date_of(F.col("timestamp"))).alias("restart"))
    earliest = restarts.agg(F.min("restart")).first()[0]
    if earliest is None:
        return states
    joined = states.join(restarts, "meter_id", "left")
    kept = joined.where(F.col("restart").isNull() | (F.col("date") < F.col("restart"))).select(STATE_COLUMNS)
    values = [*OPTION[1:], *LAST, *SUMS, "S"]
    base = joined.where("date < restart").groupBy("meter_id", "scenario_id").agg(*(F.max_by(c, "date").alias(c) for c in values))
    later = (
        # The night of a run begins in the evening before its date.
        rows.where(F.col("reading_date") >= F.lit(earliest - dt.timedelta(days=1)))
        .join(restarts, "meter_id")
        .where(run_date_of(F.col("timestamp")) >= F.col("restart"))
        .drop("restart")
    )
    fresh = states_of(later, scenarios, base).join(restarts, "meter_id").where("date >= restart").select(STATE_COLUMNS)
    return kept.unionByName(fresh)


def resumed(rows: DataFrame, base: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """The readings that follow saved states, led by each meter's last one before them, and the balances to start from."""
    series = rows.select("meter_id", "timestamp", IMPORT, EXPORT)
    if base is None:
        return series, None
    # That reading has no step of its own, and gives the next one its previous counters.
    seeds = base.groupBy("meter_id").agg(*(F.first(c).alias(n) for c, n in zip(LAST, series.columns[1:])))
    return series.unionByName(seeds), base.select("meter_id", "scenario_id", F.col("S").alias("S0"))


def states_of(rows: DataFrame, scenarios: DataFrame, base: DataFrame | None) -> DataFrame:
    """Night states of the given readings, which follow the states in ``base``."""
    series, initial = resumed(rows, base)
    steps = balance.balance_steps(counter_deltas(series), scenarios, initial=initial)
    nights = (
        steps.groupBy("meter_id", *OPTION, run_date_of(F.col("timestamp")).alias("date"))
        .agg(
            F.sum("i_wh").alias("imp_wh"),
            F.sum("e_wh").alias("exp_wh"),
            F.sum("gi").alias("gi"),
            F.sum("ge").alias("ge"),
            F.max_by("S", "timestamp").alias("S"),
        )
    )
    so_far = Window.partitionBy("meter_id", "scenario_id").orderBy("date")
    nights = nights.withColumns({c: F.sum(c).over(so_far) for c in SUMS})
    if base is not None:
        earlier = base.select("meter_id", "scenario_id", *(F.col(c).alias(f"base_{c}") for c in SUMS))
        nights = nights.join(earlier, ["meter_id", "scenario_id"], "left").withColumns(
            {c: F.col(c) + F.coalesce(F.col(f"base_{c}"), F.lit(0)) for c in SUMS}
        )
    ends = series.groupBy("meter_id", run_date_of(F.col("timestamp")).alias("date")).agg(
        F.max("timestamp").alias("last_ts"), F.max_by(IMPORT, "timestamp").alias("last_imp"), F.max_by(EXPORT, "timestamp").alias("last_exp")
    )
    return nights.join(ends, ["meter_id", "date"]).select(STATE_COLUMNS)


def totals_on(states: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """What-if totals per meter and size as the run of ``run_date`` gives them; those of the last run by default."""
    seen = states if run_date is None else states.where(F.col("date") <= F.lit(run_date))
    values = [*OPTION[1:], *SUMS]
    last = seen.groupBy("meter_id", "scenario_id").agg(*(F.max_by(c, "date").alias(c) for c in values))
    return balance.rounded_totals(last).drop("scenario_id")


def totals_of_every_night(states: DataFrame) -> DataFrame:
    """The totals of every run date up to the last one that sees a new reading.

    A meter has rows from the first run that sees one of its readings on; on
    nights without new readings it repeats its figures.
    """
    last_run = states.agg(F.max("date")).first()[0]
    following = F.lead("date").over(Window.partitionBy("meter_id", "scenario_id").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_run))
    nights = states.withColumn("until", until)
    rounded = balance.rounded_totals(nights, "date", "until")
    return rounded.withColumn("date", F.explode(F.sequence("date", "until"))).drop("until", "scenario_id")

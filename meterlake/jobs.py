"""Runnable jobs over a folder of tables.

Each job takes a session and the folder holding the Parquet tables
(``meter_readings``, ``meter_snapshots``, ``query_envelopes``,
``battery_snapshots``, ``scenario_catalog``) and returns a DataFrame.  Jobs
that maintain a table take that table's path instead.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.operators import approx, change_points, daily, energy, gap_fill, ingest, load_shapes, outages, runs, thinning
from meterlake.operators import counters as ctr
from meterlake.operators import history as versions
from meterlake.plans import battery_choice, incremental, whatif
from meterlake.plans.dashboard import dashboard
from meterlake.schemas import (
    READING_SCHEMA,
    default_scenarios,
    SCENARIO_SCHEMA,
    WHATIF_COLUMNS,
    WHATIF_SCHEMA,
)
from meterlake.session import new_work_dir
from meterlake.sources import envelopes as env
from meterlake.sources import tables
from meterlake.sources.snapshots import read_snapshots, snapshot_scan

# Run date of the nightly what-if when none is given: the UTC date of the
# run that follows the stored history.
DEFAULT_RUN_DATE = dt.date(2026, 11, 1)
# Time range of the ranged what-if when none is given (UTC, end excluded).
DEFAULT_RANGE = (dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1))


def _path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, _path(tables_dir, "meter_readings"), READING_SCHEMA)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshots(spark, _path(tables_dir, "meter_snapshots"))


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_path(tables_dir, "query_envelopes")).select(
        F.col("envelope_id").cast("long"),
        F.col("fetched_at").cast("timestamp_ntz"),
        F.col("meter_id").cast("string"),
        F.col("body").cast("string"),
    )


def battery_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, _path(tables_dir, "battery_snapshots"), WHATIF_SCHEMA)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_path(tables_dir, "scenario_catalog"))


def catalog_default_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.catalog_defaults(catalog(spark, tables_dir))


# ------------------------------------------------------------ day reports


def day_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.day_readings(readings(spark, tables_dir), None, "fixed")


def day_readings_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.day_readings(readings(spark, tables_dir), None, "zone")


def daily_power_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_power_stats(readings(spark, tables_dir), "fixed")


def daily_power_stats_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_power_stats(readings(spark, tables_dir), "zone")


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_energy(readings(spark, tables_dir), "fixed")


def daily_energy_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_energy(readings(spark, tables_dir), "zone")


def current_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.current_power(readings(spark, tables_dir))


def local_power_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.local_power_series(readings(spark, tables_dir))


def power_curve_thinned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thinning.power_curve_thinned(readings(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_summary(readings(spark, tables_dir), "fixed")


def day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, _curve = daily.day_report(readings(spark, tables_dir))
    return report


def day_stats_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.day_stats_format(daily.daily_summary(readings(spark, tables_dir), "fixed"))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_coverage(readings(spark, tables_dir), "fixed")


def meter_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.meter_last_seen(readings(spark, tables_dir))


# ------------------------------------------------------------ data quality


def counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctr.counter_deltas(readings(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctr.counter_resets(readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctr.reading_gaps(readings(spark, tables_dir))


def fleet_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outages.fleet_outages(readings(spark, tables_dir))


def power_quantiles_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the day sketches by date, then answers the default range from them alone."""
    path = new_work_dir(spark, "power-sketches")
    sketches = approx.power_sketches(readings(spark, tables_dir))
    sketches.hint("rebalance", "reading_date").write.partitionBy("reading_date").parquet(path)
    first, end = DEFAULT_RANGE
    return approx.power_quantiles_by_range(spark.read.schema(sketches.schema).parquet(path), first.date(), end.date() - dt.timedelta(days=1))


def power_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.power_quantiles_approx(readings(spark, tables_dir))


def active_meters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.active_meters_approx(readings(spark, tables_dir))


def daily_peak_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.daily_peak_quantiles_approx(readings(spark, tables_dir))


# ------------------------------------------------------------ ingest


def snapshot_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_scan(snapshots(spark, tables_dir))


def reading_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reading_validate(snapshots(spark, tables_dir))


def reading_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reading_normalize(snapshots(spark, tables_dir))


def device_time_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    from meterlake.functions.time import decode_packed_time

    s = snapshot_scan(snapshots(spark, tables_dir)).where(F.col("parsed"))
    return s.select(
        "seq",
        F.col("montly_power_peak_timestamp").alias("peak_raw"),
        decode_packed_time(F.col("montly_power_peak_timestamp")).alias("monthly_power_peak_timestamp"),
        F.col("gas_timestamp").alias("gas_raw"),
        decode_packed_time(F.col("gas_timestamp")).alias("gas_timestamp"),
    )


def readings_upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.readings_upsert_history(snapshots(spark, tables_dir))


def snapshot_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.snapshot_dedupe(snapshots(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reject_summary(snapshots(spark, tables_dir))


def late_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.late_snapshots(snapshots(spark, tables_dir))


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.duplicate_snapshots(snapshots(spark, tables_dir))


def conflicting_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.conflicting_snapshots(snapshots(spark, tables_dir))


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine table to a fresh work folder and returns it."""
    path = new_work_dir(spark, "rejects")
    ingest.reading_rejects(snapshots(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ingest_snapshots(spark: SparkSession, snaps: DataFrame, readings_path: str, rejects_path: str) -> None:
    """Validates a batch of snapshots, quarantines rejects and upserts the last arrival per key."""
    rows = ingest.staged(ingest.validated(snaps))
    ingest.rejected(rows).write.mode("append").parquet(rejects_path)
    batch = ingest.latest_per_key(ingest.normalize_accepted(rows)).drop("seq")
    tables.keyed_replace(spark, readings_path, batch, tables.READINGS)


# ------------------------------------------------------------ saved responses


def result_envelope_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.result_envelope_load(envelopes(spark, tables_dir))


def result_envelope_load_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.result_envelope_load_strict(envelopes(spark, tables_dir))


def battery_envelope_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.battery_envelope_load(envelopes(spark, tables_dir))


def reading_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.reading_conform(envelopes(spark, tables_dir))


def envelope_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.envelope_errors(envelopes(spark, tables_dir))


def envelope_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.envelope_reconcile(envelopes(spark, tables_dir), readings(spark, tables_dir))


def backfill_readings(spark: SparkSession, saved: DataFrame, readings_path: str) -> None:
    """Adds the readings of saved responses that a readings table lacks; existing ones stay."""
    tables.append_new_keys(spark, readings_path, env.backfill_rows(saved), tables.READINGS)


def restore_responses(spark: SparkSession, saved: DataFrame, readings_path: str, whatif_path: str, rejects_path: str) -> DataFrame:
    """Adds what saved responses hold and the two tables lack; reports what each response gave.

    Stored keys stay as they are, so a rerun adds nothing.  Unreadable and failed
    responses go to the quarantine table, with the database's message.
    """
    staging = new_work_dir(spark, "responses")
    env.sorted_out(saved).write.parquet(staging)  # so that each body is parsed once
    responses = spark.read.parquet(staging)
    bad = responses.where(F.col("outcome").isin("unreadable", "failed"))
    bad.select("envelope_id", "fetched_at", "meter_id", "outcome", "message", "body").write.mode("append").parquet(rejects_path)
    origin = T.StructField("envelope_id", T.LongType())
    added = [
        tables.append_new_keys(spark, path, env.rows_to_restore(responses, outcome), table, origin).select("envelope_id")
        for outcome, path, table in [("readings", readings_path, tables.READINGS), ("battery", whatif_path, tables.WHATIF)]
    ]
    counts = added[0].unionByName(added[1]).groupBy("envelope_id").agg(F.count("*").alias("rows_added"))
    found = F.coalesce(F.when(F.col("rows").isNotNull(), F.size("rows")), F.lit(0)).cast("long").alias("rows_found")
    report = responses.select("envelope_id", "meter_id", "outcome", found).join(counts, "envelope_id", "left")
    return report.withColumn("rows_added", F.coalesce("rows_added", F.lit(0)).cast("long"))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.table_scan(spark, _path(tables_dir, "meter_readings"), new_work_dir(spark, "whatif"))


# ------------------------------------------------------------ battery what-if


def scenario_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.scenario_totals(readings(spark, tables_dir), default_scenarios(spark))


def scenario_totals_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    scen = catalog(spark, tables_dir).select(*[f.name for f in SCENARIO_SCHEMA.fields])
    return whatif.scenario_totals(readings(spark, tables_dir), scen, with_scenario_id=True)


def scenario_totals_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    lo, hi = DEFAULT_RANGE
    return whatif.scenario_totals_range(readings(spark, tables_dir), lo, hi, default_scenarios(spark))


def capacity_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.capacity_sweep(readings(spark, tables_dir), catalog_default_scenarios(spark, tables_dir))


def bounded_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.bounded_balance(readings(spark, tables_dir), default_scenarios(spark))


def balance_end_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.balance_end_of_day(readings(spark, tables_dir), "fixed", default_scenarios(spark))


def scenario_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.scenario_daily_flows(readings(spark, tables_dir), "fixed", default_scenarios(spark))


def fleet_scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.fleet_scenario_summary(scenario_totals(spark, tables_dir))


def battery_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery_choice.battery_sizing(readings(spark, tables_dir))


def battery_peak_whatif(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery_choice.battery_peak_whatif(readings(spark, tables_dir), default_scenarios(spark))


def latest_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.latest_scenarios(battery_snapshots(spark, tables_dir))


def whatif_run_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.whatif_run_deltas(battery_snapshots(spark, tables_dir))


def battery_panel_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.battery_panel_format(battery_snapshots(spark, tables_dir))


def store_run(spark: SparkSession, totals: DataFrame, run_date: dt.date, whatif_path: str) -> None:
    """Stamps per-meter totals with ``run_date`` and replaces them into the snapshot table.

    Rows with a NULL total are not written; other keys of that date survive.
    """
    rows = totals.where(F.col("total_import_kwh").isNotNull() & F.col("total_export_kwh").isNotNull())
    rows = rows.withColumn("date", F.lit(run_date)).select(*WHATIF_COLUMNS)
    tables.keyed_replace(spark, whatif_path, rows, tables.WHATIF)


def nightly_whatif(spark: SparkSession, history: DataFrame, run_date: dt.date, whatif_path: str) -> None:
    """Computes every meter's what-if over its whole history and stores it as the snapshot of ``run_date``."""
    store_run(spark, whatif.scenario_totals(history, default_scenarios(spark)), run_date, whatif_path)


def rebuild_whatif(spark: SparkSession, history: DataFrame, whatif_path: str) -> DataFrame:
    """Rebuilds the stored what-if of every past night from the readings and returns the rebuilt rows.

    Missed runs are added and outdated rows replaced; rows of other keys stay.
    """
    path = new_work_dir(spark, "nights")
    rows = incremental.totals_of_every_night(incremental.night_states(history).checkpoint())
    rows.select(*WHATIF_COLUMNS).write.parquet(path)
    rebuilt = spark.read.parquet(path)
    tables.keyed_replace(spark, whatif_path, rebuilt, tables.WHATIF)
    return rebuilt


# ------------------------------------------------------------ energy and dashboard


def quarter_hour_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.quarter_hour_energy(readings(spark, tables_dir))


def gap_fill_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_fill.gap_fill_by_profile(readings(spark, tables_dir))


def load_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points.load_change_points(readings(spark, tables_dir))


def load_shape_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_shapes.load_shape_groups(readings(spark, tables_dir))


def monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.monthly_statement(readings(spark, tables_dir))


def dashboard_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the dashboard by local day, so that one day can be read alone, and returns it."""
    page = dashboard(readings(spark, tables_dir), battery_snapshots(spark, tables_dir))
    path = new_work_dir(spark, "dashboard")
    page.hint("rebalance", "local_date").write.partitionBy("local_date").parquet(path)
    return spark.read.schema(page.schema).parquet(path).select(page.columns)

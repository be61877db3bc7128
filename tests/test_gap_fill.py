"""Filled load curves: hand-worked rows, kept totals on whole tables, and hidden readings of real length."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterlake import jobs
from meterlake.operators.counters import EXPORT, IMPORT
from meterlake.operators.energy import quarter_hour_energy
from meterlake.operators.gap_fill import gap_fill_by_profile
from meterlake.schemas import READING_SCHEMA
from meterlake.session import shared_dir
from meterlake.sources.tables import conform


def readings(spark, rows):
    """Reading rows from (meter, time, import, export)."""
    df = spark.createDataFrame(rows, f"meter_id string, timestamp timestamp_ntz, {IMPORT} decimal(10,3), {EXPORT} decimal(10,3)")
    return conform(df.withColumn("reading_date", F.to_date("timestamp")), READING_SCHEMA)


def curve(df):
    return {r.slot_start: (r.import_kwh, r.export_kwh, r.estimated) for r in df.collect()}


def test_gap_follows_the_same_hours_of_another_day(spark):
    start = dt.datetime(2026, 1, 1)
    used, rows = Decimal(0), []
    for i in range(2 * 96 + 1):  # 3 kWh in each quarter hour from 12:00 to 13:00 UTC, else 1
        t = start + i * dt.timedelta(minutes=15)
        if not (t.day == 2 and 11 <= t.hour < 14 and (t.hour, t.minute) != (11, 0)):
            rows.append(("M", t, used, None))
        used += 3 if t.hour == 12 else 1
    got = curve(gap_fill_by_profile(readings(spark, rows)))
    second = [got[dt.datetime(2026, 1, 2, h, m)] for h in (10, 11, 12, 13, 14) for m in (0, 15, 30, 45)]
    assert [round(r[0], 9) for r in second] == [1] * 8 + [3] * 4 + [1] * 8
    assert [r[2] for r in second] == [False] * 4 + [True] * 12 + [False] * 4
    assert all(r[1] is None for r in got.values())


def test_gap_without_a_usual_day_flows_evenly(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [("M", at, Decimal(0), Decimal(5)), ("M", at + dt.timedelta(hours=1), Decimal(4), Decimal(5)), ("N", at, None, None)]
    df = gap_fill_by_profile(readings(spark, rows))
    assert curve(df.where("meter_id = 'M'")) == {at + dt.timedelta(minutes=m): (1.0, 0.0, True) for m in (0, 15, 30, 45)} | {
        at + dt.timedelta(hours=1): (None, None, False)
    }
    assert curve(df.where("meter_id = 'N'")) == {at: (None, None, False)}
    assert gap_fill_by_profile(readings(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_and_metered_slots_stay(spark, folder):
    table = jobs.readings(spark, data_dir(folder))
    both = gap_fill_by_profile(table).toPandas().merge(
        quarter_hour_energy(table).toPandas(), on=["meter_id", "slot_start"], how="outer", suffixes=("", "_plain"), indicator=True
    ).sort_values(["meter_id", "slot_start"])
    assert (both["_merge"] == "both").all() and both["estimated"].any() and not both["estimated"].all()
    run = (both["estimated"].ne(both["estimated"].shift()) | both["meter_id"].ne(both["meter_id"].shift())).cumsum()
    for name in ("import_kwh", "export_kwh"):
        new, plain = both[name], both[f"{name}_plain"]
        assert (new.isna() == plain.isna()).all() and not (new < 0).any()
        metered = ~both["estimated"] & new.notna()
        assert ((new - plain).abs()[metered] < 1e-9).all()
        assert ((new.groupby(run).sum() - plain.groupby(run).sum()).abs() < 1e-6).all()


def test_hidden_stretches_are_estimated_better_than_evenly(spark):
    shared_dir(spark)  # for checkpoints
    table = jobs.readings(spark, data_dir("sf0.1")).select("meter_id", "timestamp", IMPORT, EXPORT).toPandas()
    rng, hidden = random.Random(5), []
    for meter, times in table.groupby("meter_id")["timestamp"]:
        first, last = times.min().to_pydatetime(), times.max().to_pydatetime()
        long_enough = last - first >= dt.timedelta(days=28)
        while long_enough and last - first >= dt.timedelta(days=5):
            length = rng.uniform(6, 24)
            start = first + dt.timedelta(hours=rng.uniform(0, 120 - length))
            hidden.append((meter, start, start + dt.timedelta(hours=length)))
            first += dt.timedelta(days=5)
    stretches = F.broadcast(spark.createDataFrame(hidden, "meter_id string, begin timestamp_ntz, finish timestamp_ntz"))
    full = jobs.readings(spark, data_dir("sf0.1")).join(stretches.select("meter_id").distinct(), "meter_id", "left_semi").checkpoint()
    inside = (F.col("r.meter_id") == F.col("h.meter_id")) & (F.col("timestamp") >= F.col("begin")) & (F.col("timestamp") < F.col("finish"))
    thinned = full.alias("r").join(stretches.alias("h"), inside, "left_anti").checkpoint()
    names = ["import_kwh", "export_kwh"]

    def keyed(df, suffix):
        return df.select("meter_id", "slot_start", *(F.col(c).alias(c + suffix) for c in names))

    key = ["meter_id", "slot_start"]
    slots = keyed(quarter_hour_energy(full), "_true").join(keyed(quarter_hour_energy(thinned), "_even"), key).join(keyed(gap_fill_by_profile(thinned), "_filled"), key)
    touched = (F.col("s.meter_id") == F.col("h.meter_id")) & (F.col("slot_start") < F.col("finish")) & (F.col("slot_start") + F.expr("interval 15 minutes") > F.col("begin"))
    errors = slots.alias("s").join(stretches.alias("h"), touched, "left_semi").agg(
        *(F.sum(F.abs(F.col(f"{c}_{how}") - F.col(f"{c}_true"))).alias(f"{c}_{how}") for c in names for how in ("even", "filled"))
    ).first()
    for c in names:
        assert errors[f"{c}_filled"] <= 0.7 * errors[f"{c}_even"]

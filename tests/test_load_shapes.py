"""Groups of days by the hours at which power is used."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from meterlake.operators import energy
from meterlake.operators.load_shapes import day_shapes, load_shape_groups

SCHEMA = "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(12,3), total_power_export_kwh decimal(12,3), reading_date date"
BUSY = {"morning": range(6, 9), "evening": range(18, 23), "night": range(0, 5)}


def hourly(meter: str, first: dt.datetime, amounts: list[int]) -> list[tuple]:
    """Readings on every full hour of a counter that grows by the given watt-hours."""
    total, rows = Decimal(0), []
    for i, amount in enumerate([*amounts, 0]):
        t = first + dt.timedelta(hours=i)
        rows.append((meter, t, total, None, t.date()))
        total += Decimal(amount) / 1000
    return rows


def planted() -> tuple[list[tuple], dict]:
    """Days of three kinds in households of very different size; January's local midnight is 23:00 UTC."""
    rng, rows, kinds = random.Random(4), [], {}
    for meter, scale in (("small", 1), ("medium", 10), ("large", 200)):
        amounts = []
        for day in range(12):
            kind = "evening" if day < 6 else "morning" if day < 10 else "night"
            kinds[meter, dt.date(2026, 1, 5) + dt.timedelta(day)] = kind
            amounts += [scale * (rng.randint(80, 120) if h in BUSY[kind] else rng.randint(5, 15)) for h in range(24)]
        rows += hourly(meter, dt.datetime(2026, 1, 4, 23), amounts)
    return rows, kinds


def test_planted_shapes_are_told_apart_however_the_rows_are_dealt(spark):
    rows, kinds = planted()
    readings = spark.createDataFrame(rows, SCHEMA)
    got = load_shape_groups(readings, groups=3).orderBy("meter_id", "local_date").collect()
    names = {1: "evening", 2: "morning", 3: "night"}  # by how frequent they are
    assert {(r.meter_id, r.local_date): names[r["shape"]] for r in got} == kinds
    for r in got:
        assert sum(r.profile[h] for h in BUSY[names[r["shape"]]]) > 0.5 and sum(r.profile) == pytest.approx(1, abs=0.01)
        assert 0 <= r.elsewhere_share < 0.2
    for dealt in (readings.repartition(7), readings.orderBy("total_power_import_kwh").coalesce(1)):
        assert load_shape_groups(dealt, groups=3).orderBy("meter_id", "local_date").collect() == got


def test_days_that_have_no_shape(spark):
    level = [100] * 24
    rows = hourly("A", dt.datetime(2026, 1, 4, 23), level + [0] * 24 + level + level[:12])
    rows = [r for r in rows if not dt.datetime(2026, 1, 7, 5) <= r[1] < dt.datetime(2026, 1, 7, 8)]
    rows += hourly("clock change", dt.datetime(2026, 3, 28, 23), [100] * 23)  # a day of 23 hours
    readings = spark.createDataFrame(rows, SCHEMA)
    (day,) = day_shapes(readings).collect()
    assert (day.meter_id, day.local_date, day.import_kwh) == ("A", dt.date(2026, 1, 5), 2.4)
    assert day.parts == [416.0] * 24
    assert [r["shape"] for r in load_shape_groups(readings).collect()] == [1]
    assert load_shape_groups(readings.limit(0)).count() == 0


def test_days_are_added_up_in_as_many_tasks_as_the_readings_need(spark, monkeypatch):
    readings = spark.createDataFrame(planted()[0], SCHEMA)
    monkeypatch.setattr(energy, "READINGS_PER_TASK", 100)
    assert day_shapes(readings).rdd.getNumPartitions() == 9  # 867 readings

"""Day reports, saved rows and stored runs on rows worked out by hand, across both clock changes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_balance import counters

from meterlake import jobs
from meterlake.operators import daily
from meterlake.plans import whatif
from meterlake.schemas import READING_SCHEMA, WHATIF_SCHEMA, default_scenarios
from meterlake.session import new_work_dir
from meterlake.sources import tables


def power(spark, *rows):
    """Readings of (meter, UTC time, watts)."""
    typed = [(m, dt.datetime.fromisoformat(t), w and Decimal(w), dt.date.fromisoformat(t[:10])) for m, t, w in rows]
    df = spark.createDataFrame(typed, "meter_id string, timestamp timestamp_ntz, active_power_w decimal(10,3), reading_date date")
    return tables.conform(df, READING_SCHEMA)


def times(df, column="timestamp"):
    return [f"{r[column]:%d %H:%M}" for r in df.collect()]


@pytest.mark.parametrize(
    "day,given,fixed,zone",
    [
        ("2026-03-29", ["28 22:59", "28 23:00", "29 21:59", "29 22:00", "29 22:59", "29 23:00"], slice(1, 5), slice(1, 3)),  # 23 hours
        ("2026-10-25", ["24 21:59", "24 22:00", "24 23:00", "25 22:59", "25 23:00"], slice(2, 4), slice(1, 4)),  # 25 hours
    ],
)
def test_a_days_readings_when_clocks_change(spark, day, given, fixed, zone):
    rows = power(spark, *(("A", f"{day[:8]}{t}:00", "1") for t in reversed(given)))
    date = dt.date.fromisoformat(day)
    assert times(daily.day_readings(rows, date, "fixed")) == given[fixed]
    assert times(daily.day_readings(rows, date, "zone")) == given[zone]


def test_power_curve_shows_the_wall_clock(spark):
    spring = power(spark, ("A", "2026-03-29 00:55:00", "1"), ("A", "2026-03-29 01:00:00", None))
    assert times(daily.local_power_series(spring), "local_time") == ["29 01:55", "29 03:00"]
    autumn = power(spark, ("A", "2026-10-25 01:30:00", "2"), ("A", "2026-10-25 00:30:00", "1"))
    curve = daily.local_power_series(autumn)
    assert times(curve, "local_time") == ["25 02:30"] * 2 and times(curve) == ["25 00:30", "25 01:30"]


def test_current_power_is_the_last_of_today(spark):
    rows = power(
        spark,
        ("A", "2026-07-01 22:30:00", "1"), ("A", "2026-07-01 23:10:00", "2"), ("A", "2026-07-02 08:00:00", "3"),
        ("B", "2026-07-01 22:59:59", "4"), ("C", "2026-07-02 07:00:00", None), ("C", "2026-07-02 06:00:00", "5"),
    )
    current = lambda now: {r.meter_id: r.active_power_w and int(r.active_power_w) for r in daily.current_power(rows, now).collect()}
    assert current(None) == {"A": 3, "C": None}
    assert current(dt.datetime(2026, 7, 2, 6, 30)) == {"A": 2, "C": 5}
    # Half past midnight in Brussels: today has begun, but its fixed bounds start half an hour later.
    assert current(dt.datetime(2026, 7, 1, 22, 30)) == {}
    assert daily.current_power(rows.limit(0), dt.datetime(2026, 7, 2)).count() == 0


def test_sweep_pairs_every_interval_with_every_scenario(spark):
    got = whatif.capacity_sweep(counters(spark, [1, 3], [5, None]), default_scenarios(spark)).collect()
    assert {(r.rn, r.import_kwh, r.export_kwh) for r in got} == {(1, None, None), (2, 2, None)}
    assert len(got) == 12 and len({(r.rn, r.battery_size_kwh) for r in got}) == 12


def test_a_run_replaces_its_own_rows_only(spark):
    path, date = new_work_dir(spark, "runs"), dt.date(2026, 11, 1)
    old = [("M", date, 5.0), ("M", date, 13.5), ("N", date, 5.0), ("M", date - dt.timedelta(1), 5.0)]
    stored = spark.createDataFrame(old, "meter_id string, date date, battery_size_kwh double").withColumn("import_saved_kwh", F.lit(9))
    tables.create_copy(spark, stored.withColumn("total_import_kwh", F.lit(9)), path, WHATIF_SCHEMA, "date")
    for _ in range(2):
        jobs.nightly_whatif(spark, counters(spark, [100, 100, 101], [50, 52, 52]), date, path)
        rows = {(r.meter_id, r.date, float(r.battery_size_kwh)): r for r in tables.read_table(spark, path, WHATIF_SCHEMA).collect()}
        assert len(rows) == 9
        assert all(rows[key].total_import_kwh == 9 and rows[key].total_export_kwh is None for key in old[1:])
        assert tuple(map(float, rows[old[0]][3:])) == (1, 2, 1, 2, 0, 0)
    jobs.nightly_whatif(spark, counters(spark, [], []), date, path)
    assert tables.read_table(spark, path, WHATIF_SCHEMA).count() == 9

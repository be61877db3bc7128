"""Reports and stored runs of the battery what-if against a plain fold in exact fractions, on made-up counters."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from test_balance import make_readings, r3

from meterlake import jobs
from meterlake.plans import whatif
from meterlake.schemas import READING_SCHEMA, WHATIF_SCHEMA, default_scenarios
from meterlake.session import new_work_dir
from meterlake.sources import tables

SIZES = [Decimal(s) for s in ("2.7", "5.0", "5.4", "8.1", "10.0", "15.0")]
ROWS = make_readings(random.Random(23), meters=2, n=150)
ZERO = Fraction(0)


def fold(series, capacity, charge=Fraction(9, 10), discharge=Fraction(89, 100)):
    """Per reading: time, import and export step, what crosses the grid both ways, and the charge after it."""
    level, before = ZERO, (None, None)
    for t, *now in sorted(series):
        i, e = (None if None in pair else Fraction(pair[0]) - Fraction(pair[1]) for pair in zip(now, before))
        bought = sold = ZERO
        after = level
        if i is not None and i > 0:
            bought = max(i - level * discharge, ZERO)
            after = max(level - i / discharge, ZERO)
        if e is not None and e > 0:
            sold = max(e - (capacity - level) / charge, ZERO)
            after = min(level + e * charge, capacity)
        level, before = after, now
        yield t, i or ZERO, e or ZERO, bought, sold, level


def meters(rows=ROWS):
    series = defaultdict(list)
    for m, t, i, e, _ in rows:
        series[m].append((t, i, e))
    return series


def totals(series, size, **efficiency):
    steps = list(fold(series, Fraction(size), **efficiency))
    i, e, bought, sold = (sum((s[k] for s in steps), ZERO) for k in (1, 2, 3, 4))
    return tuple(map(r3, (i, e, bought, sold, i - bought, e - sold)))


@pytest.fixture(scope="module")
def readings(spark):
    schema = "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), total_power_export_kwh decimal(10,3), reading_date date"
    return tables.conform(spark.createDataFrame(ROWS, schema), READING_SCHEMA)


def test_charge_and_flows_of_every_local_day(readings):
    days = defaultdict(list)
    for m, series in meters().items():
        for size in SIZES:
            for step in fold(series, Fraction(size)):
                days[m, (step[0] + dt.timedelta(hours=1)).date(), size].append(step)
    ends = {tuple(r)[:3]: tuple(r)[3:] for r in whatif.balance_end_of_day(readings).collect()}
    assert ends == {key: (r3(steps[-1][5]), len(steps)) for key, steps in days.items()}
    flows = {tuple(r)[:3]: tuple(r)[3:] for r in whatif.scenario_daily_flows(readings).collect()}
    assert flows == {key: tuple(r3(sum((s[k] for s in steps), ZERO)) for k in (1, 2, 3, 4)) for key, steps in days.items()}


def test_a_range_starts_with_an_empty_battery(readings):
    low, high = (sorted(r[1] for r in ROWS)[k] for k in (40, 200))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in whatif.scenario_totals_range(readings, low, high).collect()}
    inside = meters([r for r in ROWS if low <= r[1] < high])
    assert got == {(m, size): totals(series, size) for m, series in inside.items() for size in SIZES}


def test_every_scenario_has_its_own_efficiency(spark, readings):
    chosen = [(7, Decimal("5.0"), "0.95", "0.80"), (8, Decimal("5.0"), "1.00", "1.00"), (9, Decimal("0.5"), "0.90", "0.89")]
    scenarios = spark.createDataFrame([(k, s, float(c), float(d)) for k, s, c, d in chosen], "scenario_id long, battery_size_kwh decimal(5,1), charge_eff double, discharge_eff double")
    types = default_scenarios(spark).schema
    scenarios = scenarios.select(*(F.col(f.name).cast(f.dataType) for f in types))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in whatif.scenario_totals(readings, scenarios, with_scenario_id=True).collect()}
    assert got == {
        (k, m, s): totals(series, s, charge=Fraction(c), discharge=Fraction(d)) for m, series in meters().items() for k, s, c, d in chosen
    }


def test_fleet_summary_adds_the_meters(readings):
    got = {r.battery_size_kwh: tuple(r)[1:] for r in whatif.fleet_scenario_summary(whatif.scenario_totals(readings)).collect()}
    for size in SIZES:
        each = [totals(series, size) for series in meters().values()]
        i, _, bought, _, saved, avoided = map(sum, zip(*each))
        assert got[size] == (2, i, bought, saved, avoided, pytest.approx(float(saved) / 2))


def test_rebuilt_nights_fill_and_correct_the_stored_runs(spark, readings):
    # The run of a date starts at 23:15 UTC and sees all earlier readings.
    first, last = (f(r[1] for r in ROWS) for f in (min, max))
    nights = [first.date() + dt.timedelta(k) for k in range((last - first).days + 3)]
    nights = [d for k, d in enumerate(nights) if not k or dt.datetime.combine(nights[k - 1], dt.time(23, 15)) <= last]
    want = {}
    for night in nights:
        seen = meters([r for r in ROWS if r[1] < dt.datetime.combine(night, dt.time(23, 15))])
        want |= {(m, night, size): totals(series, size) for m, series in seen.items() for size in SIZES}
    path = new_work_dir(spark, "runs")
    kept, outdated = ("M0", nights[0], Decimal("13.5")), ("M0", nights[-1], SIZES[0])
    stored = spark.createDataFrame([kept, outdated], "meter_id string, date date, battery_size_kwh decimal(5,1)").withColumn("total_import_kwh", F.lit(-1))
    tables.create_copy(spark, stored, path, WHATIF_SCHEMA, "date")
    columns = ["meter_id", "date", "battery_size_kwh", *whatif.TOTAL_COLUMNS]
    for _ in range(2):
        rebuilt = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.rebuild_whatif(spark, readings, path).select(columns).collect()}
        assert rebuilt == want
        table = {tuple(r)[:3]: tuple(r)[3:] for r in tables.read_table(spark, path, WHATIF_SCHEMA).select(columns).collect()}
        assert table.pop(kept)[0] == -1 and table == want

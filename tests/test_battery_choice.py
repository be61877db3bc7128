"""The recommended battery and the power peak that one leaves, against plain sequential runs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from test_balance import C, D, counters, make_readings, r3

from meterlake.plans import battery_choice
from meterlake.schemas import default_scenarios

SCHEMA = (
    "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), "
    "total_power_export_kwh decimal(10,3), reading_date date"
)


def steps_of(rows):
    """Per meter: (previous time, time, import, export) of each reading but the first, with unknown steps as 0."""
    series = defaultdict(list)
    for m, t, i, e, _ in sorted(rows, key=lambda r: r[:2]):
        series[m].append((t, i, e))
    step = lambda a, b: Fraction(0) if None in (a, b) else Fraction(b - a)
    return {m: [(a[0], b[0], step(a[1], b[1]), step(a[2], b[2])) for a, b in zip(s, s[1:])] for m, s in series.items()}


def grid_imports(steps, cap):
    balance, out = Fraction(0), []
    for _, _, i, e in steps:
        out.append(max(i - balance * D, 0) if i > 0 else Fraction(0))
        balance = min(balance + e * C, cap) if e > 0 else max(balance - max(i, 0) / D, 0)
    return out


def test_recommended_size_equals_a_sweep_over_all_sizes(spark):
    rows = make_readings(random.Random(3), meters=3, n=120)
    rows += [("one reading", *rows[0][1:]), *(("never exports", r[1], r[2], rows[0][3], r[4]) for r in rows[:40])]
    readings = spark.createDataFrame(rows, SCHEMA)
    for share, largest in [("0.9", "15.0"), ("0.5", "2.0"), ("1", "0.1"), ("0.9", "0.0")]:
        got = {r[0]: tuple(r[1:]) for r in battery_choice.battery_sizing(readings, share, largest).collect()}
        want = {"one reading": (0, 0, 0)}
        for m, steps in steps_of(rows).items():
            sizes = [Fraction(k, 10) for k in range(int(float(largest) * 10) + 1)]
            saved = [sum((max(s[2], 0) for s in steps), Fraction(0)) - sum(grid_imports(steps, c)) for c in sizes]
            best = next(k for k, s in enumerate(saved) if s >= Fraction(share) * saved[-1])
            want[m] = (r3(sizes[best]), r3(saved[best]), r3(saved[-1]))
        assert got == want
        assert want["never exports"] == (0, 0, 0)
    assert battery_choice.battery_sizing(readings.limit(0)).count() == 0
    with pytest.raises(ValueError):
        battery_choice.battery_sizing(readings, largest="1.25")


def test_peaks_equal_a_plain_spread_over_quarter_hours(spark):
    rows = make_readings(random.Random(4), meters=2, n=80)
    readings = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r[:3]): (r.peak_w, r.battery_peak_w) for r in battery_choice.battery_peak_whatif(readings, default_scenarios(spark)).collect()}
    want = {}
    for m, steps in steps_of(rows).items():
        for size in ("2.7", "15.0"):
            slots = defaultdict(lambda: [Fraction(0), Fraction(0)])
            for (start, end, i, _), left in zip(steps, grid_imports(steps, Fraction(size))):
                slot = start.replace(minute=start.minute // 15 * 15, second=0)
                while slot < end:
                    after = slot + dt.timedelta(minutes=15)
                    part = Fraction((min(end, after) - max(start, slot)).total_seconds()) / Fraction((end - start).total_seconds())
                    slots[slot][0] += max(i, 0) * part
                    slots[slot][1] += left * part
                    slot = after
            for slot, powers in slots.items():
                local = slot.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Brussels"))
                key = (m, local.date().replace(day=1), size)
                want[key] = [max(a, b) for a, b in zip(want.get(key, (0, 0)), powers)]
    for (m, month, size), powers in want.items():
        found = next(v for k, v in got.items() if k[:2] == (m, month) and str(k[2]) == size)
        assert found == pytest.approx([float(p * 4000) for p in powers], abs=0.0011)
    assert len({k[:2] for k in got}) * 6 == len(got) and {k[:2] for k in got} == {k[:2] for k in want}


def test_peak_case_by_case(spark):
    """1.2 kWh in five minutes, all of it from a battery that 2 kWh had charged; nothing from a single reading."""
    readings = counters(spark, [100, 100, 101.2], [50, 52, 52])
    rows = battery_choice.battery_peak_whatif(readings).collect()
    assert len(rows) == 6 and {(r.peak_w, r.battery_peak_w) for r in rows} == {(4800.0, 0.0)}
    assert battery_choice.battery_peak_whatif(counters(spark, [1], [1])).count() == 0

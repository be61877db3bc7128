"""Fleet-wide figures: silent meters over time, and percentiles from stored sketches."""

from __future__ import annotations

import datetime as dt

import pytest
from test_reports import power

from conftest import data_dir
from meterlake import jobs
from meterlake.operators import approx
from meterlake.operators.outages import fleet_outages


def test_silences_overlap(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 28, hour, minute)
    given = {"A": [at(8), at(8, 15), at(10), at(12)], "B": [at(8), at(9), at(10)], "C": [at(11, 50), at(12)], "D": [at(10)]}
    rows = power(spark, *((m, str(t), None) for m, times in given.items() for t in times))
    assert [tuple(r) for r in fleet_outages(rows).orderBy("since").collect()] == [
        (at(8), 1, 2),  # B; A follows a quarter of an hour later
        (at(8, 15), 2, 2),
        (at(10), 3, 3),  # A is silent again, B and D for good
        (at(11, 50), 3, 4),
        (at(12), 2, 4),
    ]
    assert fleet_outages(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silent_meters_equal_a_count_at_every_moment(spark, folder):
    table = jobs.readings(spark, data_dir(folder))
    times = {m: sorted(set(g)) for m, g in table.select("meter_id", "timestamp").toPandas().groupby("meter_id")["timestamp"]}
    newest, least = max(t[-1] for t in times.values()), dt.timedelta(seconds=900)
    silences = [(a, b) for t in times.values() for a, b in zip(t, [*t[1:], None]) if (b or newest) - a > least]
    want, before = [], (0, 0)
    for moment in sorted({t[0] for t in times.values()} | {t for silence in silences for t in silence if t}):
        counts = sum(a <= moment and (b is None or moment < b) for a, b in silences), sum(t[0] <= moment for t in times.values())
        if counts != before:
            want.append((moment, *counts))
        before = counts
    assert want and [tuple(r) for r in jobs.fleet_outages(spark, data_dir(folder)).orderBy("since").collect()] == want


def test_any_range_is_answered_from_day_sketches(spark):
    table = jobs.readings(spark, data_dir("sf0.1"))
    sketches = approx.power_sketches(table).checkpoint()
    rows = table.select("meter_id", "reading_date", "active_power_w").toPandas().dropna()
    for first, last in [(dt.date(2025, 11, 1), dt.date(2026, 12, 31)), (dt.date(2026, 1, 10), dt.date(2026, 1, 19)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]:
        inside = rows[(rows["reading_date"] >= first) & (rows["reading_date"] <= last)]
        values = {m: g.astype(float) for m, g in inside.groupby("meter_id")["active_power_w"]}
        got = approx.power_quantiles_by_range(sketches, first, last).collect()
        assert {r.meter_id: r.n for r in got} == {m: len(g) for m, g in values.items()}
        for r in got:
            known = values[r.meter_id]
            for value, rank in ((r.p05_w, 0.05), (r.p50_w, 0.5), (r.p95_w, 0.95)):
                slack = 0.02 * len(known) + 1  # twice the usual bound, which a sketch may pass by chance
                assert (known < float(value)).sum() - slack <= rank * len(known) <= (known <= float(value)).sum() + slack

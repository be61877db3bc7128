"""Thinned power curves: hand-worked rows, and the extremes of whole tables."""

from __future__ import annotations

import pytest
from test_reports import power

from conftest import data_dir
from meterlake import jobs
from meterlake.operators.thinning import power_curve_thinned


def test_a_column_keeps_its_ends_and_extremes(spark):
    day = "2026-03-29 0"
    given = [("0:00", "5"), ("0:10", "9"), ("0:20", "1"), ("0:30", "9"), ("0:40", None), ("0:50", "3"), ("0:55", "4"), ("1:00", "2")]
    got = power_curve_thinned(power(spark, *(("A", f"{day}{t}:00", w) for t, w in given)), column_hours=1).orderBy("timestamp").collect()
    assert [(f"{r.timestamp:%H:%M}", f"{r.local_time:%H:%M}", int(r.active_power_w)) for r in got] == [
        ("00:00", "01:00", 5), ("00:10", "01:10", 9), ("00:20", "01:20", 1), ("00:55", "01:55", 4), ("01:00", "03:00", 2),
    ]
    assert power_curve_thinned(power(spark, ("A", f"{day}0:00:00", None))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thinned_curves_equal_a_plain_version(spark, folder):
    rows = jobs.readings(spark, data_dir(folder)).select("meter_id", "timestamp", "active_power_w").toPandas().dropna().sort_values("timestamp", kind="stable")
    want = set()
    for (meter, _), column in rows.groupby(["meter_id", rows["timestamp"].dt.floor("6h")]):
        points = list(zip(column["timestamp"], column["active_power_w"]))
        chosen = points[0], points[-1], min(points, key=lambda p: p[1]), max(points, key=lambda p: p[1])
        want |= {(meter, *p) for p in chosen}
    got = [(r.meter_id, r.timestamp, r.active_power_w) for r in jobs.power_curve_thinned(spark, data_dir(folder)).collect()]
    assert len(got) == len(want) < len(rows) / 2 and set(got) == want

"""Spans of steady daily import, against a search over every division."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from meterlake.operators.change_points import load_change_points, span_starts


def cheapest(x, penalty, least):
    n = len(x)
    per_span = penalty * (np.diff(x) ** 2).sum() / 2 / max(n - 1, 1) * np.log(n)
    found = []
    for spans in range(1, max(n // least, 1) + 1):
        for cuts in combinations(range(1, n), spans - 1):
            edges = [0, *cuts, n]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            if spans == 1 or min(map(len, parts)) >= least:
                found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + spans * per_span, edges[:-1]))
    return min(found, key=lambda f: f[0])[1]


def test_spans_equal_a_search_over_every_division():
    rng = np.random.default_rng(1)
    for n, least in [(1, 7), (13, 7), (14, 7), (24, 7), (14, 3), (18, 4)]:
        for jump in (0, 1, 5):
            x = rng.normal(10, 1, n) + jump * (np.arange(n) >= n // 2)
            assert span_starts(x, least=least) == cheapest(x, 3.0, least)
            assert span_starts(x * 1000, least=least) == span_starts(x, least=least)


def test_a_level_series_is_one_span():
    assert span_starts(np.full(100, 0.1)) == [0]
    assert span_starts(np.zeros(100)) == [0]
    assert span_starts(np.repeat([1.0, 5.0], 7)) == [0, 7]


def test_planted_change_is_found_and_incomplete_days_are_left_out(spark):
    rng, start = random.Random(2), dt.datetime(2026, 1, 9, 23)
    rows, total, t = [], Decimal(0), start
    for hour in range(40 * 24 + 1):
        rows.append(("A", t, total, None, t.date()))
        total += Decimal(rng.randint(400, 600) if hour < 25 * 24 else rng.randint(100, 200)) / 1000
        t += dt.timedelta(hours=1)
    rows += [("half a day", r[1], r[2], None, r[4]) for r in rows[:12]]
    schema = "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), total_power_export_kwh decimal(10,3), reading_date date"
    got = load_change_points(spark.createDataFrame(rows, schema)).orderBy("start_date").collect()
    day = dt.date(2026, 1, 10)
    assert [tuple(r[:4]) for r in got] == [("A", day, day + dt.timedelta(24), 25), ("A", day + dt.timedelta(25), day + dt.timedelta(39), 15)]
    assert got[0].mean_kwh == pytest.approx(12, rel=0.05) and got[1].mean_kwh == pytest.approx(3.6, rel=0.05)

"""Lasting changes in how much a household takes from the grid each day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import local_date
from meterlake.operators.energy import quarter_hour_energy

SLOTS_A_DAY = 96
EQUAL = 1e-10  # of all variation: costs closer than this are the same but for rounding


def span_starts(values: np.ndarray, penalty: float = 3.0, least: int = 7) -> list[int]:
    """Where the spans of the cheapest division of a series start.

    A division costs the squared differences between each value and its span's
    mean, and per span ``penalty * v * ln(n)``, where ``v`` is half the mean
    squared difference between neighbours.  Every span has ``least`` values or
    more.  Of equal costs, fewer spans win.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    # Relative to the largest value, so that no unit and no rounding of a sum matters.
    x = np.round(values / max(np.abs(values).max(), 1e-300), 12)
    x = x - x.mean()
    per_span = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    best, spans, opened = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = best[start] + np.maximum(spread, 0) + per_span
        cheapest = np.flatnonzero(cost <= cost.min() + EQUAL * squares[-1])
        opened[end] = chosen = cheapest[spans[cheapest].argmin()]
        best[end], spans[end] = cost[chosen], spans[chosen] + 1
    starts = [int(opened[n])]
    while starts[-1]:
        starts.append(int(opened[starts[-1]]))
    return starts[::-1]


def daily_import(readings: DataFrame) -> DataFrame:
    """Each meter's import on the local days whose quarter hours are all known, as ``meter_id, day, kwh``."""
    days = quarter_hour_energy(readings).groupBy("meter_id", local_date("slot_start", "fixed").alias("day"))
    return days.agg(F.count("import_kwh").alias("known"), F.sum("import_kwh").alias("kwh")).where(F.col("known") == SLOTS_A_DAY).drop("known")


def load_change_points(readings: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Spans of days over which a meter's daily import keeps one level, with their first and last day and mean.

    Days that are not wholly covered are left out, and a meter without any other
    has no row.  A group holds one value per day of a meter's history.
    """

    def spans(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        starts = span_starts(days["kwh"].to_numpy(), penalty)
        parts = [days.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(days)])]
        return pd.DataFrame([(p["meter_id"].iat[0], p["day"].iat[0], p["day"].iat[-1], len(p), p["kwh"].mean()) for p in parts])

    return daily_import(readings).groupBy("meter_id").applyInPandas(spans, "meter_id string, start_date date, end_date date, days long, mean_kwh double")

"""Jobs that keep the readings table, and approximate fleet figures, on rows worked out by hand.

All payloads and responses are made up.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from test_ingest import METER, payload
from test_reports import power

from meterlake import jobs
from meterlake.operators import approx, daily
from meterlake.schemas import READING_SCHEMA
from meterlake.session import new_work_dir
from meterlake.sources import tables
from meterlake.sources.snapshots import read_landed_json

T = dt.datetime


def stored(spark, *rows):
    """A readings table with (meter, UTC time, watts), and its path."""
    return tables.create_copy(spark, power(spark, *rows), new_work_dir(spark, "readings"), READING_SCHEMA, "reading_date")


def watts(spark, path):
    return {(r.meter_id, r.timestamp): r.active_power_w for r in tables.read_table(spark, path, READING_SCHEMA).collect()}


def test_landed_files_replace_whole_readings_and_quarantine_the_rest(spark, tmp_path):
    records = [
        {"seq": 3, "captured_at": "2026-03-26T18:30:00.900000Z", "payload": payload(active_power_w=3), "new_key": [1]},
        {"payload": payload(active_power_w=1), "captured_at": "2026-03-26T18:30:00.100000Z", "seq": 1},
        {"seq": 2, "captured_at": "2026-03-26T18:30:01Z", "payload": '{"unique_id":\n "é' },
        {"seq": 4, "captured_at": "2026-03-26T18:30:02Z", "payload": payload(gas_timestamp=0)},
        {"seq": 5, "captured_at": "2026-03-27T00:00:00Z", "payload": payload(active_power_w=5)},
    ]
    for name, part in (("b.json", records[:2]), ("a.json", records[2:])):
        (tmp_path / name).write_text("".join(json.dumps(r) + "\n" for r in part))
    meter = METER.upper()
    path, rejects = stored(spark, (meter, "2026-03-26 18:30:00", "99"), ("B", "2026-03-26 18:30:00", "7")), new_work_dir(spark, "rejects")
    want = {(meter, T(2026, 3, 26, 18, 30)): 3, (meter, T(2026, 3, 27)): 5, ("B", T(2026, 3, 26, 18, 30)): 7}
    for _ in range(2):
        jobs.ingest_snapshots(spark, read_landed_json(spark, str(tmp_path)), path, rejects)
        assert watts(spark, path) == want
    found = {tuple(r) for r in spark.read.parquet(rejects).select("seq", "meter_id", "reason", "payload").collect()}
    assert found == {(2, None, "bad_json", records[2]["payload"]), (4, meter, "bad_time:gas_timestamp", records[3]["payload"])}


def test_day_report_of_the_last_day(spark):
    rows = power(spark, ("A", "2026-03-27 22:59:59", "900"), ("A", "2026-03-27 23:00:00", "-2.5"), ("A", "2026-03-28 09:00:00", "1234.5"), ("B", "2026-03-27 12:00:00", "1"))
    report, curve = daily.day_report(rows)
    assert [tuple(r) for r in report.collect()] == [("A", "28/03/2026", "1235 W", "1235 W", "-2 W", None, None, 2)]
    assert [r.active_power_w for r in curve.orderBy("timestamp").collect()] == [Decimal("-2.5"), Decimal("1234.5")]


def test_approximate_fleet_figures_stay_near_the_exact_ones(spark):
    start = T(2026, 3, 1, 12)
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("m"), F.col("id") % 3000)).alias("meter_id"),  # one meter has two thirds
        F.timestamp_add("DAY", (F.col("id") % 2).cast("int"), F.lit(start).cast("timestamp_ntz")).alias("timestamp"),
        F.when(F.col("id") % 10 > 0, F.col("id") * 7919 % 60_000).alias("active_power_w"),
    )
    rows = tables.conform(rows.withColumn("reading_date", F.to_date("timestamp")), READING_SCHEMA)
    exact = rows.toPandas()

    def near(value, values, share):
        """Whether the value's rank lies within 1% of the wanted one."""
        slack = max(1, len(values) / 100)
        return (values < value).sum() - slack <= share * len(values) <= (values <= value).sum() + slack

    known = {m: g.astype(float) for m, g in exact.dropna(subset=["active_power_w"]).groupby("meter_id")["active_power_w"]}
    quantiles = approx.power_quantiles_approx(rows).collect()
    assert {r.meter_id: r.n for r in quantiles} == {m: len(g) for m, g in known.items()}
    for r in quantiles:
        assert all(near(float(v), known[r.meter_id], q) for v, q in ((r.p05_w, 0.05), (r.p50_w, 0.5), (r.p95_w, 0.95)))
    for r in approx.active_meters_approx(rows).collect():
        day = exact[exact["reading_date"] == r.reading_date]
        assert r.readings == len(day) and abs(r.meters - day["meter_id"].nunique()) <= 0.05 * day["meter_id"].nunique()
    for r in approx.daily_peak_quantiles_approx(rows).collect():
        peaks = exact[exact["reading_date"] == r.local_date].dropna(subset=["active_power_w"]).groupby("meter_id")["active_power_w"].max().astype(float)
        assert r.meters == len(peaks) and near(float(r.median_peak_w), peaks, 0.5) and near(float(r.p95_peak_w), peaks, 0.95)

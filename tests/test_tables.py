"""Keyed replace on partitioned Parquet: whole rows, untouched partitions, replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from meterlake.schemas import READING_SCHEMA
from meterlake.sources import tables


def reading(spark, rows):
    df = spark.createDataFrame(
        [(m, t, Decimal(p), Decimal(i)) for m, t, p, i in rows],
        "meter_id string, timestamp timestamp_ntz, active_power_w decimal(10,3), total_power_import_kwh decimal(10,3)",
    )
    return tables.conform(df.withColumn("reading_date", F.to_date("timestamp")), READING_SCHEMA)


def test_keyed_replace_is_whole_row_and_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="meterlake-test-"), "readings")
    t1, t2, t3 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 11), dt.datetime(2026, 1, 5, 9)
    tables.create_copy(
        spark,
        reading(spark, [("A", t1, "1", "10"), ("A", t2, "2", "11"), ("B", t3, "3", "12")]),
        path,
        READING_SCHEMA,
        "reading_date",
    )
    batch = reading(spark, [("A", t2, "20", "11")]).withColumn("total_power_import_kwh", F.lit(None))
    batch = batch.withColumn("new_row", F.lit(1))
    for _ in range(2):
        tables.keyed_replace(spark, path, batch.drop("new_row"))
        got = {(r.meter_id, r.timestamp): r for r in tables.read_table(spark, path, READING_SCHEMA).collect()}
        assert len(got) == 3
        assert got[("A", t2)].active_power_w == Decimal("20.000")
        assert got[("A", t2)].total_power_import_kwh is None
        assert got[("A", t1)].active_power_w == Decimal("1.000")
        assert got[("B", t3)].total_power_import_kwh == Decimal("12.000")


def test_new_table_scans_empty_and_typed(spark):
    base = tempfile.mkdtemp(prefix="meterlake-test-")
    df = tables.table_scan(spark, os.path.join(base, "r"), os.path.join(base, "w"))
    assert df.count() == 0
    assert df.columns == tables.DASHBOARD_COLUMNS


def test_merge_shuffles_stored_rows_once(spark):
    day = dt.datetime(2026, 1, 1)
    old = reading(spark, [("A", day, "1", "10"), ("A", day, "1", "10"), ("B", day, "2", "11")])
    merged = tables._merged(old, reading(spark, [("B", day, "3", "12")]), tables.READINGS[1], "reading_date")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.meter_id, r.active_power_w) for r in merged.collect()) == [("A", 1), ("A", 1), ("B", 3)]

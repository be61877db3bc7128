"""Scalar helpers: packed device times, report labels, exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterlake.functions import format as fmt
from meterlake.functions.numeric import round_div_half_away
from meterlake.functions.time import decode_packed_time, local_date


def test_packed_times(spark):
    vals = [260326193000, 90101080500, 0, 261326193000, 260230120000, 260326196000, None]
    df = spark.createDataFrame([(v,) for v in vals], "p bigint")
    got = [r[0] for r in df.select(decode_packed_time("p")).collect()]
    assert got[0] == dt.datetime(2026, 3, 26, 19, 30)
    # Year is always 2000 + YY; a lost leading zero shifts nothing else.
    assert got[1] == dt.datetime(2009, 1, 1, 8, 5)
    assert got[2:] == [None, None, None, None, None]


def test_labels(spark):
    df = spark.createDataFrame(
        [(Decimal("-2.5"), Decimal("1234.5"), Decimal("2.7"), Decimal("10.0"), dt.date(2026, 3, 28))],
        "w decimal(10,3), e decimal(10,3), s decimal(5,1), s2 decimal(5,1), d date",
    )
    r = df.select(
        fmt.watts_label(F.col("w")),
        fmt.energy_label(F.col("e")),
        fmt.size_label(F.col("s")),
        fmt.size_label(F.col("s2")),
        fmt.date_label(F.col("d")),
    ).first()
    assert tuple(r) == ("-2 W", "1234.50 kWh", "2.7 kWh", "10 kWh", "28/03/2026")


def test_round_half_away(spark):
    df = spark.createDataFrame([(n,) for n in [5, -5, 4, -4, 15, -15, 0]], "n bigint")
    got = [r[0] for r in df.select(round_div_half_away(F.col("n"), 10)).collect()]
    assert got == [1, -1, 0, 0, 2, -2, 0]


def test_fixed_and_zone_days(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 22, 30),), (dt.datetime(2026, 7, 1, 23, 0),)], "t timestamp_ntz")
    fixed = [r[0] for r in df.select(local_date("t", "fixed")).collect()]
    zone = [r[0] for r in df.select(local_date("t", "zone")).collect()]
    assert fixed == [dt.date(2026, 7, 1), dt.date(2026, 7, 2)]
    assert zone == [dt.date(2026, 7, 2), dt.date(2026, 7, 2)]


def test_results_do_not_depend_on_session_zone(spark):
    from meterlake.operators.counters import reading_gaps

    rows = [("M", dt.datetime(2026, 3, 29, 0, 59)), ("M", dt.datetime(2026, 3, 29, 1, 0, 30)), ("M", dt.datetime(2026, 3, 29, 3, 1))]
    df = spark.createDataFrame(rows, "meter_id string, timestamp timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
        got = sorted((r.gap_start, r.gap_seconds) for r in reading_gaps(df, 60).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.datetime(2026, 3, 29, 0, 59), 90), (dt.datetime(2026, 3, 29, 1, 0, 30), 7230)]

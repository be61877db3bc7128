"""Snapshot validation, normalisation and dedupe on small hand-built rows.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from meterlake.operators import ingest
from meterlake.schemas import MEASURES_BEFORE_PEAK, SNAPSHOT_SCHEMA
from meterlake.sources.snapshots import snapshot_scan

METER = "5a51aa0000000000000000000001"


def payload(**over):
    p = {"wifi_ssid": "made-up", "unique_id": f"  {METER} ", "active_tariff": 2, "external": []}
    for i, m in enumerate(MEASURES_BEFORE_PEAK):
        p[m] = 100.5 + i
    p.update(
        montly_power_peak_w=1500.0,
        montly_power_peak_timestamp=260326193000,
        total_gas_m3=12.345,
        gas_timestamp=260326190000,
        extra_key="ignored",
    )
    for k, v in over.items():
        if v is ...:
            p.pop(k)
        else:
            p[k] = v
    return json.dumps(p)


def frame(spark, rows):
    t = dt.datetime(2026, 3, 26, 18, 30, 0, 250000)
    data = [(seq, t + dt.timedelta(seconds=s), text) for seq, s, text in rows]
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def test_reasons_follow_check_order(spark):
    rows = [
        (1, 0, payload()),
        (2, 1, payload()[:40]),
        (3, 2, "[1, 2]"),
        (4, 3, payload(unique_id="   ")),
        (5, 4, payload(unique_id=...)),
        (6, 5, payload(active_power_w=..., total_power_import_kwh=None)),
        (7, 6, payload(total_power_import_kwh=12345678.5)),
        (8, 7, payload(active_voltage_l1_v=1.2345)),
        (9, 8, payload(gas_timestamp=0)),
        (10, 9, payload(montly_power_peak_timestamp=261326193000)),
        (11, 10, payload(active_tariff="two")),
        (12, 11, payload(total_gas_m3=None)),
        (13, 12, payload(active_power_w="77")),
        (14, 13, payload(unique_id=123)),
        (15, 14, payload(unique_id={"id": METER})),
        (16, 15, payload(unique_id="\t")),
        (17, 16, payload() + " junk"),
        (18, 17, payload(active_current_a=1.00000000001)),
        (19, 18, payload(active_tariff="2")),
        (20, 19, payload() + "," + payload()),
        (21, 20, " \n" + payload() + "\n"),
    ]
    got = {r.seq: (r.accepted, r.reason, r.meter_id) for r in ingest.reading_validate(frame(spark, rows)).collect()}
    assert got[1] == (True, None, METER.upper())
    assert got[2] == (False, "bad_json", None)
    assert got[3] == (False, "bad_json", None)
    assert got[4] == (False, "missing_meter_id", None)
    assert got[5] == (False, "missing_meter_id", None)
    # Both are missing; the first in table order wins.
    assert got[6][1] == "missing:total_power_import_kwh"
    assert got[7][1] == "unfit:total_power_import_kwh"
    assert got[8][1] == "unfit:active_voltage_l1_v"
    assert got[9][1] == "bad_time:gas_timestamp"
    assert got[10][1] == "bad_time:montly_power_peak_timestamp"
    assert got[11][1] == "unfit:active_tariff"
    assert got[12][1] == "missing:total_gas_m3"
    assert got[13] == (False, "unfit:active_power_w", METER.upper())
    assert got[14][1] == got[15][1] == got[16][1] == "missing_meter_id"
    assert got[17][1] == got[20][1] == "bad_json"
    assert got[18][1] == "unfit:active_current_a"
    assert got[19][1] == "unfit:active_tariff"
    assert got[21][0]


def test_normalize_renames_decodes_and_cuts_seconds(spark):
    r = ingest.reading_normalize(frame(spark, [(1, 0, payload())])).collect()[0]
    assert r.meter_id == METER.upper()
    assert r.timestamp == dt.datetime(2026, 3, 26, 18, 30, 0)
    assert r.reading_date == dt.date(2026, 3, 26)
    assert r.monthly_power_peak_timestamp == dt.datetime(2026, 3, 26, 19, 30, 0)
    assert r.gas_timestamp == dt.datetime(2026, 3, 26, 19, 0, 0)
    assert r.monthly_power_peak_w == Decimal("1500.000")
    assert r.active_tariff == 2


def test_scan_keeps_payload_names_and_unknown_keys_drop(spark):
    df = snapshot_scan(frame(spark, [(1, 0, payload()), (2, 1, "not json")]))
    assert "montly_power_peak_w" in df.columns and "extra_key" not in df.columns
    rows = {r.seq: r for r in df.collect()}
    assert rows[1].parsed and rows[1].unique_id == f"  {METER} "
    assert not rows[2].parsed and rows[2].active_power_w is None


def test_dedupe_keeps_largest_seq_per_meter_second(spark):
    rows = [
        (5, 0, payload(active_power_w=1.0)),
        (9, 0, payload(active_power_w=2.0, unique_id=METER.lower())),
        (7, 0, payload(active_power_w=3.0)),
        (8, 0, "broken {"),
        (3, 2, payload(active_power_w=4.0)),
    ]
    got = sorted((r.seq, r.active_power_w) for r in ingest.snapshot_dedupe(frame(spark, rows)).collect())
    assert got == [(3, Decimal("4.000")), (9, Decimal("2.000"))]
    conflicts = ingest.conflicting_snapshots(frame(spark, rows)).collect()
    assert [(c.snapshots, c.versions, c.winning_seq) for c in conflicts] == [(3, 3, 9)]


def test_duplicates_and_late_arrivals(spark):
    p = payload()
    rows = [(1, 10, p), (2, 10, p), (3, 0, payload()), (4, 20, p)]
    dup = ingest.duplicate_snapshots(frame(spark, rows)).collect()
    assert [(d.first_seq, d.last_seq, d.copies) for d in dup] == [(1, 2, 2)]
    late = ingest.late_snapshots(frame(spark, rows)).collect()
    assert [(r.seq, r.lateness_seconds) for r in late] == [(3, 10)]


def test_staged_snapshots_keep_only_rejected_payloads(spark):
    rows = [(1, dt.datetime(2026, 3, 26, 18), payload()), (2, dt.datetime(2026, 3, 26, 19), "no object")]  # made up
    kept = ingest.staged(ingest.validated(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)))
    assert {r.seq: r.payload for r in kept.collect()} == {1: None, 2: "no object"}


def test_checks_are_short_enough_for_the_jvm_to_compile(spark, capsys):
    rows = frame(spark, [(1, 0, payload())])
    for checked in (snapshot_scan(rows), ingest.validated(rows)):
        checked.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods

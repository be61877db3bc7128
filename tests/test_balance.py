"""The parallel bounded balance against a plain sequential fold in exact fractions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from meterlake.plans import incremental, whatif
from meterlake.schemas import default_scenarios

SIZES = [Fraction(s) for s in ["2.7", "5.0", "5.4", "8.1", "10.0", "15.0"]]
C, D = Fraction(90, 100), Fraction(89, 100)


def brute(steps, cap):
    b = Fraction(0)
    gi = ge = Fraction(0)
    for i, e in steps:
        i, e = i or 0, e or 0
        nb = b
        if e > 0:
            nb = min(b + e * C, cap)
            ge += max(e - (cap - b) / C, 0)
        if i > 0:
            gi += max(i - b * D, 0)
            if not e > 0:
                nb = max(b - i / D, 0)
        b = nb
    return gi, ge


def r3(x: Fraction) -> Decimal:
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def make_readings(rng, meters=3, n=400):
    rows = []
    for m in range(meters):
        imp, exp = Decimal("1000.000"), Decimal("500.000")
        t = dt.datetime(2026, 3, 1)
        for k in range(n):
            t += dt.timedelta(minutes=rng.choice([5, 5, 5, 60, 1440]))
            imp += Decimal(rng.randint(0, 900)) / 1000
            exp += Decimal(rng.choice([0, 0, rng.randint(0, 2500)])) / 1000
            if rng.random() < 0.01:
                imp = Decimal("0.500")
            ii = None if rng.random() < 0.02 else imp
            ee = None if rng.random() < 0.02 else exp
            rows.append((f"M{m}", t, ii, ee, t.date()))
    return rows


def test_totals_match_sequential_fold(spark):
    rng = random.Random(7)
    rows = make_readings(rng)
    df = spark.createDataFrame(
        rows,
        "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), "
        "total_power_export_kwh decimal(10,3), reading_date date",
    )
    got = {(r.meter_id, r.battery_size_kwh): r for r in whatif.scenario_totals(df, default_scenarios(spark)).collect()}
    by_meter = {}
    for m, t, i, e, _ in rows:
        by_meter.setdefault(m, []).append((t, i, e))
    for m, series in by_meter.items():
        series.sort()
        steps = []
        prev = None
        for t, i, e in series:
            before = prev or (None, None)
            steps.append(tuple(None if None in pair else Fraction(pair[0] - pair[1]) for pair in zip((i, e), before)))
            prev = (i, e)
        ti = sum((s[0] for s in steps if s[0] is not None), Fraction(0))
        te = sum((s[1] for s in steps if s[1] is not None), Fraction(0))
        for size in SIZES:
            gi, ge = brute(steps, size)
            r = got[(m, Decimal(str(float(size))).quantize(Decimal("0.1")))]
            assert r.total_import_kwh == r3(ti)
            assert r.total_export_kwh == r3(te)
            assert r.grid_import_kwh == r3(gi)
            assert r.grid_export_kwh == r3(ge)
            assert r.import_saved_kwh == r3(ti - gi)
            assert r.export_avoided_kwh == r3(te - ge)


def test_balance_stays_within_capacity_and_chunking_does_not_matter(spark):
    from meterlake.operators import balance
    from meterlake.operators.counters import counter_deltas

    rows = make_readings(random.Random(11), meters=2, n=300)
    df = spark.createDataFrame(
        rows,
        "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), "
        "total_power_export_kwh decimal(10,3), reading_date date",
    )
    iv = counter_deltas(df)
    scen = default_scenarios(spark)
    a = balance.bounded_balance(iv, scen, chunk_rows=7, fanout=3, levels=2)
    b = balance.bounded_balance(iv, scen, chunk_rows=1000)
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb
    assert all(Decimal(0) <= r.battery_kwh <= r.battery_size_kwh for r in a.collect())


def same_rows(a, b):
    columns = sorted(a.columns)
    return sorted(map(str, a.select(columns).collect())) == sorted(map(str, b.select(columns).collect()))


def test_resumed_nights_equal_full_runs_after_late_and_corrected_readings(spark):
    """Some readings arrive only after later ones have been applied, and some are replaced."""
    rng = random.Random(5)
    schema = (
        "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), "
        "total_power_export_kwh decimal(10,3), reading_date date"
    )
    rows = make_readings(rng, meters=3, n=150)
    late = [r for r in rows if rng.random() < 0.1] + [r for r in rows if r[0] == "M2"]
    wrong = [r for r in rows if r not in late and rng.random() < 0.05]
    first = [(*r[:2], Decimal(1), Decimal(2), r[4]) if r in wrong else r for r in rows if r not in late]
    saved = incremental.night_states(spark.createDataFrame(first, schema))
    changed = spark.createDataFrame([r[:2] for r in late + wrong], "meter_id string, timestamp timestamp_ntz")
    full = spark.createDataFrame(rows, schema)
    states = incremental.night_states(full, saved, changed)
    assert same_rows(incremental.totals_on(states), whatif.scenario_totals(full, default_scenarios(spark)))
    assert same_rows(states, incremental.night_states(full))

    nights = incremental.totals_of_every_night(states)
    dates = [r.date for r in nights.select("date").distinct().orderBy("date").collect()]
    assert dates == [dates[0] + dt.timedelta(days=k) for k in range(len(dates))]
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        seen = [r for r in rows if r[1] < dt.datetime.combine(date, dt.time(23, 15))]
        want = whatif.scenario_totals(spark.createDataFrame(seen, schema), default_scenarios(spark))
        assert same_rows(nights.where(F.col("date") == F.lit(date)).drop("date"), want)


def counters(spark, imports, exports):
    """One meter's readings five minutes apart, from its counter values."""
    t = dt.datetime(2026, 3, 1)
    rows = [
        ("M", t + k * dt.timedelta(minutes=5), *(None if v is None else Decimal(str(v)) for v in pair), t.date())
        for k, pair in enumerate(zip(imports, exports))
    ]
    return spark.createDataFrame(
        rows,
        "meter_id string, timestamp timestamp_ntz, total_power_import_kwh decimal(10,3), "
        "total_power_export_kwh decimal(10,3), reading_date date",
    )


IMPORTS = [100, 100.5, 100.5, 100.5, 101.39, 101.39, 101.89, 103.89]
EXPORTS = [200, 200, 202, 204, 204, 204, 204.1, 204.1]


def test_balance_case_by_case(spark):
    got = whatif.bounded_balance(counters(spark, IMPORTS, EXPORTS), default_scenarios(spark)).where("battery_size_kwh = 2.7")
    rows = [tuple(map(float, r)) for r in got.orderBy("timestamp").select("battery_kwh", "grid_import_kwh", "grid_export_kwh").collect()]
    assert rows == [
        (0, 0, 0),  # the first reading moves nothing
        (0, 0.5, 0),  # demand while empty
        (1.8, 0, 0),  # charge
        (2.7, 0, 1.0),  # overflow
        (1.7, 0, 0),  # discharge
        (1.7, 0, 0),  # idle
        (1.79, 0, 0),  # both rise
        (0, 0.407, 0),  # runs empty
    ]


def totals(spark, imports, exports):
    columns = ["total_import_kwh", "total_export_kwh", "grid_import_kwh", "grid_export_kwh", "import_saved_kwh", "export_avoided_kwh"]
    got = whatif.scenario_totals(counters(spark, imports, exports), default_scenarios(spark)).collect()
    return {float(r.battery_size_kwh): tuple(float(r[c]) for c in columns) for r in got}


def test_totals_case_by_case(spark):
    usual = totals(spark, IMPORTS, EXPORTS)
    assert usual.pop(2.7) == (3.89, 4.1, 0.907, 1.0, 2.983, 3.1)
    assert set(usual.values()) == {(3.89, 4.1, 0.5, 0.0, 3.39, 4.1)} and len(usual) == 5
    for imports, exports, want in [
        ([100, 101, 0, 0.5], [7] * 4, (-99.5, 0, 1.5, 0, -101.0, 0)),  # a reset
        ([100, None, 102, 103], [7] * 4, (1.0, 0, 1.0, 0, 0, 0)),  # no value is skipped over
        ([0, 0, 1], [0, 0.5, 0.5], (1.0, 0.5, 0.6, 0, 0.401, 0.5)),  # rounding ties
        ([100], [200], (0, 0, 0, 0, 0, 0)),
        ([100, 101, 102], [200, None, 201], (2.0, 0, 2.0, 0, 0, 0)),  # each counter on its own
    ]:
        assert set(totals(spark, imports, exports).values()) == {want}
    assert totals(spark, [], []) == {}


def test_readings_are_not_shuffled_per_scenario(spark):
    """With broadcast joins off, no exchange carries readings together with a scenario."""
    from meterlake.operators import balance
    from meterlake.operators.counters import counter_deltas

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = balance.scenario_sums(counter_deltas(counters(spark, IMPORTS, EXPORTS)), default_scenarios(spark))
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            plan.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [part for part in text.getvalue().split("\n\n") if " Exchange" in part.split("\n")[0]]
    assert exchanges and not any("steps#" in part and "scenario_id#" in part for part in exchanges)

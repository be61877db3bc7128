"""Alerts for silent meters: right after every micro-batch, whatever arrives late."""

from __future__ import annotations

import datetime as dt
import json
import random

from meterlake.schemas import SNAPSHOT_SCHEMA
from meterlake.session import new_work_dir
from meterlake.streaming.silence import silent_meters, watch_silence
from meterlake.streaming.state_log import StateLog

NOON = dt.datetime(2026, 3, 1, 12)
LONG = dt.timedelta(seconds=900)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def expected(rows):
    times = {}
    for meter, t in rows:
        times.setdefault(meter, set()).add(t)
    present = max(t for _, t in rows)
    found = set()
    for meter, heard in times.items():
        heard = sorted(heard)
        found |= {(meter, a, b) for a, b in zip(heard, heard[1:]) if b - a > LONG}
        if present - heard[-1] > LONG:
            found.add((meter, heard[-1], None))
    return {f for f in found if f[0]}


def test_alerts_after_every_batch(spark):
    """Meters fall silent, return, and send lost snapshots late; every run resumes from its checkpoint."""
    a, b, c = ("AAAA000000000000000000000000", "BBBB000000000000000000000000", "CCCC000000000000000000000000")
    batches = [
        [(a, at(0)), (b, at(0)), (a, at(10)), (b, at(15))],
        [(a, at(20)), (None, at(31))],  # b is silent, though it sends nothing, and a snapshot without a meter sets the time
        [(b, at(60)), (a, at(35)), (c, at(-100))],  # b is back; c was heard long ago
        [(b, at(30)), (b, at(30)), (a, at(10)), (c, at(-120))],  # splits a silence; repeats change nothing
        [(b, at(45)), (a, at(50)), (a, at(58))],  # withdraws what is left of it
    ]
    rng = random.Random(6)
    batches += [[(rng.choice([a, b, c]), at(rng.randint(-200, 300))) for _ in range(8)] for _ in range(2)]
    landing, out, checkpoint = (new_work_dir(spark, name) for name in ("landing", "silence", "ckpt"))
    seen, raised = [], []
    for k, batch in enumerate(batches):
        # Payloads made up for this test: only the meter id matters.
        rows = [(100 * k + n, t, json.dumps({"unique_id": m} if m else {})) for n, (m, t) in enumerate(batch)]
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        watch_silence(spark, landing, out, checkpoint).awaitTermination()
        seen += batch
        assert {tuple(r) for r in silent_meters(spark, out).collect()} == expected(seen)
        raised.append(spark.read.parquet(f"{out}/alerts/batch_id={k}").collect())
    assert [(r.meter_id, r.silent_since, r.back_at) for r in raised[1]] == [(b, at(15), None)]


def test_state_log_reads_back_to_the_last_whole_batch(spark):
    log = StateLog(spark, new_work_dir(spark, "log"), "k long, v long", ["k"], fold=3)
    want = {}
    for n in range(8):
        assert {r.k: r.v for r in log.before(n).collect()} == want
        changed = {n % 4: n, 9: -n}
        for _ in range(2):  # the second time is a replay
            log.write(n, spark.createDataFrame(list(changed.items()), "k long, v long"))
        want |= changed
        assert {r.k: r.v for r in log.latest().collect()} == want
    assert spark.read.parquet(f"{log.path}/batch_id=6").count() == 5 and spark.read.parquet(f"{log.path}/batch_id=7").count() == 2

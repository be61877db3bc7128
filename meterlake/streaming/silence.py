"""Live alerts for meters that have stopped reporting.

What is kept per meter is when it was first and last heard and its silences so
far.  Between silences it is known to have reported often enough, so a late
sign of life matters only inside a silence, which it shortens, splits or ends,
or outside the known time.  The state therefore grows with the silences and not
with the snapshots, and no snapshot is ever too late.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.time import ntz_lit
from meterlake.operators.counters import micros_between, with_previous
from meterlake.operators.ingest import identified
from meterlake.schemas import SNAPSHOT_SCHEMA
from meterlake.session import shared_dir
from meterlake.streaming.live import read_landing, start_query
from meterlake.streaming.state_log import StateLog

HEARD = "meter_id string, first timestamp_ntz, last timestamp_ntz, silences array<struct<since:timestamp_ntz,until:timestamp_ntz>>"
ALERTS = "meter_id string, silent_since timestamp_ntz, back_at timestamp_ntz, withdrawn boolean"
CLOCK = "name string, present timestamp_ntz"


def heard_after(signs: DataFrame, before: DataFrame, min_silence_seconds: int) -> DataFrame:
    """The state of every meter in ``signs`` (``meter_id, timestamp``, each once) after them."""
    known = before.join(signs.select("meter_id").distinct(), "meter_id", "left_semi")
    since, until = F.col("silences.since"), F.col("silences.until")
    edges = known.withColumn("timestamp", F.explode(F.array_distinct(F.concat(F.array("first", "last"), since, until))))
    at = F.col("timestamp")
    # From such an edge to the next one the meter reported often enough.
    steady = ((at == F.col("first")) | F.array_contains(until, at)) & (at != F.col("last")) & ~F.array_contains(since, at)
    new = signs.join(known, "meter_id", "left").where(
        F.col("first").isNull() | (at < F.col("first")) | (at > F.col("last")) | F.exists("silences", lambda s: (s["since"] < at) & (at < s["until"]))
    )
    points = edges.select("meter_id", "timestamp", steady.alias("steady")).unionByName(new.select("meter_id", "timestamp", F.lit(False).alias("steady")))
    gaps = with_previous(points, ["steady"])
    silent = ~F.col("prev_steady") & (micros_between(F.col("prev_timestamp"), at) > min_silence_seconds * 1_000_000)
    silence = F.when(silent, F.struct(F.col("prev_timestamp").alias("since"), at.alias("until")))
    return gaps.groupBy("meter_id").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.array_sort(F.collect_list(silence)).alias("silences"))


def alerts_of(heard: DataFrame, silent_before: Column) -> DataFrame:
    """Every silence, with an open one for meters last heard before ``silent_before``."""
    still = F.when(F.col("last") < silent_before, F.array(F.struct(F.col("last").alias("since"), F.lit(None).cast("timestamp_ntz").alias("until"))))
    silences = F.concat("silences", F.coalesce(still, F.filter("silences", lambda s: F.lit(False))))
    return heard.select("meter_id", F.inline(silences)).toDF("meter_id", "silent_since", "back_at")


def _logs(spark: SparkSession, out: str) -> tuple[StateLog, StateLog, StateLog]:
    tables = {"heard": (HEARD, ["meter_id"]), "clock": (CLOCK, ["name"]), "alerts": (ALERTS, ["meter_id", "silent_since"])}
    return tuple(StateLog(spark, os.path.join(out, name), schema, key) for name, (schema, key) in tables.items())


def watch_silence(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    min_silence_seconds: int = 900,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise one alert per silence while snapshots land, and close it when the meter reports again.

    The present is the latest capture time of any snapshot read, so an alert is
    raised as soon as others have gone on for longer than ``min_silence_seconds``,
    even if the silent meter never returns.  ``out/alerts/batch_id=N`` holds
    the alerts that micro-batch N raised, changed, closed or withdrew; see
    :func:`silent_meters` for all that stand.
    """
    shared_dir(spark)
    heard, clock, alerts = _logs(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        signs = identified(batch).select("meter_id", F.col("captured_at").alias("timestamp")).distinct().checkpoint()
        earlier = clock.before(batch_id).agg(F.max("present")).first()[0]
        newest = signs.agg(F.max("timestamp")).first()[0]
        present = max((t for t in (earlier, newest) if t is not None), default=None)
        clock.write(batch_id, spark.createDataFrame([("present", present)], CLOCK))
        limits = [F.lit(None).cast("timestamp_ntz") if t is None else ntz_lit(t) - F.make_dt_interval(secs=F.lit(min_silence_seconds)) for t in (earlier, present)]

        before = heard.before(batch_id)
        heard.write(batch_id, heard_after(signs.where(F.col("meter_id").isNotNull()), before, min_silence_seconds))
        after = heard.before(batch_id + 1)
        # Only meters that were heard, or fell silent since the last micro-batch, can have other alerts than before.
        fallen = (F.col("last") < limits[1]) & F.coalesce(F.col("last") >= limits[0], F.lit(True))
        moved = after.where(fallen).select("meter_id").unionByName(signs.select("meter_id")).distinct()
        old, new = (
            alerts_of(rows.join(moved, "meter_id", "left_semi"), limit).withColumn("there", F.lit(True)) for rows, limit in zip((before, after), limits)
        )
        both = new.alias("new").join(old.alias("old"), ["meter_id", "silent_since"], "full")
        same = F.col("new.there").eqNullSafe(F.col("old.there")) & F.col("new.back_at").eqNullSafe(F.col("old.back_at"))
        alerts.write(batch_id, both.where(~same).select("meter_id", "silent_since", "new.back_at", F.col("new.there").isNull().alias("withdrawn")))

    return start_query(read_landing(spark, landing, SNAPSHOT_SCHEMA, files_per_batch), checkpoint, handle, "append", available_now)


def silent_meters(spark: SparkSession, out: str) -> DataFrame:
    """All alerts that stand: one row per meter and silence, ``back_at`` being NULL while it lasts."""
    return _logs(spark, out)[2].latest().where(~F.col("withdrawn")).drop("withdrawn")

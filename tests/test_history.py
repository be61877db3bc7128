"""Versions of readings: the table as known at any arrival equals an ingest up to it.  All payloads are made up."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterlake import jobs
from meterlake.operators import ingest
from meterlake.operators.history import readings_as_known, readings_upsert_history
from meterlake.schemas import READING_COLUMNS
from test_ingest import frame, payload


def test_versions_of_one_second(spark):
    first, second = payload(active_power_w=1), payload(active_power_w=2)
    rows = [(1, 0, first), (2, 0, first), (3, 0, second), (4, 0, "{"), (5, 0, first), (6, 1, second)]
    got = readings_upsert_history(frame(spark, rows)).orderBy("timestamp", "version")
    assert [tuple(r) for r in got.select("active_power_w", "version", "valid_from", "valid_to").collect()] == [
        (Decimal(1), 1, 1, 3),
        (Decimal(2), 2, 3, 5),
        (Decimal(1), 3, 5, None),
        (Decimal(2), 1, 6, None),
    ]
    assert readings_upsert_history(frame(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_as_known_equals_an_ingest_up_to_then(spark, folder):
    snapshots = jobs.snapshots(spark, data_dir(folder))
    history = readings_upsert_history(snapshots).checkpoint()
    newest = snapshots.agg(F.max("seq")).first()[0]
    for seq in (0, newest // 3, newest):
        known = readings_as_known(history, seq)
        ingested = ingest.snapshot_dedupe(snapshots.where(F.col("seq") <= seq)).select(*READING_COLUMNS)
        assert known.exceptAll(ingested).count() == 0 and known.count() == ingested.count()

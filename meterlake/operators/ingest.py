"""From landed snapshots to reading rows: validation, normalisation, dedupe.

A snapshot may become a reading only when its payload is a JSON object with a
usable meter id and all 23 required keys present, non-null, of the right type
and with decodable device times.  A failing snapshot gets the *first* failing
check as its reason, checks in this order: ``bad_json``, ``missing_meter_id``,
``missing:KEY``, ``unfit:KEY``, ``bad_time:KEY``, keys in table column order.

All checks are column expressions in one projection, so validation is a
single narrow stage: no shuffle, no Python, whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.time import decode_packed_time, truncate_to_second
from meterlake.operators.counters import micros_between
from meterlake.schemas import (
    PACKED_TIME_KEYS,
    PAYLOAD_KEYS,
    PAYLOAD_RENAMES,
    READING_COLUMNS,
    READING_KEY,
)
from meterlake.session import new_work_dir
from meterlake.sources.snapshots import parse_payload, typed_payload

STORED_VALUES = [c for c in READING_COLUMNS if c not in ("meter_id", "timestamp", "reading_date")]


def meter_id_of(unique_id: Column) -> Column:
    """The meter id: ``unique_id`` without surrounding white space and upper-cased, NULL when blank."""
    m = F.upper(F.btrim(unique_id, F.lit(" \t\r\n\f\v")))
    return F.when(m != "", m)


def _first_null(problem: str, keys: list[str], values: Column) -> Column:
    """``problem:KEY`` for the first key without a value, or NULL; ``values`` lists the keys' values."""
    place = F.array_position(F.transform(values, lambda v: v.isNull()), F.lit(True)).cast("int")
    return F.when(place > 0, F.element_at(F.array(*(F.lit(f"{problem}:{k}") for k in keys)), place))


def validated(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with ``meter_id``, typed payload values, ``accepted`` and ``reason``.

    Keeps ``seq``, ``captured_at`` and ``payload``; the typed keys carry their
    payload names and the decoded device times are added as ``_t_<key>``.
    """
    df = typed_payload(parse_payload(snapshots)).withColumn("meter_id", meter_id_of(F.col("_raw.unique_id")))
    df = df.withColumn("_times", F.transform(F.array(*PACKED_TIME_KEYS), decode_packed_time))
    df = df.withColumns({f"_t_{k}": F.col("_times")[i] for i, k in enumerate(PACKED_TIME_KEYS)})
    reason = (
        F.when(~F.col("parsed"), F.lit("bad_json"))
        .when(F.col("meter_id").isNull(), F.lit("missing_meter_id"))
        .otherwise(
            F.coalesce(
                _first_null("missing", PAYLOAD_KEYS, F.col("_raw.texts")),
                _first_null("unfit", PAYLOAD_KEYS, F.array(*(F.when(F.col(k).isNotNull(), True) for k in PAYLOAD_KEYS))),
                _first_null("bad_time", PACKED_TIME_KEYS, F.col("_times")),
            )
        )
    )
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_raw", "_times")


def reading_validate(snapshots: DataFrame) -> DataFrame:
    """Per snapshot row: ``seq, meter_id, accepted, reason``."""
    return validated(snapshots).select("seq", "meter_id", "accepted", "reason")


def reading_rejects(snapshots: DataFrame) -> DataFrame:
    """Rejected snapshot rows with their raw payload and reason (the quarantine table)."""
    return rejected(validated(snapshots))


def rejected(validated_rows: DataFrame) -> DataFrame:
    """The quarantine rows among those of :func:`validated`."""
    return validated_rows.where(~F.col("accepted")).select("seq", "captured_at", "meter_id", "reason", "payload")


def _normalized_columns() -> list[Column]:
    ts = truncate_to_second(F.col("captured_at"))
    cols = {"meter_id": F.col("meter_id"), "timestamp": ts, "reading_date": F.to_date(ts)}
    for k in PAYLOAD_KEYS:
        name = PAYLOAD_RENAMES.get(k, k)
        cols[name] = F.col(f"_t_{k}") if k in PACKED_TIME_KEYS else F.col(k)
    return [cols[c].alias(c) for c in READING_COLUMNS]


def normalize_accepted(validated_rows: DataFrame) -> DataFrame:
    """Accepted rows of :func:`validated` as ``seq`` plus the 26 reading columns."""
    return validated_rows.where(F.col("accepted")).select("seq", *_normalized_columns())


def reading_normalize(snapshots: DataFrame) -> DataFrame:
    """One reading row per accepted snapshot row, repeats kept, each with its ``seq``.

    ``timestamp`` is ``captured_at`` cut to whole seconds, the misspelt
    ``montly_`` keys become ``monthly_``, device times are decoded on the
    meter's own clock and ``reading_date`` is the UTC date of ``timestamp``.
    """
    return normalize_accepted(validated(snapshots))


def latest_per_key(rows: DataFrame, order: str = "seq", key: list[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` value per key.

    A ``max_by`` aggregation rather than a ranking window: Spark combines it
    partially before the shuffle, so redeliveries cost no shuffle volume and
    a key never needs its rows sorted in one task.
    """
    key = key or READING_KEY
    rest = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*rest), F.col(order)).alias("_best")
    return rows.groupBy(*key).agg(best).select(*[F.col(k) for k in key], "_best.*").select(*rows.columns)


def snapshot_dedupe(snapshots: DataFrame) -> DataFrame:
    """The batch an upsert applies: the last-arrived accepted snapshot per meter and second."""
    return latest_per_key(normalize_accepted(staged(validated(snapshots))))


def conflicting_snapshots(snapshots: DataFrame) -> DataFrame:
    """Meter-seconds with two or more accepted snapshots, their distinct versions and the winner.

    ``versions`` counts distinct rows over the 23 stored values, NULL equal to
    NULL.
    """
    rows = normalize_accepted(staged(validated(snapshots)))
    values = F.struct(*STORED_VALUES)
    return (
        rows.groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_distinct(F.to_json(values)).alias("versions"),
            F.max("seq").alias("winning_seq"),
        )
        .where(F.col("snapshots") >= 2)
    )


def reject_summary(snapshots: DataFrame) -> DataFrame:
    """Rejected snapshots per meter id (NULL included) and reason."""
    rej = validated(snapshots).where(~F.col("accepted"))
    return rej.groupBy("meter_id", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct(truncate_to_second(F.col("captured_at"))).alias("distinct_seconds"),
    )


def identified(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with the meter id derived from their payload (NULL when not derivable)."""
    df = parse_payload(snapshots)
    return df.select("seq", "captured_at", "payload", meter_id_of(F.col("_raw.unique_id")).alias("meter_id"))


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Groups of rows delivered more than once with identical ``captured_at`` and payload text."""
    df = identified(snapshots)
    return (
        df.groupBy("captured_at", "payload")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.first("meter_id").alias("meter_id"),
        )
        .where(F.col("copies") >= 2)
        .select("first_seq", "last_seq", "captured_at", "meter_id", "copies")
    )


def late_snapshots(snapshots: DataFrame, range_width: int = 100_000) -> DataFrame:
    """Rows that arrived after a newer snapshot of the same meter had already arrived.

    ``newest_before`` is the latest ``captured_at`` among the meter's rows with
    a smaller ``seq``.  The running maximum is split over ``seq`` ranges of
    fixed width: inside a range a window per ``(meter, range)`` gives the
    maximum so far, and a window over one summary row per meter and range
    carries the maximum of all earlier ranges.  No task ever holds all of a
    busy meter's rows.
    """
    df = identified(snapshots).where(F.col("meter_id").isNotNull())
    df = df.withColumn("_b", F.floor(F.col("seq") / F.lit(range_width)))
    inside = Window.partitionBy("meter_id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_lmax", F.max("captured_at").over(inside))
    ranges = df.groupBy("meter_id", "_b").agg(F.max("captured_at").alias("_rmax"))
    earlier = Window.partitionBy("meter_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("meter_id", "_b", F.max("_rmax").over(earlier).alias("_emax"))
    j = local.join(ranges, ["meter_id", "_b"])
    newest = F.greatest(F.col("_lmax"), F.col("_emax"))
    micros = micros_between(F.col("captured_at"), newest)
    return j.select(
        "seq",
        "meter_id",
        "captured_at",
        newest.alias("newest_before"),
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    ).where(F.col("newest_before") > F.col("captured_at"))


def staged(validated_rows: DataFrame) -> DataFrame:
    """Validated snapshots written to the shared work folder and read back.

    Rejects, readings and their dates are all taken from these rows, so each
    payload is parsed once, and the wide typed rows are plain columns for every
    later step.  Only rejected rows keep their payload, for the quarantine table.
    """
    spark = validated_rows.sparkSession
    path = new_work_dir(spark, "validated")
    validated_rows.withColumn("payload", F.when(~F.col("accepted"), F.col("payload"))).write.parquet(path)
    return spark.read.parquet(path)

"""Landed meter responses: read raw snapshot rows and parse their JSON payload.

A snapshot row is ``(seq, captured_at, payload)``: ``seq`` orders arrivals,
``captured_at`` is the UTC capture time and ``payload`` the response body as
received.  Payloads are parsed with an explicit schema (never inferred), so
unknown keys cost nothing and a malformed body cannot change the schema.

Every required key is first read as its raw JSON text and only then cast.
That keeps "absent or null" apart from "present but does not fit", which the
validation step reports as different reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.json import holds_text, is_object, listed
from meterlake.schemas import DEC, PAYLOAD_FIELDS, PAYLOAD_KEYS, SNAPSHOT_SCHEMA

# Raw text of the meter id and of every required key.  Everything else in the
# payload is ignored.
RAW_SCHEMA = T.StructType(
    [T.StructField("unique_id", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS]
)
# A field of this type is read only from a number.
NUMBER_SCHEMA = T.StructType([T.StructField(k, T.DoubleType()) for k in PAYLOAD_KEYS])


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot rows from Parquet, with the snapshot schema enforced."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields])


def read_landed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows from landed JSON files, one record per line.

    A record has ``seq``, ``captured_at`` (ISO 8601, UTC) and ``payload``, the
    response body as text.  Keys may come in any order; unknown ones are
    ignored.
    """
    records = spark.read.schema("seq long, captured_at string, payload string").json(folder)
    return records.withColumn("captured_at", F.regexp_replace("captured_at", "Z$", "").try_cast("timestamp_ntz"))


def _fit(raw: Column, dtype: T.DataType) -> Column:
    """``raw`` cast to ``dtype``, or NULL when it is not a value of that type.

    A decimal must be representable exactly (no rounding of extra places); an
    integer must be integral and in range.
    """
    wide = T.DecimalType(38, 18)
    exact = raw.try_cast(wide)
    if isinstance(dtype, T.DecimalType):
        typed = raw.try_cast(dtype)
        # Few written places and no exponent: nothing can have been rounded, so the slow comparison is left out.
        point = F.locate(".", raw)
        plain = ((point == 0) | (F.length(raw) - point <= dtype.scale)) & ~raw.contains("e") & ~raw.contains("E")
        return F.when(plain | (typed.cast(wide) == exact), typed)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        integral = exact.isNotNull() & (exact == F.floor(exact))
        # Plain digits need no detour over a wide decimal.
        return F.when(raw.rlike("^-?[0-9]{1,18}$"), raw.try_cast(dtype)).when(integral, exact.try_cast(dtype))
    return raw.try_cast(dtype)


def parse_payload(snapshots: DataFrame) -> DataFrame:
    """Adds ``_raw`` (``unique_id``, and the ``texts`` of the required keys in their order) and ``parsed``.

    ``parsed`` is true when the payload is exactly one JSON object; otherwise
    ``_raw`` is NULL.  The meter id must be a text.  A required key whose
    value is not a number keeps quotes around its raw text, which fit no type.
    """
    # A one-element generator keeps the optimizer from repeating the parsing
    # for every one of the many fields that are read from its result.
    body = F.col("payload")
    forms = F.struct(F.from_json(body, RAW_SCHEMA).alias("text"), F.from_json(body, NUMBER_SCHEMA).alias("number"), listed(body).alias("listed"))
    df = snapshots.select("*", F.explode(F.array(forms)).alias("_j"))
    text, number, elements = (F.col(f"_j.{form}") for form in ("text", "number", "listed"))
    unique_id = F.when(holds_text(elements, "unique_id"), text["unique_id"]).alias("unique_id")
    # One function over a list: written out for each key, it becomes a method too long for the JVM to compile.
    pairs = F.array(*(text[k] for k in PAYLOAD_KEYS)), F.array(*(number[k] for k in PAYLOAD_KEYS))
    texts = F.zip_with(*pairs, lambda t, n: F.when(n.isNotNull(), t).otherwise(F.concat(F.lit('"'), t, F.lit('"')))).alias("texts")
    raw = F.explode(F.array(F.when(is_object(body, elements), F.struct(unique_id, texts)))).alias("_raw")
    return df.select("*", raw).withColumn("parsed", F.col("_raw").isNotNull()).drop("_j")


def typed_payload(parsed: DataFrame) -> DataFrame:
    """Adds the 23 required keys to rows of :func:`parse_payload` as typed columns (NULL when absent, null or unfit)."""
    raw = {k: F.col("_raw.texts")[i] for i, k in enumerate(PAYLOAD_KEYS)}
    amounts = [k for k, t in PAYLOAD_FIELDS if t == DEC]
    fitted = F.transform(F.array(*(raw[k] for k in amounts)), lambda text: _fit(text, DEC)).alias("amounts")
    others = [_fit(raw[k], t).alias(k) for k, t in PAYLOAD_FIELDS if t != DEC]
    # As in parse_payload, a one-element generator keeps the values from being worked out again by each reader.
    typed = parsed.select("*", F.explode(F.array(F.struct(fitted, *others))).alias("_typed"))
    values = [F.col("_typed.amounts")[amounts.index(k)] if k in amounts else F.col(f"_typed.{k}") for k in PAYLOAD_KEYS]
    return typed.select(*parsed.columns, *(v.alias(k) for v, k in zip(values, PAYLOAD_KEYS)))


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """Typed columns of every landed snapshot, one row per row, repeats kept.

    ``unique_id`` is kept as given.  Each required key keeps its payload name
    (including the device's ``montly_`` spelling); the two packed device
    times stay ``bigint``.  Unparseable payloads give ``parsed = false`` and
    NULL values.
    """
    df = typed_payload(parse_payload(snapshots))
    return df.select("seq", "captured_at", "parsed", F.col("_raw.unique_id").alias("unique_id"), *PAYLOAD_KEYS)

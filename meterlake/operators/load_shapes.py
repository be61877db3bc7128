"""Days on which households use power at the same hours, whatever the amount."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import to_local_time
from meterlake.operators.energy import quarter_hour_energy, tasks_for
from meterlake.schemas import LOCAL_ZONE
from meterlake.session import shared_dir

HOURS = range(24)
SLOTS_A_DAY = 96
WHOLE = 10_000  # a day's import, of which each hour has a whole number of parts
DAYS_PER_TASK = 100_000

SHAPES = "meter_id string, local_date date, import_kwh double, shape int, elsewhere_share double, profile array<double>"


def day_shapes(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """How each meter's import is spread over the hours of a local day, as ``meter_id, local_date, import_kwh, parts``.

    ``parts`` has 24 whole numbers, out of 10000.  A day counts if it has 24
    hours, readings in each of them and any import.

    Narrow quarter hours are shuffled, to as many tasks as the readings need,
    and each day is then added up in one place: 24 sums for each quarter hour
    would fill the memory of a task, however few bytes they take in a shuffle.
    """
    local = to_local_time("slot_start", zone)
    slots = quarter_hour_energy(readings).select("meter_id", F.to_date(local).alias("local_date"), F.hour(local).alias("hour"), "import_kwh", "readings")
    slots = slots.repartition(tasks_for(readings), "meter_id", "local_date")
    micro = [F.round(F.sum(F.when(F.col("hour") == h, F.col("import_kwh"))) * 1_000_000).cast("long") for h in HOURS]
    days = slots.groupBy("meter_id", "local_date").agg(
        F.array(*micro).alias("hours"),
        F.count("import_kwh").alias("known"),
        F.bit_count(F.bit_or(F.when(F.col("readings") > 0, F.expr("shiftleft(1, hour)")))).alias("read"),
    )
    days = days.where((F.col("known") == SLOTS_A_DAY) & (F.col("read") == len(HOURS)))
    days = days.withColumn("total", F.aggregate("hours", F.lit(0).cast("long"), lambda a, b: a + b)).where("total > 0")
    parts = F.transform("hours", lambda h: F.floor(h * WHOLE / F.col("total")).cast("double"))
    return days.select("meter_id", "local_date", (F.col("total") / 1_000_000).alias("import_kwh"), parts.alias("parts"))


def best_model(days: DataFrame, groups: int, tries: int) -> KMeansModel:
    """The closest fit of several, each from other first centres."""
    # Only the row-wise solver copes with fewer different days than groups.
    models = [KMeans(k=groups, seed=seed, maxIter=50, solver="row", featuresCol="shape_vector").fit(days) for seed in range(tries)]
    return min(models, key=lambda m: m.summary.trainingCost)


def load_shape_groups(readings: DataFrame, groups: int = 4, tries: int = 4, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each meter's days with the ``shape`` that they have in common with others, 1 for the most frequent one.

    Days are compared by the share of their import that falls in each hour of
    the local day, so a large and a small household can have the same shape.
    ``profile`` holds the shape's mean shares from midnight on, and
    ``elsewhere_share`` is how much of the day's import would have to move to
    another hour to match it.  Days without import, with an hour without
    readings or with a clock change have no row.  Fewer shapes are found where
    fewer than ``groups`` different days exist.

    The clustering starts from days drawn at random.  So that the result depends
    only on the readings, days are dealt to tasks by key and in order, and shares
    are whole numbers, whose sums are exact in any order.
    """
    spark = readings.sparkSession
    shared_dir(spark)
    days = day_shapes(readings, zone).checkpoint()
    count = days.count()
    if not count:
        return spark.createDataFrame([], SHAPES)
    keys = ["meter_id", "local_date"]
    days = days.withColumn("shape_vector", array_to_vector("parts"))
    model = best_model(days.repartition(ceil(count / DAYS_PER_TASK), *keys).sortWithinPartitions(*keys), groups, tries)
    centres, sizes = [c.tolist() for c in model.clusterCenters()], model.summary.clusterSizes
    frequent = sorted(range(len(centres)), key=lambda i: (-sizes[i], centres[i]))
    number = F.array(*(F.lit(frequent.index(i) + 1) for i in range(len(centres))))
    profiles = F.array(*(F.array(*(F.lit(round(part / WHOLE, 6)) for part in c)) for c in centres))
    found = model.transform(days).withColumns({"shape": number[F.col("prediction")], "profile": profiles[F.col("prediction")]})
    apart = F.zip_with("parts", "profile", lambda a, b: F.abs(a / WHOLE - b))
    elsewhere = F.aggregate(apart, F.lit(0.0), lambda a, b: a + b) / 2
    return found.select(*keys, "import_kwh", "shape", elsewhere.alias("elsewhere_share"), "profile")

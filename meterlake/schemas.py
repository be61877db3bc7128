"""Table schemas and fixed parameters shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(10, 3)
DELTA_DEC = T.DecimalType(11, 3)
SIZE_DEC = T.DecimalType(5, 1)
EFF_DEC = T.DecimalType(3, 2)
NTZ = T.TimestampNTZType()

# The first 18 stored measures of a reading, in table order (cumulative counters,
# gauges and device statistics), all decimal(10,3).
MEASURES_BEFORE_PEAK = [
    "total_power_import_kwh",
    "total_power_import_t1_kwh",
    "total_power_import_t2_kwh",
    "total_power_export_kwh",
    "total_power_export_t1_kwh",
    "total_power_export_t2_kwh",
    "active_power_w",
    "active_power_l1_w",
    "active_power_l2_w",
    "active_power_l3_w",
    "active_voltage_l1_v",
    "active_voltage_l2_v",
    "active_voltage_l3_v",
    "active_current_a",
    "active_current_l1_a",
    "active_current_l2_a",
    "active_current_l3_a",
    "active_power_average_w",
]

# The 26 columns of the readings table, in canonical order.
READING_FIELDS: list[tuple[str, T.DataType]] = (
    [("meter_id", T.StringType()), ("timestamp", NTZ), ("active_tariff", T.IntegerType())]
    + [(m, DEC) for m in MEASURES_BEFORE_PEAK]
    + [
        ("monthly_power_peak_w", DEC),
        ("monthly_power_peak_timestamp", NTZ),
        ("total_gas_m3", DEC),
        ("gas_timestamp", NTZ),
        ("reading_date", T.DateType()),
    ]
)
READING_COLUMNS = [n for n, _ in READING_FIELDS]
READING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in READING_FIELDS])
READING_KEY = ["meter_id", "timestamp"]

# The 23 keys a meter payload must carry, in table column order, with the
# payload's own spelling (the device writes "montly").  Packed device times are
# integers YYMMDDHHmmss.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = (
    [("active_tariff", T.IntegerType())]
    + [(m, DEC) for m in MEASURES_BEFORE_PEAK]
    + [
        ("montly_power_peak_w", DEC),
        ("montly_power_peak_timestamp", T.LongType()),
        ("total_gas_m3", DEC),
        ("gas_timestamp", T.LongType()),
    ]
)
PAYLOAD_KEYS = [n for n, _ in PAYLOAD_FIELDS]
PACKED_TIME_KEYS = ["montly_power_peak_timestamp", "gas_timestamp"]

# Payload key -> table column for the two misspelt device keys.
PAYLOAD_RENAMES = {
    "montly_power_peak_w": "monthly_power_peak_w",
    "montly_power_peak_timestamp": "monthly_power_peak_timestamp",
}

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", NTZ),
        T.StructField("payload", T.StringType()),
    ]
)

# The what-if snapshot table, in canonical order.
WHATIF_FIELDS: list[tuple[str, T.DataType]] = [
    ("meter_id", T.StringType()),
    ("date", T.DateType()),
    ("battery_size_kwh", SIZE_DEC),
    ("import_saved_kwh", DEC),
    ("export_avoided_kwh", DEC),
    ("total_import_kwh", DEC),
    ("total_export_kwh", DEC),
    ("grid_import_kwh", DEC),
    ("grid_export_kwh", DEC),
]
WHATIF_COLUMNS = [n for n, _ in WHATIF_FIELDS]
WHATIF_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WHATIF_FIELDS])
WHATIF_KEY = ["meter_id", "date", "battery_size_kwh"]

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("battery_size_kwh", SIZE_DEC),
        T.StructField("charge_eff", EFF_DEC),
        T.StructField("discharge_eff", EFF_DEC),
    ]
)

# Default battery scenarios: capacity in kWh, charge and discharge efficiency.
DEFAULT_SIZES_KWH = ["2.7", "5.0", "5.4", "8.1", "10.0", "15.0"]
DEFAULT_CHARGE_EFF = "0.90"
DEFAULT_DISCHARGE_EFF = "0.89"

# Local time of the reports.  "fixed" days use a constant +01:00 offset, as
# the day report always did; "zone" days follow the zone's daylight saving.
LOCAL_ZONE = "Europe/Brussels"
FIXED_OFFSET_HOURS = 1


def default_scenarios(spark):
    """The six default battery scenarios as a scenario table."""
    # Literal rows, so that the planner knows how small the table is.
    rows = ", ".join(f"({i}L, {size}, {DEFAULT_CHARGE_EFF}, {DEFAULT_DISCHARGE_EFF})" for i, size in enumerate(DEFAULT_SIZES_KWH, 1))
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in SCENARIO_SCHEMA)
    return spark.sql(f"SELECT {columns} FROM VALUES {rows} AS t({', '.join(SCENARIO_SCHEMA.fieldNames())})")

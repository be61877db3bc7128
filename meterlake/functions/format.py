"""Report formatting: values as the day report and battery panel print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def watts_label(w: Column) -> Column:
    """Whole watts, halves rounded up (-2.5 W prints as '-2 W'), then ' W'."""
    whole = F.floor(w + F.lit(0.5)).cast("long")
    return F.concat(whole.cast("string"), F.lit(" W"))


def energy_label(kwh: Column) -> Column:
    """Energy rounded half away from zero to exactly 2 places, then ' kWh'.

    No thousands separator: 1234.5 prints as '1234.50 kWh'.
    """
    return F.concat(F.round(kwh.cast("decimal(20,3)"), 2).cast("decimal(20,2)").cast("string"), F.lit(" kWh"))


def date_label(d: Column) -> Column:
    """A date printed day first, as dd/MM/yyyy."""
    return F.date_format(d, "dd/MM/yyyy")


def size_label(kwh: Column) -> Column:
    """A battery size without a trailing '.0', then ' kWh' ('2.7 kWh', '10 kWh')."""
    text = kwh.cast("decimal(5,1)").cast("string")
    return F.concat(F.regexp_replace(text, r"\.0$", ""), F.lit(" kWh"))

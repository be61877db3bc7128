"""meterlake: smart-meter analytics on Apache Spark.

The package turns raw meter JSON into validated, typed reading tables, derives
interval energy from cumulative counters, reports power and energy per local
day, and works out per meter how much grid import and export home batteries of
different sizes would have avoided.  Every operator is a DataFrame-in,
DataFrame-out function keyed by ``meter_id`` so that one household and a fleet
of millions of meters run the same plan.
"""

__version__ = "0.1.0"

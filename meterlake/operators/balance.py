"""The battery what-if: an exact, parallel bounded running balance.

Balance rule (per meter and scenario, readings in time order).  Let ``i`` and
``e`` be a reading's import and export step, ``b`` the balance before it, ``C``
the capacity, ``c`` and ``d`` the charge and discharge efficiencies.  Storage
starts empty and the first reading moves nothing.  Then:

* ``e > 0``: ``b' = min(b + e*c, C)``, grid export ``max(e - (C - b)/c, 0)``;
* ``i > 0``: grid import ``max(i - b*d, 0)`` and, unless ``e > 0``,
  ``b' = max(b - i/d, 0)``;
* otherwise (zero, negative or NULL steps) nothing moves.

When both counters rise in one interval the import is served from the battery
for the grid figure, yet the balance follows the export branch and is not
debited; import saved can therefore be overstated.  That is the rule as
specified and it is kept.

**Exactness.**  Counters have three decimals, so steps are whole Wh.  With
efficiencies ``cp/100`` and ``dp/100`` the balance is held as a ``long`` ``S``
in units of ``1/(100*dp)`` Wh: capacity ``100*dp*C_Wh``, inflow
``u = cp*dp*e_Wh``, demand ``v = 10000*i_Wh``.  A step is ``a = u`` if ``u > 0``
else ``-v``, and ``S' = min(max(S + a, 0), cap)``.  The grid numerators are
``max(v - S, 0)`` (divide by 10000 for Wh) and ``max(u - (cap - S), 0)``
(divide by ``cp*dp``).  Sums are exact; division and half-away rounding happen
once, at the end.

**Parallelism.**  ``x -> min(max(x + A, lo), hi)`` maps compose into the same
form, so the balance is a prefix scan (Blelloch 1990).  A meter's series is cut
into chunks of ``chunk_rows`` consecutive readings; each chunk becomes one
sorted array and is summarised by a fold from both an empty and a full
battery.  Summaries are composed upward in groups of ``fanout`` for
``levels`` levels; the top level is folded with a window per meter and
scenario.  Starts are then pushed back down and every chunk is folded once
from its true start.  No group holds more than ``chunk_rows`` readings or
``fanout`` summaries, whatever the length of a meter's history, so one meter
holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import int_div, round_div_half_away, wh_to_kwh
from meterlake.operators.battery_runs import IMPORT_DEN, OPTION, chunk_maps, chunk_sums, reading_balances
from meterlake.session import new_work_dir

CHUNK_ROWS = 256  # readings; a batch of 10,000 chunks then takes about 80 MB of a task


def prepare_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenario parameters in the integer units of the scan.

    Input columns: ``scenario_id``, ``battery_size_kwh``, ``charge_eff``,
    ``discharge_eff``, and ``meter_id`` where every meter has its own.
    Efficiencies must be whole percentages in (0, 1] and capacities whole Wh;
    anything else raises when the plan runs.
    """
    cp = (F.col("charge_eff") * 100).cast("long")
    dp = (F.col("discharge_eff") * 100).cast("long")
    cap_wh = (F.col("battery_size_kwh") * 1000).cast("long")
    exact = (
        (cp == F.col("charge_eff") * 100)
        & (dp == F.col("discharge_eff") * 100)
        & (cap_wh == F.col("battery_size_kwh") * 1000)
        & (cp > 0) & (cp <= 100) & (dp > 0) & (dp <= 100) & (cap_wh >= 0)
    )
    return scenarios.select(
        *(c for c in ("meter_id",) if c in scenarios.columns),
        F.col("scenario_id").cast("long").alias("scenario_id"),
        F.col("battery_size_kwh").cast("decimal(5,1)").alias("battery_size_kwh"),
        F.when(exact, cp).otherwise(
            F.raise_error(F.lit("scenario efficiencies must be whole percent and sizes whole Wh"))
        ).alias("cp"),
        dp.alias("dp"),
        (dp * 100 * cap_wh).alias("cap"),
    )


# ---------------------------------------------------------------- summaries


def _apply(f: Column, x: Column) -> Column:
    """Value of the clamp map ``f`` (struct A, lo, hi) at ``x``."""
    return F.least(F.greatest(x + f["A"], f["lo"]), f["hi"])


def _then(f: Column, g: Column) -> Column:
    """The map "first ``f``, then ``g``"."""
    return F.struct(
        (f["A"] + g["A"]).alias("A"),
        _apply(g, f["lo"]).alias("lo"),
        _apply(g, f["hi"]).alias("hi"),
    )


def _identity(cap: Column) -> Column:
    return F.struct(F.lit(0).cast("long").alias("A"), F.lit(0).cast("long").alias("lo"), cap.alias("hi"))


# ---------------------------------------------------------------- chunks


def _leaf_chunks(intervals: DataFrame, chunk_rows: int) -> DataFrame:
    """One row per meter and chunk of ``chunk_rows`` consecutive readings.

    ``steps`` holds, sorted by ``rn``, each reading's import and export step in
    Wh (NULL as 0, resets negative), and its ``prev_timestamp`` if the intervals
    have one.  ``imp_wh`` and ``exp_wh`` are the sums of the steps.
    """
    times = [c for c in ("timestamp", "prev_timestamp") if c in intervals.columns]
    i_wh = (F.coalesce(F.col("import_kwh"), F.lit(0)) * 1000).cast("long")
    e_wh = (F.coalesce(F.col("export_kwh"), F.lit(0)) * 1000).cast("long")
    return (
        intervals.withColumn("chunk", int_div(F.col("rn") - 1, chunk_rows))
        .groupBy("meter_id", "chunk")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("rn", *times, i_wh.alias("i"), e_wh.alias("e")))
            ).alias("steps"),
            F.sum(i_wh).alias("imp_wh"),
            F.sum(e_wh).alias("exp_wh"),
        )
    )


def _chunk_starts(chunks: DataFrame, fanout: int, levels: int, initial: DataFrame | None = None) -> DataFrame:
    """Balance at the start of every chunk.

    ``chunks``: ``meter_id, scenario_id, chunk, cap, f`` (the chunk's map).
    ``initial`` (``meter_id, scenario_id, S0``) gives a balance to start
    from instead of an empty battery.  Returns ``meter_id, scenario_id,
    chunk, start``.
    """
    keys = ["meter_id", "scenario_id"]

    def prefix_of(part: list[str]) -> Column:
        """The composed map of all earlier siblings within ``part``."""
        earlier = Window.partitionBy(*part).orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
        return F.aggregate(F.collect_list("f").over(earlier), _identity(F.col("cap")), _then)

    tiers = []
    cur = chunks.select(*keys, F.col("chunk").alias("idx"), "cap", "f")
    for _ in range(levels):
        cur = cur.withColumn("parent", int_div(F.col("idx"), fanout))
        tiers.append(cur.withColumn("pre", prefix_of(keys + ["parent"])))
        cur = cur.groupBy(*keys, "parent", "cap").agg(
            F.aggregate(
                F.array_sort(F.collect_list(F.struct(F.col("idx"), F.col("f")))),
                _identity(F.col("cap")),
                lambda acc, s: _then(acc, s["f"]),
            ).alias("f")
        ).withColumnRenamed("parent", "idx")

    top = cur.select(*keys, "idx", prefix_of(keys).alias("_pre"))
    x0 = F.lit(0).cast("long")
    if initial is not None:
        top = top.join(initial.select(*keys, "S0"), keys, "left")
        x0 = F.coalesce(F.col("S0"), x0)
    starts = top.select(*keys, "idx", _apply(F.col("_pre"), x0).alias("start"))
    for tier in reversed(tiers):
        parents = starts.withColumnRenamed("idx", "parent").withColumnRenamed("start", "pstart")
        starts = tier.join(parents, keys + ["parent"]).select(
            *keys, "idx", _apply(F.col("pre"), F.col("pstart")).alias("start")
        )
    return starts.withColumnRenamed("idx", "chunk")


def written_leaves(intervals: DataFrame, chunk_rows: int) -> DataFrame:
    """The leaf chunks, written once to the shared work folder and read back.

    Both passes of the scan (summaries, then the final fold) read these
    chunks, so they are computed once; the written table also cuts the
    lineage, so a lost executor re-reads chunks instead of recomputing the
    counter steps from the raw history.
    """
    spark = intervals.sparkSession
    path = new_work_dir(spark, "balance-chunks")
    _leaf_chunks(intervals, chunk_rows).write.parquet(path)
    return spark.read.parquet(path)


def levels_needed(leaves: DataFrame, fanout: int) -> int:
    """Tree levels so that no window holds more than ``fanout`` summaries.

    One aggregate over the chunk table returns a single number to the
    driver: the largest number of chunks of any meter.
    """
    most = leaves.groupBy("meter_id").agg(F.max("chunk").alias("c")).agg(F.max("c")).first()[0]
    chunks = 0 if most is None else most + 1
    levels = 0
    while chunks > fanout:
        chunks = -(-chunks // fanout)
        levels += 1
    return levels


def _with_options(leaves: DataFrame, batteries: DataFrame, keys: list[str]) -> DataFrame:
    """The chunks with the ``options`` that they share the ``keys`` with, so that no reading is repeated per battery."""
    options = batteries.groupBy(*keys).agg(F.collect_list(F.struct(*OPTION)).alias("options"))
    return leaves.join(options, keys) if keys else leaves.crossJoin(F.broadcast(options))


def _chunks_with_starts(leaves: DataFrame, scenarios: DataFrame, fanout: int, levels: int | None, initial: DataFrame | None = None) -> DataFrame:
    """The written leaf chunks with every battery's balance at their start."""
    if levels is None:
        levels = levels_needed(leaves, fanout)
    batteries = prepare_scenarios(scenarios)
    own = [c for c in ("meter_id",) if c in batteries.columns]
    maps = chunk_maps(_with_options(leaves, batteries.withColumn("start", F.lit(0).cast("long")), own))
    summaries = maps.select("meter_id", "scenario_id", "chunk", "cap", F.struct("A", "lo", "hi").alias("f"))
    starts = _chunk_starts(summaries, fanout, levels, initial)
    return _with_options(leaves, starts.join(batteries, [*own, "scenario_id"]), ["meter_id", "chunk"])


# ---------------------------------------------------------------- operators


def capacity_sweep(intervals: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every interval of every meter paired with every scenario.

    The planner sends a catalogue of known small size to every task, so the
    intervals are not shuffled for the pairing.
    """
    options = scenarios.select("scenario_id", "battery_size_kwh", "charge_eff", "discharge_eff")
    return intervals.select("meter_id", "timestamp", "rn", "import_kwh", "export_kwh").crossJoin(options)


def scenario_sums(
    intervals: DataFrame,
    scenarios: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    fanout: int = 256,
    levels: int | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Exact per meter and scenario sums in scan units, and the end balance.

    Columns: ``meter_id, scenario_id, battery_size_kwh, cp, dp, imp_wh,
    exp_wh`` (raw step sums in Wh), ``gi, ge`` (grid numerators), ``served``
    (demand met by the battery, in the units of ``gi``) and ``S`` (balance after
    the last reading).  ``initial`` optionally gives each meter and scenario a
    starting balance ``S0``.
    """
    return sums_of_chunks(written_leaves(intervals, chunk_rows), scenarios, fanout, levels, initial)


def sums_of_chunks(leaves: DataFrame, scenarios: DataFrame, fanout: int = 256, levels: int | None = None, initial: DataFrame | None = None) -> DataFrame:
    """:func:`scenario_sums` over chunks that :func:`written_leaves` has written, for runs that share them."""
    folded = chunk_sums(_chunks_with_starts(leaves, scenarios, fanout, levels, initial))
    sums = [F.sum(c).alias(c) for c in ("imp_wh", "exp_wh", "gi", "ge", "served")]
    return folded.groupBy("meter_id", "scenario_id", "battery_size_kwh", "cp", "dp").agg(*sums, F.max_by("S", "chunk").alias("S"))


def rounded_totals(sums: DataFrame, *keep: str) -> DataFrame:
    """Totals, grid flows and savings in kWh from exact sums, each rounded once; ``keep`` names further columns."""
    ud = F.col("cp") * F.col("dp")
    kwh = wh_to_kwh
    return sums.select(
        *keep,
        "meter_id",
        "scenario_id",
        "battery_size_kwh",
        kwh(F.col("imp_wh")).alias("total_import_kwh"),
        kwh(F.col("exp_wh")).alias("total_export_kwh"),
        kwh(round_div_half_away(F.col("gi"), IMPORT_DEN)).alias("grid_import_kwh"),
        kwh(round_div_half_away(F.col("ge"), ud)).alias("grid_export_kwh"),
        kwh(round_div_half_away(F.col("imp_wh") * IMPORT_DEN - F.col("gi"), IMPORT_DEN)).alias("import_saved_kwh"),
        kwh(round_div_half_away(F.col("exp_wh") * ud - F.col("ge"), ud)).alias("export_avoided_kwh"),
    )


def scenario_totals(
    intervals: DataFrame,
    scenarios: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    fanout: int = 256,
    levels: int | None = None,
) -> DataFrame:
    """Per meter and scenario: totals, grid flows and savings over all intervals.

    ``intervals`` are the rows of :func:`counter_deltas`.  ``total_import_kwh``
    and ``total_export_kwh`` sum the non-NULL steps, negatives included (a
    counter reset lowers the total but never moves the battery).  Savings are
    the exact difference of unrounded sums, rounded half away from zero to
    three places once.  A meter with one reading gets zeros.
    """
    return rounded_totals(scenario_sums(intervals, scenarios, chunk_rows, fanout, levels))


def balance_steps(
    intervals: DataFrame,
    scenarios: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    fanout: int = 256,
    levels: int | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Exact state after every reading, per meter and scenario, in scan units.

    Columns: ``meter_id, timestamp, scenario_id, battery_size_kwh, cp, dp,
    i_wh, e_wh`` (the reading's steps in Wh, NULL as 0), ``S`` (balance after
    the reading, units ``1/(100*dp)`` Wh), ``gi`` (grid
    import numerator, per 10000 Wh) and ``ge`` (grid export numerator, per
    ``cp*dp`` Wh).  Callers sum or pick these and round once.  A
    ``prev_timestamp`` of the intervals is returned too.
    """
    chunks = _chunks_with_starts(written_leaves(intervals, chunk_rows), scenarios, fanout, levels, initial)
    return reading_balances(chunks, {c: "timestamp_ntz" for c in ("timestamp", "prev_timestamp") if c in intervals.columns})


def balance_kwh(s: Column, dp: Column) -> Column:
    """A scan balance as kWh, rounded half away from zero to 3 places."""
    return wh_to_kwh(round_div_half_away(s, dp * 100))


def grid_import_kwh(gi: Column) -> Column:
    """Summed grid import numerators as kWh, rounded once."""
    return wh_to_kwh(round_div_half_away(gi, IMPORT_DEN))


def grid_export_kwh(ge: Column, cp: Column, dp: Column) -> Column:
    """Summed grid export numerators as kWh, rounded once."""
    return wh_to_kwh(round_div_half_away(ge, cp * dp))


def bounded_balance(intervals: DataFrame, scenarios: DataFrame, **scan) -> DataFrame:
    """Battery state and unmet grid flows after every reading, per scenario.

    ``battery_kwh`` is the balance after the reading (0 on the first),
    ``grid_import_kwh`` and ``grid_export_kwh`` that reading's flows.  State is
    carried exactly; each output value is rounded once.
    """
    st = balance_steps(intervals, scenarios, **scan)
    return st.select(
        "meter_id",
        "timestamp",
        "scenario_id",
        "battery_size_kwh",
        balance_kwh(F.col("S"), F.col("dp")).alias("battery_kwh"),
        grid_import_kwh(F.col("gi")).alias("grid_import_kwh"),
        grid_export_kwh(F.col("ge"), F.col("cp"), F.col("dp")).alias("grid_export_kwh"),
    )

"""Runs of many batteries over chunks of counter steps, on Arrow batches inside tasks.

A balance depends on the one before it, so readings follow each other; but
every chunk and every battery can take its next step at the same time.  A
*lane* is one chunk with one battery, and each operation here moves all lanes of
a batch by one reading.  Units and rule are those of :mod:`meterlake.operators.balance`.

Input rows hold a chunk: ``meter_id``, ``chunk``, ``steps`` (an array of structs
with the import and export steps ``i`` and ``e`` in Wh, and whatever else is to
be returned per reading) and ``options`` (an array of structs of :data:`OPTION`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

IMPORT_DEN = 10000
LANES = 512  # moved together; what they return must fit memory
#: A battery as a chunk starts: capacity and balance in units of the scan.
OPTION = {"scenario_id": "long", "battery_size_kwh": "decimal(5,1)", "cp": "long", "dp": "long", "cap": "long", "start": "long"}


class Lanes:
    """Some chunks, each with all its batteries."""

    def __init__(self, part: pa.RecordBatch) -> None:
        steps, options = part.column("steps"), part.column("options")
        rows = steps.value_lengths().to_numpy(zero_copy_only=False)
        self.steps, self.options = steps.flatten(), options.flatten()
        chunks = np.arange(len(rows))
        self.chunk = np.repeat(chunks, options.value_lengths().to_numpy(zero_copy_only=False))
        self.first, self.rows = (np.cumsum(rows) - rows)[self.chunk], rows[self.chunk]
        cp, dp, self.cap, self.start = (self.option(name).to_numpy() for name in ("cp", "dp", "cap", "start"))
        self.gain = cp * dp
        # Steps as a matrix with one row per place in a chunk; shorter chunks end in steps of 0, which move nothing.
        at = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows), np.repeat(chunks, rows)
        self.demand, self.inflow = np.zeros((2, rows.max(initial=0), len(rows)), np.int64)
        self.demand[at] = np.maximum(self.steps.field("i").to_numpy(), 0) * IMPORT_DEN
        self.inflow[at] = np.maximum(self.steps.field("e").to_numpy(), 0)

    def option(self, name: str) -> pa.Array:
        return self.options.field(name)

    def moves(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Demand, inflow and signed step of every lane, one reading after the other."""
        for demand, inflow in zip(self.demand, self.inflow):
            v, u = demand[self.chunk], inflow[self.chunk] * self.gain
            yield v, u, np.where(u > 0, u, -v)


def map_lanes(chunks: DataFrame, schema: str, work: Callable[[Lanes, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Apply ``work`` to the chunks, a bounded number of lanes at a time; it returns the columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = max(batch.column("options").value_lengths().to_pylist(), default=0)
            together = max(LANES // max(most, 1), 1)
            for start in range(0, batch.num_rows, together):
                part = batch.slice(start, together)
                columns = work(Lanes(part), part)
                yield pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in schema.split(", ")])

    return chunks.mapInArrow(run, schema)


def chunk_maps(chunks: DataFrame) -> DataFrame:
    """What each chunk does to any balance, per battery: ``x -> min(max(x + A, lo), hi)``."""

    def work(lanes: Lanes, part: pa.RecordBatch) -> list[pa.Array]:
        total, low, high = np.zeros_like(lanes.cap), np.zeros_like(lanes.cap), lanes.cap
        for _, _, a in lanes.moves():
            total = total + a
            low, high = (np.minimum(np.maximum(end + a, 0), lanes.cap) for end in (low, high))
        keys = [part.column(name).take(pa.array(lanes.chunk)) for name in ("meter_id", "chunk")]
        return [*keys, lanes.option("scenario_id"), lanes.option("cap"), pa.array(total), pa.array(low), pa.array(high)]

    return map_lanes(chunks, "meter_id string, chunk long, scenario_id long, cap long, A long, lo long, hi long", work)


def chunk_sums(chunks: DataFrame) -> DataFrame:
    """Per chunk and battery: grid flows ``gi`` and ``ge``, the demand ``served`` by the battery and the last balance ``S``."""

    def work(lanes: Lanes, part: pa.RecordBatch) -> list[pa.Array]:
        s = lanes.start
        imported, exported, served = np.zeros((3, len(s)), np.int64)
        for v, u, a in lanes.moves():
            from_battery = np.minimum(v, s)
            served += from_battery
            imported += v - from_battery
            exported += np.maximum(u - (lanes.cap - s), 0)
            s = np.minimum(np.maximum(s + a, 0), lanes.cap)
        keys = [part.column(name).take(pa.array(lanes.chunk)) for name in ("meter_id", "chunk", "imp_wh", "exp_wh")]
        option = [lanes.option(name) for name in ("scenario_id", "battery_size_kwh", "cp", "dp")]
        return [*keys, *option, *map(pa.array, (imported, exported, served, s))]

    keys = "meter_id string, chunk long, imp_wh long, exp_wh long"
    return map_lanes(chunks, f"{keys}, scenario_id long, battery_size_kwh decimal(5,1), cp long, dp long, gi long, ge long, served long, S long", work)


def reading_balances(chunks: DataFrame, keep: dict[str, str]) -> DataFrame:
    """Per reading and battery: the steps ``i_wh`` and ``e_wh``, grid flows ``gi`` and ``ge``, and the balance ``S`` after it.

    ``keep`` names further fields of the steps to return, with their types.
    """

    def work(lanes: Lanes, part: pa.RecordBatch) -> list[pa.Array]:
        s = lanes.start
        found = np.zeros((3, len(lanes.demand), len(s)), np.int64)
        for (v, u, a), (after, imported, exported) in zip(lanes.moves(), found.transpose(1, 0, 2)):
            imported[:] = np.maximum(v - s, 0)
            exported[:] = np.maximum(u - (lanes.cap - s), 0)
            after[:] = s = np.minimum(np.maximum(s + a, 0), lanes.cap)
        lane, place = np.nonzero(np.arange(len(lanes.demand)) < lanes.rows[:, None])
        step, lane_of_row = pa.array(lanes.first[lane] + place), pa.array(lane)
        head = part.column("meter_id").take(pa.array(lanes.chunk[lane]))
        option = [lanes.option(name).take(lane_of_row) for name in ("scenario_id", "battery_size_kwh", "cp", "dp")]
        given = [lanes.steps.field(name).take(step) for name in (*keep, "i", "e")]
        return [head, *option, *given, *(pa.array(values[place, lane]) for values in found)]

    kept = "".join(f"{name} {kind}, " for name, kind in keep.items())
    columns = f"meter_id string, scenario_id long, battery_size_kwh decimal(5,1), cp long, dp long, {kept}i_wh long, e_wh long, S long, gi long, ge long"
    return map_lanes(chunks, columns, work)

"""What the streaming jobs remember between batches.

The state is kept by bucket: a fixed number of groups, to which the keys are dealt by hash. A call for each key
would cost far more than its few rows; a bucket's keys are computed together, on whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

BUCKETS = 512
BLOCK_ROUNDS = 512
VALUES = ("money", "inventory", "backlog")


def bucket(*keys: str) -> Column:
    """The bucket of a row, by the hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("bucket")


def _packed(frame: pd.DataFrame, schema: pa.Schema) -> tuple[bytes]:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(frame, schema, preserve_index=False))
    return (sink.getvalue().to_pybytes(),)


def _unpacked(stored: tuple | None, schema: pa.Schema) -> pd.DataFrame:
    return (pa.ipc.open_stream(bytes(stored[0])).read_all() if stored else schema.empty_table()).to_pandas()


class SnapshotRounds(StatefulProcessor):
    """The snapshots of a bucket's companies, in blocks of ``BLOCK_ROUNDS`` rounds, and which blocks each company has.

    For each snapshot that changes its round, returns the round and the one after it, each beside the round
    before. Of several snapshots of a round the one with the largest ``seq`` counts.
    """

    ENDINGS = ", ".join(f"ending_{v} double" for v in VALUES) + ", " + ", ".join(f"previous_ending_{v} double" for v in VALUES)
    OUTPUT = f"run_id string, company string, round long, arrived boolean, has_previous boolean, {ENDINGS}"
    COMPANY = ["run_id", "company"]
    PLACES = pa.schema([("run_id", pa.string()), ("company", pa.string()), ("block", pa.int64())])
    ROWS = pa.schema([("run_id", pa.string()), ("company", pa.string()), ("round", pa.int64()), ("seq", pa.int64()), *((v, pa.float64()) for v in VALUES)])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "block long", "rows binary")
        self.places = handle.getValueState("places", "places binary")

    def _read(self, blocks: set[int]) -> list[pd.DataFrame]:
        return [_unpacked(self.blocks.getValue((int(b),)), self.ROWS) for b in sorted(blocks)]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        new = pd.concat([frame[self.ROWS.names] for frame in rows], ignore_index=True)
        places = _unpacked(self.places.get(), self.PLACES)
        stored, touched = set(places["block"]), set(new["round"] // BLOCK_ROUNDS)

        held = pd.concat([*self._read(touched & stored), new], ignore_index=True)
        held["arrived"] = np.arange(len(held)) >= len(held) - len(new)
        # the earlier of two equal snapshots stays
        held = held.sort_values("seq", ascending=False, kind="stable").drop_duplicates([*self.COMPANY, "round"])
        held["block"] = held["round"] // BLOCK_ROUNDS
        arrived = held.loc[held["arrived"], [*self.COMPANY, "block"]].drop_duplicates()
        if arrived.empty:
            return
        for number, block in held[held["block"].isin(arrived["block"])].groupby("block"):
            self.blocks.updateValue((int(number),), _packed(block[self.ROWS.names], self.ROWS))

        # the blocks before and after those in which a company's snapshots arrived may hold neighbours
        known = len(places)
        places = pd.concat([places, arrived], ignore_index=True).drop_duplicates()
        if len(places) > known:
            self.places.update(_packed(places, self.PLACES))
        places = places.merge(arrived.assign(arrived=True), "left").sort_values("block")
        places["arrived"] = places["arrived"].notna()
        near = places.groupby(self.COMPANY, dropna=False)["arrived"]
        beside = near.shift(1, fill_value=False) | near.shift(-1, fill_value=False)
        held = pd.concat([held, *self._read(set(places.loc[beside, "block"]) - touched)], ignore_index=True)
        held["arrived"] = held["arrived"].eq(True)

        held = held.sort_values("round", ignore_index=True)
        before = held.groupby(self.COMPANY, dropna=False)[["round", "arrived", *VALUES]].shift(1)
        changed = held["arrived"] | before["arrived"].eq(True)
        held, before = held[changed], before[changed]
        out = held[[*self.COMPANY, "round", "arrived"]].assign(has_previous=before["round"].notna())
        yield out.assign(**{f"ending_{v}": held[v] for v in VALUES}, **{f"previous_ending_{v}": before[v].astype("float64") for v in VALUES})

    def close(self) -> None:
        pass


class CallStretches(StatefulProcessor):
    """The stretches of each of a bucket's runs in which its calls follow each other within ``gap``."""

    OUTPUT = "run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, calls long, pause_seconds double"
    STRETCHES = pa.schema([("run_id", pa.string()), ("started", pa.int64()), ("ended", pa.int64()), ("calls", pa.int64())])

    def __init__(self, gap: timedelta):
        self.gap = gap // timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stretches = handle.getValueState("stretches", "stretches binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        stored = _unpacked(self.stretches.get(), self.STRETCHES)
        new = pd.concat([frame[["run_id", "called_at"]] for frame in rows], ignore_index=True)
        times = new["called_at"].to_numpy("datetime64[us]").astype(np.int64)
        new = pd.DataFrame({"run_id": new["run_id"], "started": times, "ended": times, "calls": 1})
        touched = stored["run_id"].isin(new["run_id"])

        both = pd.concat([stored[touched], new], ignore_index=True)
        both["run"] = pd.factorize(both["run_id"], use_na_sentinel=False)[0]
        both = both.sort_values(["run", "started"], ignore_index=True)
        run, started, ended = both["run"].to_numpy(), both["started"].to_numpy(), both.groupby("run")["ended"].cummax().to_numpy()
        first = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (started[1:] - ended[:-1] > self.gap)))
        last = np.append(first[1:], len(both)) - 1
        found = pd.DataFrame({"run_id": both["run_id"].to_numpy()[first], "started": started[first], "ended": ended[last], "calls": np.add.reduceat(both["calls"].to_numpy(), first)})
        self.stretches.update(_packed(pd.concat([stored[~touched], found], ignore_index=True), self.STRETCHES))

        pause = np.append(np.nan, (started[first[1:]] - ended[last[:-1]]) / 1e6)
        pause[np.append(True, np.diff(run[first]) != 0)] = np.nan
        at = {f"{c}_at": found[c].to_numpy().astype("datetime64[us]") for c in ("started", "ended")}
        yield pd.DataFrame({"run_id": found["run_id"], **at, "calls": found["calls"], "pause_seconds": pause})

    def close(self) -> None:
        pass

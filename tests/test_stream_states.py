"""The streams' state: many companies or runs in one call, rounds in blocks far apart, and batches of many files."""

from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
from builders import write_tables

from brewchain.plans import queries
from brewchain.session import checkpoint_root
from brewchain.streaming.states import BLOCK_ROUNDS, CallStretches, SnapshotRounds


class _State(dict):
    """A map state; as a value state it has one entry."""

    getValue, updateValue = dict.get, dict.__setitem__

    def get(self):
        return self.getValue(())

    def update(self, value):
        self[()] = value


class _Handle:
    def getMapState(self, *_):
        return _State()

    getValueState = getMapState


def _returned(processor, *frames):
    return [tuple(r) for frame in processor.handleInputRows((0,), iter(frames), None) for r in frame.astype(object).where(frame.notna(), None).itertuples(index=False)]


def test_companies_of_a_call_have_their_own_rounds():
    # made-up snapshots
    def snapshots(*rows):
        return pd.DataFrame([(0, *r, 0.0, 0.0) for r in rows], columns=["bucket", "run_id", "company", "round", "seq", "money", "inventory", "backlog"])

    rounds, far = SnapshotRounds(), 5 * BLOCK_ROUNDS
    rounds.init(_Handle())
    first = _returned(rounds, snapshots(("a", "Retail", 1, 1, 10.0), ("b", "Retail", 2, 1, 20.0)), snapshots(("a", "Retail", far, 2, 30.0), ("b", "Factory", 3, 1, 40.0)))
    brief = lambda rows: sorted((r[0], r[1], r[2], r[3], r[5], r[8]) for r in rows)
    assert brief(first) == [("a", "Retail", 1, True, 10.0, None), ("a", "Retail", far, True, 30.0, 10.0), ("b", "Factory", 3, True, 40.0, None), ("b", "Retail", 2, True, 20.0, None)]
    # between two blocks, and an older repeat of a round, which changes nothing
    later = _returned(rounds, snapshots(("a", "Retail", 2 * BLOCK_ROUNDS, 3, 50.0), ("b", "Retail", 2, 0, 60.0)))
    assert brief(later) == [("a", "Retail", 2 * BLOCK_ROUNDS, True, 50.0, 10.0), ("a", "Retail", far, False, 30.0, 50.0)]


def test_runs_of_a_call_have_their_own_stretches():
    # made-up calls
    at = lambda minute: datetime(2026, 1, 1, 10, minute)
    calls = lambda *rows: pd.DataFrame([(0, *r) for r in rows], columns=["bucket", "run_id", "called_at"])
    stretches = CallStretches(timedelta(minutes=10))
    stretches.init(_Handle())
    _returned(stretches, calls(("a", at(0)), ("b", at(5)), ("a", at(30))))
    found = _returned(stretches, calls(("a", at(8))))
    assert found == [("a", at(0), at(8), 2, None), ("a", at(30), at(30), 1, 22 * 60.0)]


def test_small_files_share_a_batch(spark, tmp_path):
    # made-up calls
    rows = [(n, "a", "Retail", "openai", "m", 1, 2, None, None, datetime(2026, 1, 1)) for n in range(6)]
    base = write_tables(spark, tmp_path, model_calls=rows)
    spark.read.parquet(f"{base}/model_calls.parquet").repartition(6).write.parquet(f"{tmp_path}/split/model_calls.parquet")
    before = set(Path(checkpoint_root(spark)).glob("token-stream-*"))
    assert [r["calls"] for r in queries.token_usage_stream(spark, f"{tmp_path}/split").collect()] == [6]
    (work,) = set(Path(checkpoint_root(spark)).glob("token-stream-*")) - before
    assert [c.name for c in (work / "checkpoint/commits").glob("[0-9]*")] == ["0"]

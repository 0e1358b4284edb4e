"""Streams equal their batch twins across micro-batches and restarts; the token store never
counts a call twice; export documents round-trip."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brewchain.operators import scorecards, tokens
from brewchain.operators import normalize as nz
from brewchain.plans import jobs
from brewchain.sources.tables import read_table
from brewchain.streaming import monitors


def _split_into_files(df, folder, key, parts):
    """Write ``df`` as several files, one per slice of ``key``, so a stream sees several batches."""
    for i in range(parts):
        df.filter(F.abs(F.xxhash64(key)) % parts == i).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def test_token_stream_survives_restart(spark, data_dir, tmp_path):
    calls = read_table(spark, f"{data_dir}/sf0.001", "model_calls")
    src = str(tmp_path / "src")
    os.makedirs(src)
    parts = _split_into_files(calls, str(tmp_path / "staged"), "call_id", 4)
    schema = calls.schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        q = monitors.start_token_usage_stream(stream, out, ckpt)
        q.awaitTermination()

    # First two slices, stop, then the rest arrive and the query restarts from its checkpoint.
    for i, p in enumerate(parts[:2]):
        spark.read.parquet(p).write.parquet(f"{src}/b{i}")
    run_once()
    for i, p in enumerate(parts[2:], 2):
        spark.read.parquet(p).write.parquet(f"{src}/b{i}")
    # A call delivered again later counts once.
    spark.read.parquet(parts[0]).limit(5).write.parquet(f"{src}/again")
    run_once()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("api_type", "model", "calls", "prompt_tokens", "completion_tokens").collect())
    expected = sorted(tuple(r) for r in scorecards.token_usage(calls).select("api_type", "model", "calls", "prompt_tokens", "completion_tokens").collect())
    assert got == expected


def test_round_monitor_equals_batch(spark, data_dir, tmp_path):
    # with less money, so that some companies go bankrupt
    snaps = read_table(spark, f"{data_dir}/sf0.001", "round_snapshots").withColumn("money", F.col("money") - 9900)
    src = str(tmp_path / "src")
    os.makedirs(src)
    # Later rounds first, so snapshots arrive out of order.
    late = snaps.filter(F.col("round") % 2 == 0)
    early = snaps.filter(F.col("round") % 2 == 1)
    late.write.parquet(f"{src}/a")
    work = str(tmp_path / "w")

    def run_once():
        stream = spark.readStream.schema(snaps.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        q = monitors.start_round_monitor_stream(stream, f"{work}/out", f"{work}/alerts", f"{work}/ckpt")
        q.awaitTermination()

    run_once()
    early.write.parquet(f"{src}/b")
    run_once()
    cols = ["run_id", "company", "round", "money_change", "inventory_change", "backlog_change", "storage_cost",
            "backlog_fees_paid", "ending_money", "ending_inventory", "ending_backlog"]
    got = monitors.current_round_metrics(spark, f"{work}/out")
    expected = scorecards.round_metrics(nz.normalize_round_states(snaps))
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(got.select(*cols)).count() == 0
    keys = ["run_id", "company", "round"]
    alerts = sorted(tuple(r) for r in spark.read.parquet(f"{work}/alerts").select(*keys).collect())
    assert alerts and alerts == sorted(tuple(r) for r in expected.where("ending_money < 0").select(*keys).collect())


def test_round_monitor_places_late_and_repeated_rounds(spark, tmp_path):
    # made-up snapshots of one company, some in rounds far apart
    batches = [[(1, 5, 100.0), (2, 300, 50.0)], [(3, 1, 10.0), (4, 200, -7.0)], [(5, 5, 90.0), (0, 300, 1.0)], [(6, 64, None), (7, 6, 80.0)]]
    schema = "run_id string, seq long, round long, company string, money double"
    rest = dict(name=None, company_type=None, beer_storage=None, backlog=None, active_contracts=None, logged_at=None)
    every = []
    for n, rows in enumerate(batches):
        every += [("a", seq, number, "Retail", money) for seq, number, money in rows]
        new = spark.createDataFrame(every[-len(rows):], schema).withColumns({c: F.lit(None).cast("string") for c in rest})
        new.coalesce(1).write.parquet(f"{tmp_path}/src/{n}")
        stream = spark.readStream.schema(new.schema).parquet(f"{tmp_path}/src/*")
        monitors.start_round_monitor_stream(stream, f"{tmp_path}/out", f"{tmp_path}/alerts", f"{tmp_path}/ckpt").awaitTermination()
    found = monitors.current_round_metrics(spark, f"{tmp_path}/out").orderBy("round").collect()
    assert [(r["round"], r["ending_money"], r["money_change"]) for r in found] == [
        (1, 10.0, -9990.0), (5, 90.0, 80.0), (6, 80.0, -10.0), (64, None, None), (200, -7.0, None), (300, 50.0, 57.0),
    ]
    # the last batch wrote its own rounds and those after them, nothing else
    last = spark.read.parquet(f"{tmp_path}/out").where("batch = 3")
    assert sorted(r["round"] for r in last.collect()) == [6, 64, 200]
    assert [r["round"] for r in spark.read.parquet(f"{tmp_path}/alerts").collect()] == [200]


def test_stalled_games(spark, tmp_path):
    # made-up calls by minute: late ones join two stretches, copies count once even after a restart
    at = lambda minute, second=0: datetime(2026, 1, 1, 10, minute, second)
    batches = [[(1, "a", at(0)), (2, "a", at(25)), (3, "b", at(0))], [(2, "a", at(25)), (4, "a", at(40))], [(5, "a", at(10)), (1, "a", at(0)), (6, "a", at(32)), (7, "b", at(10, 1))]]
    for n, rows in enumerate(batches):
        new = spark.createDataFrame(rows, "call_id long, run_id string, called_at timestamp_ntz")
        new.coalesce(1).write.parquet(f"{tmp_path}/src/{n}")
        stream = spark.readStream.schema(new.schema).parquet(f"{tmp_path}/src/*")
        monitors.start_stalled_games_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    found = monitors.current_stretches(spark, f"{tmp_path}/out").orderBy("run_id", "started_at").collect()
    assert [tuple(r) for r in found] == [
        ("a", at(0), at(10), 2, None), ("a", at(25), at(40), 3, 900.0), ("b", at(0), at(0), 1, None), ("b", at(10, 1), at(10, 1), 1, 601.0),
    ]


def test_token_store_merge_is_idempotent(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    calls = read_table(spark, base, "model_calls")
    seed = tokens.ingest_token_counters(read_table(spark, base, "token_counters"))
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    tokens.seed_token_store(spark, whole, seed)
    tokens.seed_token_store(spark, split, seed)
    once = tokens.merge_token_totals(spark, whole, calls)
    again = tokens.merge_token_totals(spark, whole, calls)
    for i in range(3):
        tokens.merge_token_totals(spark, split, calls.filter(F.abs(F.xxhash64("call_id")) % 3 == i))
    pieces = tokens.read_token_store(spark, split)
    key = lambda df: sorted(tuple(r) for r in df.select("api_type", "model", "prompt_tokens", "completion_tokens").collect())
    assert key(once) == key(again) == key(pieces)


def test_truncated_document_fails(spark, tmp_path):
    bad = tmp_path / "bad.json"
    # A deliberately truncated export document, made up for the test.
    bad.write_text('{"run_id": "x", "transactions": [{"round": 1}')
    with pytest.raises(Exception):
        jobs.read_run_documents(spark, documents=[str(bad)]).collect()

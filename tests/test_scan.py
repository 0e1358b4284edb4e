"""The blocked scans equal plain windows, whatever the block width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brewchain.functions.scan import position, prefix_sum, prefix_sums, previous_row, running_max, totals_in_blocks


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for run in ("a", "b", "long"):
        n = 40 if run == "long" else rnd.randint(1, 6)
        rounds = sorted(rnd.sample(range(1, 200), n))
        for r in rounds:
            value = None if rnd.random() < 0.1 else float(rnd.randint(-50, 50))
            data.append((run, r, value))
    return spark.createDataFrame(data, "run_id string, round long, x double")


@pytest.mark.parametrize("width", [1, 3, 1024])
def test_prefix_sum_matches_window(rows, width):
    w = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    expected = rows.select(
        "run_id", "round",
        F.sum(F.coalesce("x", F.lit(0.0))).over(w).alias("s"),
    ).withColumn("mn", F.min("s").over(w)).withColumn("mx", F.max("s").over(w))
    got = prefix_sum(rows, ["run_id"], "round", F.col("x"), "s", running_min="mn", running_max="mx", width=width)
    assert sorted(got.select("run_id", "round", "s", "mn", "mx").collect()) == sorted(expected.collect())


@pytest.mark.parametrize("width", [1, 3, 1024])
def test_several_sums_and_earlier_minimum(rows, width):
    w = Window.partitionBy("run_id").orderBy("round")
    x, y = F.coalesce("x", F.lit(0.0)), F.col("round").cast("double")
    expected = rows.select("run_id", "round", F.sum(x).over(w).alias("s"), F.sum(y).over(w).alias("t"))
    got = prefix_sums(rows, ["run_id"], "round", {"s": F.col("x"), "t": F.col("round")}, width)
    assert sorted(got.select("run_id", "round", "s", "t").collect()) == sorted(expected.collect())
    before = expected.select("run_id", "round", F.min("s").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("b"))
    got = prefix_sum(rows, ["run_id"], "round", F.col("x"), "s", earlier_min="b", width=width)
    assert set(got.select("run_id", "round", "b").collect()) == set(before.collect())


@pytest.mark.parametrize("width", [1, 4, 1024])
def test_previous_row_and_position_match_window(rows, width):
    w = Window.partitionBy("run_id").orderBy("round")
    expected = rows.select(
        "run_id", "round", F.lag("x").over(w).alias("px"), F.lag("round").over(w).alias("pr"),
        F.row_number().over(w).alias("pos"),
    )
    got = previous_row(rows, ["run_id"], "round", ["x", "round"], "p", width=width)
    got = position(got, ["run_id"], "round", "pos", width=width)
    got = got.select("run_id", "round", F.col("p.x").alias("px"), F.col("p.round").alias("pr"), "pos")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_running_max_ignores_nulls(rows):
    w = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    expected = rows.select("run_id", "round", F.max("x").over(w).alias("m"))
    got = running_max(rows, ["run_id"], F.floor(F.col("round") / 10), ["round"], F.col("x"), "m")
    assert sorted(got.select("run_id", "round", "m").collect()) == sorted(expected.collect())


def _moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_totals_are_scanned_where_they_are_added_up(rows):
    doubled = rows.union(rows)
    w = Window.partitionBy("run_id").orderBy("round")
    expected = doubled.groupBy("run_id", "round").agg(F.coalesce(F.sum("x"), F.lit(0.0)).alias("x")).withColumn("s", F.sum("x").over(w))
    totals = totals_in_blocks(doubled, ["run_id"], "round", [F.coalesce(F.sum("x"), F.lit(0.0)).alias("x")])
    got = prefix_sum(totals, ["run_id"], "round", F.col("x"), "s")
    assert sorted(got.select("run_id", "round", "x", "s").collect()) == sorted(expected.select("run_id", "round", "x", "s").collect())
    assert "_blk" not in got.columns
    assert _moves(got) == 2  # the rows, then the blocks


def test_a_second_scan_moves_no_rows(rows):
    once = prefix_sum(rows, ["run_id"], "round", F.col("x"), "s")
    assert _moves(previous_row(once, ["run_id"], "round", ["s"], "p")) == _moves(once)

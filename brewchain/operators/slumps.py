"""Slumps in market demand and how runs came through them."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewchain.functions.scan import prefix_sum, previous_row
from brewchain.operators.normalize import demand_per_round
from brewchain.params import COMPANIES


def slump_recovery(demand: DataFrame, money_delta: DataFrame, usual_demand: float = 300.0) -> DataFrame:
    """One row per run and slump: its rounds and depth, the chain's mean gain before and during it, and when it recovered.

    A slump is a longest stretch of rounds with demand below ``usual_demand``; rounds without a demand don't
    break it. The chain has recovered in the first later round that gains as much as the mean round between
    the slump before and this one. Rounds in which a company's gain is unknown have none.
    """
    rounds = demand_per_round(demand).where("demand is not null").withColumn("low", F.col("demand") < usual_demand)
    rounds = previous_row(rounds, ["run_id"], "round", ["low"], "_before")
    starts = F.col("low") & ~F.coalesce("_before.low", F.lit(False))
    rounds = prefix_sum(rounds.select("run_id", "round", "demand", "low", starts.cast("int").alias("starts")), ["run_id"], "round", F.col("starts"), "slump")
    slumps = rounds.where("low").groupBy("run_id", "slump").agg(
        F.min("round").alias("first_round"), F.max("round").alias("last_round"), F.min("demand").alias("lowest_demand"), F.sum(usual_demand - F.col("demand")).alias("missing_units")
    )
    gain = sum((F.col(f"{c}_money_delta") for c in COMPANIES[1:]), F.col(f"{COMPANIES[0]}_money_delta"))
    gains = money_delta.select("run_id", "round", gain.alias("gain")).where("gain is not null")

    # the slump that had begun last by each round, 0 before the first
    marks = gains.withColumn("begins", F.lit(0)).unionByName(slumps.select("run_id", F.col("first_round").alias("round"), F.lit(None).cast("double").alias("gain"), F.lit(1).alias("begins")))
    marks = prefix_sum(marks.groupBy("run_id", "round").agg(F.max("gain").alias("gain"), F.sum("begins").alias("begins")), ["run_id"], "round", F.col("begins"), "slump")
    placed = marks.where("gain is not null").join(slumps.select("run_id", "slump", "last_round"), ["run_id", "slump"], "left")
    during = F.coalesce(F.col("round") <= F.col("last_round"), F.lit(False))
    means = placed.groupBy("run_id", "slump").agg(F.avg(F.when(during, F.col("gain"))).alias("gain_during"), F.avg(F.when(~during, F.col("gain"))).alias("gain_after"))
    before = means.select("run_id", (F.col("slump") + 1).alias("slump"), F.col("gain_after").alias("gain_before"))
    slumps = slumps.join(means.drop("gain_after"), ["run_id", "slump"], "left").join(before, ["run_id", "slump"], "left")

    asked = slumps.where("gain_before is not null").select("run_id", F.col("last_round").alias("round"), F.lit(0).alias("kind"), (F.col("gain_before") - 1e-6).alias("gain"))
    lines = asked.union(gains.select("run_id", "round", F.lit(1), "gain"))
    # latest rounds first, and a slump's question before the gain of its last round
    lines = lines.repartition("run_id").sortWithinPartitions("run_id", F.desc("round"), "kind")
    recovered = lines.mapInArrow(_first_as_high, "run_id string, last_round long, recovered_round long")
    return slumps.join(recovered, ["run_id", "last_round"], "left").select(
        "run_id", "first_round", "last_round", "lowest_demand", "missing_units", "gain_before", "gain_during", "recovered_round"
    )


def _first_as_high(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each question (kind 0), the first later round with a gain at least as high.

    Rounds stream by from the last to the first. Only those are kept that gain more than every one between
    them and the current round: no other can be the first for any question still to come.
    """
    run, rounds, falls = None, [], []  # falls are negated gains, which ascend
    for batch in batches:
        found = []
        for name, number, kind, gain in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name != run:
                run, rounds, falls = name, [], []
            if kind:
                while falls and -falls[-1] <= gain:
                    falls.pop(), rounds.pop()
                falls.append(-gain), rounds.append(number)
            else:
                at = bisect_right(falls, -gain) - 1
                found.append((name, number, rounds[at] if at >= 0 else None))
        columns = list(zip(*found, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["run_id", "last_round", "recovered_round"])

"""Slumps of made-up runs against a plain search."""

import random

import pytest

from brewchain.operators.slumps import slump_recovery


def plain(demand, gains):
    known = [(r, d) for r, d in sorted(demand.items()) if d is not None]
    slumps, low = [], False
    for r, d in known:
        if d < 300 and not low:
            slumps.append([])
        low = d < 300
        if low:
            slumps[-1].append((r, d))
    mean = lambda rounds: sum(gains[r] for r in rounds) / len(rounds) if rounds else None
    out, end = set(), min([*gains, 0]) - 1
    for slump in slumps:
        first, last = slump[0][0], slump[-1][0]
        before, during = mean([r for r in gains if end < r < first]), mean([r for r in gains if first <= r <= last])
        back = min([r for r in gains if r > last and before is not None and gains[r] >= before - 1e-6], default=None)
        out.add((first, last, min(d for _, d in slump), sum(300 - d for _, d in slump), before and round(before, 6), during and round(during, 6), back))
        end = last
    return out


def test_slumps_equal_a_plain_search(spark):
    draw = random.Random(6)
    demand, gains = {}, {}
    for run in "abcdef":
        demand[run] = {r: draw.choice([300.0, 300.0, 310.0, 250.0, 100.0, None]) for r in range(draw.randint(0, 60)) if draw.random() < 0.9}
        gains[run] = {r: [float(draw.randint(-9, 9)) if draw.random() < 0.95 else None for _ in range(3)] for r in range(60) if draw.random() < 0.9}
    market = spark.createDataFrame([(run, r, r, d) for run, rows in demand.items() for r, d in rows.items()], "run_id string, seq long, round long, demand double")
    money = spark.createDataFrame([(run, r, *g) for run, rows in gains.items() for r, g in rows.items()], "run_id string, round long, Factory_money_delta double, Wholesale_money_delta double, Retail_money_delta double")
    found = {run: set() for run in demand}
    for r in slump_recovery(market, money).collect():
        found[r["run_id"]].add(tuple(round(v, 6) if isinstance(v, float) else v for v in tuple(r)[1:]))
    assert found == {run: plain(demand[run], {r: sum(g) for r, g in gains[run].items() if None not in g}) for run in demand}


@pytest.mark.parametrize("demands, slumps", [([], 0), ([300.0, 400.0], 0), ([0.0], 1)])
def test_runs_without_gains(spark, demands, slumps):
    market = spark.createDataFrame([("a", r, r, d) for r, d in enumerate(demands)], "run_id string, seq long, round long, demand double")
    money = spark.createDataFrame([], "run_id string, round long, Factory_money_delta double, Wholesale_money_delta double, Retail_money_delta double")
    assert [tuple(r)[5:] for r in slump_recovery(market, money).collect()] == [(None, None, None)] * slumps

"""Model comparison, the stock rule, the risk of bankruptcy and negotiation results against plain loops. All rows are made up."""

import math
import random

import numpy as np
import pytest

from brewchain.operators import comparisons

F, W, T = "Factory", "Wholesale", "Retail"


@pytest.mark.parametrize("ranges", [4, 256])
def test_models_against_all_pairs(spark, monkeypatch, ranges):
    monkeypatch.setattr(comparisons, "RANGES", ranges)
    draw = random.Random(1)
    value = {m: [float(draw.randint(0, 40) + 5 * k) for _ in range(60 + k)] for k, m in enumerate(("a", "b", "c"))} | {"d": [7.0], "e": [7.0]}
    runs = [(f"{m}{k}", m, v) for m, values in value.items() for k, v in enumerate(values)]
    settings = spark.createDataFrame([(r, "FACTORY", "x", m) for r, m, _ in runs], "run_id string, role string, api_type string, model string")
    scores = spark.createDataFrame([(r, F, v) for r, _, v in runs], "run_id string, company string, total_value double")
    found = {(r["model_a"], r["model_b"]): (r["runs_a"], r["runs_b"], r["better_share"], r["z"]) for r in comparisons.compare_models(settings, scores).collect()}
    expected = {}
    for a in value:
        for b in [m for m in value if m > a]:
            x, y = value[a], value[b]
            share = sum((i > j) + (i == j) / 2 for i in x for j in y) / len(x) / len(y)
            n, both = len(x) + len(y), x + y
            ties = sum(both.count(v) ** 3 - both.count(v) for v in set(both))
            spread = math.sqrt(len(x) * len(y) / 12 * (n + 1 - ties / (n * (n - 1))))
            expected[a, b] = (len(x), len(y), pytest.approx(share), pytest.approx((share - 0.5) * len(x) * len(y) / spread) if spread else None)
    assert found == expected


def replay(demands, target):
    """The stock rule, round by round."""
    held, coming, money = [300.0] * 3, [0.0, 0.0], 30000.0
    for demand in demands:
        held[1], held[2] = held[1] + coming[0], held[2] + coming[1]
        sold = min(max(demand, 0), held[2])
        held[2] -= sold
        coming = [0.0, min(max(0, target - held[2]), held[1])]
        held[1] -= coming[1]
        coming[0] = min(max(0, target - held[1]), held[0])
        held[0] -= coming[0]
        held[0] += min(500, max(0, target - held[0]))
        money += 6 * sold - 0.5 * sum(held)
    return money


def test_stock_rule_equals_a_plain_replay(spark):
    draw = random.Random(2)
    demands = {"calm": [300.0] * 12, "wild": [float(draw.randint(-50, 900)) for _ in range(30)], "none": [0.0] * 3}
    aligned = spark.createDataFrame([(r, 3 * k, d) for r, values in demands.items() for k, d in enumerate(values)], "run_id string, round long, demand double").repartition(3)
    scores = spark.createDataFrame([("calm", c, 9000.0) for c in (F, W, T)] + [("wild", F, 1.0), ("wild", W, None), ("wild", T, 1.0)], "run_id string, company string, money double")
    found = {r["run_id"]: tuple(r)[1:] for r in comparisons.stock_policy_benchmark(aligned, scores).collect()}
    for run, values in demands.items():
        money, target = max((replay(values, t), -t) for t in range(0, 1001, 100))
        agents = 27000.0 if run == "calm" else None
        assert found[run] == (len(values), -target, pytest.approx(money), agents, pytest.approx(agents - money) if agents else None)


def metrics(spark, rows):
    return spark.createDataFrame(rows, "run_id string, company string, round long, ending_money double, money_change double, ending_inventory double, ending_backlog double")


def test_risk_minimises_the_penalised_loss(spark):
    draw = np.random.default_rng(5)
    rows = []
    for run in range(60):
        money = 3000.0
        for number in range(8):
            change = float(draw.normal(-300, 900))
            money += change
            rows.append((f"r{run}", T, number * 2, money, change, float(draw.integers(0, 900)), float(draw.integers(0, 300))))
    found = {(r["run_id"], r["round"]): r["risk"] for r in comparisons.bankruptcy_risk(metrics(spark, rows)).collect()}
    x = {(r[0], r[2]): np.array([1, r[3] / 1e4, r[4] / 1e4, r[5] / 300, r[6] / 300]) for r in rows if r[3] >= 0}
    money = {(r[0], r[2]): r[3] for r in rows}
    taught = [k for k in x if (k[0], k[1] + 2) in money]
    a, y = np.array([x[k] for k in taught]), np.array([money[k[0], k[1] + 2] < 0 for k in taught], float)
    w, penalty = np.zeros(5), np.diag([0.0, 1, 1, 1, 1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + penalty, a.T @ (p - y) + penalty @ w)
    assert found == {k: pytest.approx(1 / (1 + np.exp(-v @ w)), abs=1e-6) for k, v in x.items()}


def test_risk_without_examples(spark):
    risks = lambda rows: [r["risk"] for r in comparisons.bankruptcy_risk(metrics(spark, rows)).collect()]
    one = ("a", T, 1, 5.0, 1.0, 1.0, 0.0)
    assert risks([]) == [] and risks([one]) == [None]
    assert risks([one, ("a", T, 2, 6.0, 1.0, 1.0, 0.0), ("a", T, 3, 6.0, None, 1.0, 0.0)]) == [0.0, 0.0]
    assert risks([one, ("a", T, 2, -6.0, 1.0, 1.0, 0.0)]) == [1.0]

"""Approximate value quantiles stay within the stated rank error of the exact answer."""

import math
from collections import defaultdict

from brewchain.operators import scorecards
from brewchain.plans.stages import Stages


def test_quantiles_within_rank_error(spark, data_dir):
    s = Stages.from_folder(spark, f"{data_dir}/sf0.01")
    got = {(r["role"], r["api_type"], r["model"]): r for r in scorecards.final_value_quantiles(s.settings, s.scores).collect()}
    pairs = scorecards.role_pairs(s.settings, s.scores).filter("total_value IS NOT NULL")
    values = defaultdict(list)
    for r in pairs.select("role", "api_type", "model", "total_value").collect():
        values[(r["role"], r["api_type"], r["model"])].append(r["total_value"])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = max(1, math.ceil(q * n))
            allowed = {vals[i - 1] for i in range(max(1, exact - slack), min(n, exact + slack) + 1)}
            assert got[key][col] in allowed, (key, col)

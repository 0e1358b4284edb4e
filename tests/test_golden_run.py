"""A three-round run with hand-derived results.

Wholesale runs 50 units short in round 2, breaks its fixed contract in round 3 and clears the
backlog. The rows are made up for the test.
"""

import pytest

from brewchain.plans import queries as q

from builders import write_tables

R = "golden"
F, W, T, M = "Factory", "Wholesale", "Retail", "Market"


def _tx():
    rows = [
        (1, M, T, 300, 1800.0, "market_sale", "2025-01-01T10:01:10"),
        (1, W, T, 200, 880.0000000000001, "delivery_fixed", "2025-01-01T10:01:30"),
        (1, W, T, 50, 200.0, "delivery_one_time", "2025-01-01T10:01:31"),
        (1, F, W, 100, 240.0, "delivery_flexible", "2025-01-01T10:01:32"),
        (2, M, T, 250, 1500.0, "market_sale", "2025-01-01T10:02:10"),
        (2, W, T, 150, 660.0, "delivery_fixed", "2025-01-01T10:02:30"),
        (2, W, T, 0, 200.0, "backlog_fee", "2025-01-01T10:02:31"),
        (2, F, W, 120, 288.0, "delivery_flexible", "2025-01-01T10:02:32"),
        (3, M, T, 150, 900.0, "market_sale", "2025-01-01T10:03:10"),
        (3, W, T, 50, 0.0, "delivery_backlog", "2025-01-01T10:03:30"),
        (3, F, W, 80, 192.0, "delivery_flexible", "2025-01-01T10:03:31.250000"),
    ]
    return [(R, i + 1, *r, None) for i, r in enumerate(rows)]


def _snapshots():
    states = {
        1: {F: (10140.0, 200, "{}", 1), W: (10815.0, 50, "{}", 2), T: (10720.0, 0, "{}", 1)},
        2: {F: (10338.0, 180, "{}", 1), W: (10987.0, 0, '{"Retail": 50}', 2), T: (11760.0, 0, "{}", 1)},
        3: {F: (10480.0, 100, "{}", 1), W: (10260.0, 70, "{}", 1), T: (13160.0, 0, "{}", 0)},
    }
    out = []
    for rnd, comps in states.items():
        for company, (money, beer, backlog, active) in comps.items():
            out.append((R, rnd, rnd, company, None, None, money, beer, backlog, active, None))
    return out


def _contracts():
    c0 = (0, [W, T], 1, 3, 200, "fixed", 500.0, 4.4)
    c1 = (1, [F, W], 1, 3, 100, "flexible", 100.0, 2.4)
    return [
        (R, 1, "CREATED", "2025-01-01T10:01:05", *c0, None),
        (R, 2, "CREATED", "2025-01-01T10:01:20", *c1, None),
        (R, 3, "BROKEN", "2025-01-01T10:03:25", *c0, None),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("golden")
    requests = [
        (R, 1, F, W, "flexible", 1, "100"), (R, 2, F, W, "flexible", 1, "120"), (R, 3, F, W, "flexible", 1, "80"),
        (R, 1, W, T, "one_time", None, "50"),
        (R, 1, F, None, "production", None, "0"), (R, 2, F, None, "production", None, "100"),
        (R, 3, F, None, "production", None, "0"),
    ]
    stock = [(R, r, c, v) for c, vals in ((F, (300, 200, 180)), (W, (300, 150, 120)), (T, (300, 250, 150)))
             for r, v in zip((1, 2, 3), vals)]
    return write_tables(
        spark, tmp,
        trade_log=_tx(),
        round_snapshots=_snapshots(),
        contract_log=_contracts(),
        demand_log=[(R, r, r, 300, None) for r in (1, 2, 3)],
        dialogue_log=[(R, 1, 1, [T, W], [T, W], ["200 a round, fixed?", "Agreed. TERMINATE_CONVERSATION"], "2025-01-01T10:01:02")],
        run_models=[(R, "factory", "stub", "m1", 0.7, 150, "")],
        order_requests=requests,
        stock_levels=stock,
    )


def _by_round(df, cols):
    return {r["round"]: [r[c] for c in cols] for r in df.collect()}


def _approx(got, expected):
    for rnd, values in expected.items():
        assert got[rnd] == pytest.approx(values, abs=1e-6), rnd


def test_supply_mix(spark, folder):
    cols = ["flexible", "fixed", "on_spot", "backlog"]
    _approx(_by_round(q.supply_mix_volume(spark, folder), cols),
            {1: [28.571429, 57.142857, 14.285714, 0], 2: [44.444444, 55.555556, 0, 0], 3: [61.538462, 0, 0, 38.461538]})
    _approx(_by_round(q.supply_mix_money(spark, folder), cols),
            {1: [240, 880, 200, 0], 2: [288, 860, 0, 0], 3: [192, 0, 0, 0]})


def test_contract_timeline(spark, folder):
    rows = {r["contract_id"]: r for r in q.contract_timeline(spark, folder).collect()}
    assert rows["0"]["direction"] == "Wholesale→Retail" and rows["0"]["type_class"] == "fixed"
    assert (rows["0"]["start_round"], rows["0"]["planned_end_round"], rows["0"]["broken_round"]) == (1, 3, 3)
    assert rows["1"]["direction"] == "Factory→Wholesale" and rows["1"]["broken_round"] is None
    assert (rows["0"]["ordinal"], rows["1"]["ordinal"]) == (1, 2)


def test_backlog_ledger(spark, folder):
    rows = q.backlog_ledger(spark, folder).filter("seller = 'Wholesale'").orderBy("round").collect()
    assert [r["closing"] for r in rows] == [0, 50, 0]
    assert [r["fee"] for r in rows] == [0, 200, 0]
    assert [r["logged_closing"] for r in rows] == [None, 50, None]


def test_round_metrics_fee_on_opening_backlog(spark, folder):
    rows = q.round_metrics(spark, folder).filter("company = 'Wholesale'").orderBy("round").collect()
    assert [r["backlog_fees_paid"] for r in rows] == [0, 0, 200]


def test_final_scores_and_summary(spark, folder):
    scores = {r["company"]: r for r in q.final_scores(spark, folder).collect()}
    assert {c: scores[c]["total_value"] for c in scores} == {"Factory": 10680, "Wholesale": 10540, "Retail": 13160}
    assert (scores["Factory"]["ongoing"], scores["Wholesale"]["ongoing"], scores["Retail"]["ongoing"]) == (1, 1, 0)
    s = q.run_summary(spark, folder).collect()[0]
    assert (s["transactions"], s["dialogues"], s["rounds_played"]) == (11, 1, 3)
    assert (s["created"], s["cancelled"], s["broken"], s["open"]) == (2, 0, 1, 1)
    assert q.first_bankruptcy(spark, folder).count() == 0


def test_dialogue_outcome(spark, folder):
    d = q.dialogue_outcomes(spark, folder).collect()[0]
    assert (d["messages"], d["end_turn"], d["ended_by"], d["hit_cap"]) == (2, 2, "Wholesale", False)


def test_allocation_conserves_units(spark, folder):
    rows = q.allocate_stock(spark, folder).collect()
    ended = {(3, "fixed")}  # Wholesale breaks its contract in round 3
    for r in rows:
        expected = 0 if (r["round"], r["order_type"]) in ended else r["qty"]
        assert r["delivered"] + r["shortfall"] == pytest.approx(expected), r
    short = [r for r in rows if r["round"] == 2 and r["seller"] == "Wholesale" and r["order_type"] == "fixed"]
    assert short[0]["delivered"] == 150 and short[0]["shortfall"] == 50

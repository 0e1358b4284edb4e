"""Fallback branches and dirty rows, each case in its own run, all loaded together."""

import pytest
from pyspark.sql import functions as F

from brewchain.operators import contracts, fulfilment, ledgers, mix, normalize as nz, scorecards

from builders import TABLE_SCHEMAS


def _tx(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["trade_log"])


def test_quantity_recovery(spark):
    rows = [
        # beer filled somewhere: gaps filled row by row from the first numeric key
        ("a", 1, 1, "F", "W", 1, None, "delivery_fixed", None, None),
        ("a", 2, 1, "F", "W", None, None, "delivery_fixed", None, '{"qty": 2}'),
        ("a", 3, 1, "F", "W", None, None, "delivery_fixed", None, '{"units": 3}'),
        # beer never filled: the first key numeric anywhere is taken for every row
        ("b", 1, 1, "F", "W", None, None, "delivery_fixed", None, '{"qty": 2}'),
        ("b", 2, 1, "F", "W", None, None, "delivery_fixed", None, '{"units": 3}'),
        # NaN and words are not numbers
        ("c", 1, 1, "F", "W", None, None, "delivery_fixed", None, '{"qty": "NaN", "units": "7"}'),
        # repeated row counts once
        ("c", 1, 1, "F", "W", None, None, "delivery_fixed", None, '{"qty": "NaN", "units": "7"}'),
    ]
    got = {(r["run_id"], r["seq"]): r["qty"] for r in nz.normalize_transactions(_tx(spark, rows)).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("a", 3): 3, ("b", 1): 2, ("b", 2): None, ("c", 1): 7}


def test_quantity_rule_spans_a_long_log(spark):
    rows = [
        ("l", 1, 1, "F", "W", None, None, "delivery_fixed", None, '{"units": 3}'),
        ("l", 10**6, 2, "F", "W", None, None, "delivery_fixed", None, '{"qty": 2}'),
        ("l", 10**6, 2, "F", "W", None, None, "delivery_fixed", None, '{"qty": 2}'),
        ("m", 1, 1, "F", "W", None, None, "delivery_fixed", None, '{"units": 3}'),
        ("m", 10**6, 2, "Market", "W", None, None, "delivery_fixed", None, '{"qty": 2}'),
    ]
    log = _tx(spark, rows)
    assert {(r["run_id"], r["seq"]): r["qty"] for r in nz.normalize_transactions(log).collect()} == {("l", 1): None, ("l", 10**6): 2, ("m", 1): None, ("m", 10**6): 2}
    deliveries = mix.internal_deliveries(log)
    # the log is moved once, for which each run's flags are moved three times
    plan = deliveries._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("REPARTITION_BY_COL"), plan.count("Exchange hashpartitioning")) == (1, 4)
    assert {(r["run_id"], r["seq"]): r["qty"] for r in deliveries.collect()} == {("l", 1): None, ("l", 10**6): 2, ("m", 1): 3}


def test_delivery_types(spark):
    rows = [
        ("r", 1, 1, "F", "W", 1, 1.0, "Delivery", None, '{"order_type": "rush", "kind": "One-Time"}'),
        ("r", 2, 1, "F", "W", 1, 1.0, "deliveries", None, '{"is_backlog": true}'),
        ("r", 3, 1, "F", "W", 1, 1.0, "refund", None, '{"kind": "fixed"}'),
        ("r", 4, 1, "F", "W", 1, 1.0, "Delivery_Fixed", None, None),
        ("r", 5, 1, "F", "W", 1, 1.0, "one_time", None, None),
        ("r", 6, 1, "F", "W", 1, 1.0, None, None, None),
        ("r", 7, 1, "F", "W", 1, 1.0, "delivery", None, '{"is_backlog": "YES"}'),
    ]
    got = {r["seq"]: r["type_norm"] for r in nz.classify_delivery_type(_tx(spark, rows)).collect()}
    assert got == {1: "on_spot", 2: "backlog", 3: "refund", 4: "fixed", 5: "one_time", 6: None, 7: "backlog"}


def _created(spark, rows):
    return nz.created_contracts(nz.normalize_contract_events(spark.createDataFrame(rows, TABLE_SCHEMAS["contract_log"])))


def test_attribution_prefers_fixed_and_keeps_rows(spark):
    deliveries = [("j", i, r, "F", "W", 10, 10.0, "delivery", None, None) for i, r in enumerate(range(1, 6), 1)]
    deliveries += [("j", 6, 2, "F", "W", 5, 5.0, "delivery_one_time", None, None),
                   ("j", 7, 2, "F", "W", 5, 5.0, "one_time", None, None)]
    created = _created(spark, [
        ("j", 1, "CREATED", None, 1, ["F", "W"], 1, 4, 10, "flexible", 0.0, 1.0, None),
        ("j", 2, "CREATED", None, 2, ["F", "W"], 2, 2, 10, "fixed", 0.0, 1.0, None),
    ])
    d = mix.internal_deliveries(_tx(spark, deliveries))
    got = {r["seq"]: r["mix_type"] for r in mix.attribute_deliveries(d, nz.eligible_contracts(created)).collect()}
    assert got == {1: "flexible", 2: "fixed", 3: "fixed", 4: "flexible", 5: "on_spot", 6: "on_spot", 7: "fixed"}


def test_created_without_created_events_and_direction(spark):
    created = _created(spark, [
        ("n", 1, "BROKEN", None, 5, ["Factory"], None, None, 3, None, None, None, None),
        ("n", 2, "BROKEN", None, 5, None, 2, 3, None, "Fixed", 10.0, None, None),
    ]).collect()
    assert len(created) == 1
    c = created[0]
    assert (c["seq"], c["seller"], c["buyer"], c["start_round"], c["amount"], c["type_norm"]) == (1, "Factory", None, 2, 3, "fixed")
    assert c["direction"] == "Unknown" and c["planned_end_round"] == 4


def test_contract_ordinals(spark):
    rows = [("o", i, "CREATED", None, cid, ["F", "W"], 1, 1, 1, "fixed", 0.0, 1.0, None)
            for i, cid in enumerate([10, 2, 7], 1)]
    created = _created(spark, rows).withColumn(
        "contract_id", F.when(F.col("contract_id") == "7", F.lit("b")).otherwise(F.col("contract_id"))
    ).unionByName(_created(spark, rows).filter("contract_id = '7'").withColumn("contract_id", F.lit("a")))
    got = {r["contract_id"]: r["ordinal"] for r in contracts.contract_ordinals(created).collect()}
    assert got == {"2": 1, "10": 2, "a": 3, "b": 4}


def test_event_round_inference(spark):
    starts = spark.createDataFrame(
        [("e", 1, "2026-01-01 10:00:00"), ("e", 2, "2026-01-01 11:00:00")], "run_id string, round bigint, ts string"
    ).select("run_id", "round", F.col("ts").cast("timestamp_ntz").alias("start_ts"))
    events = nz.normalize_contract_events(spark.createDataFrame([
        ("e", 1, "BROKEN", "2026-01-01T09:00:00", 1, None, None, None, None, None, None, None, None),
        ("e", 2, "BROKEN", "2026-01-01T11:00:00", 2, None, None, None, None, None, None, None, None),
        ("e", 3, "BROKEN", None, 3, None, None, None, None, None, None, None, None),
        ("e", 4, "BROKEN", "2026-02-30T10:00:00", 4, None, None, None, None, None, None, None, None),
    ], TABLE_SCHEMAS["contract_log"]))
    got = {r["seq"]: r["inferred_round"] for r in contracts.infer_event_round(events, starts).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: None}


def test_schedule_band_and_empty_length(spark):
    created = _created(spark, [
        ("s", 1, "CREATED", None, 1, ["F", "W"], 1, 2, 7, "flexible", 0.0, 1.0, None),
        ("s", 2, "CREATED", None, 2, ["F", "W"], 1, 0, 7, "fixed", 0.0, 1.0, None),
    ])
    demand = spark.createDataFrame([("s", 1, r, 300, None) for r in (1, 2, 3)], TABLE_SCHEMAS["demand_log"])
    terms = spark.createDataFrame([], "run_id string, contract_id string, broken_round bigint, cancelled_round bigint")
    rows = contracts.contract_schedule(created, terms, demand).collect()
    assert sorted((r["contract_id"], r["round"], r["min_qty"], r["max_qty"]) for r in rows) == [("1", 1, 5, 8), ("1", 2, 5, 8)]


def test_backlog_and_inventory_recursions(spark):
    demand = spark.createDataFrame([("w", 1, r, 300, None) for r in (1, 2)], TABLE_SCHEMAS["demand_log"])
    orders = spark.createDataFrame(
        [("w", 1, "Wholesale", "Retail", "fixed", 1, "1", 1, 150.0, False, 4.4),
         ("w", 2, "Wholesale", "Retail", "fixed", 1, "1", 1, 50.0, False, 4.4)],
        "run_id string, round bigint, seller string, buyer string, order_type string, seq bigint, contract_id string, "
        "start_round bigint, qty double, terminated boolean, price_per_unit double",
    )
    stock = spark.createDataFrame([("w", "Wholesale", 1, 50.0), ("w", "Wholesale", 2, 80.0)],
                                  "run_id string, company string, round bigint, on_hand double")
    tx = nz.normalize_transactions(spark.createDataFrame([], TABLE_SCHEMAS["trade_log"]))
    led = fulfilment.backlog_ledger(orders, stock, tx, demand).filter("seller = 'Wholesale'").orderBy("round").collect()
    # Opening 100 after round 1, then 50 more ordered against 80 on hand.
    assert [(r["opening"], r["closing"]) for r in led] == [(0, 100), (100, 70)]

    tx = nz.normalize_transactions(spark.createDataFrame(
        [("v", 1, 1, "Factory", "Wholesale", 600, 0.0, "delivery_fixed", None, None)], TABLE_SCHEMAS["trade_log"]))
    clamped = spark.createDataFrame([("v", 1, "production", 0)], "run_id string, round bigint, kind string, qty bigint")
    demand = spark.createDataFrame([("v", 1, r, 300, None) for r in (1, 2, 3)], TABLE_SCHEMAS["demand_log"])
    inv = {(r["company"], r["round"]): r for r in ledgers.inventory_ledger(tx, clamped, demand).collect()}
    w2 = inv[("Wholesale", 2)]
    assert (w2["opening"], w2["arrived"], w2["closing"], w2["discarded"], w2["storage_cost"]) == (300, 600, 900, 0, 450)
    assert inv[("Factory", 1)]["closing"] == -300


def test_first_bankruptcy_is_strict(spark):
    snaps = spark.createDataFrame([
        ("b", 1, 1, "Factory", None, None, 0.0, 1, "{}", 0, None),
        ("b", 2, 2, "Wholesale", None, None, -0.01, 1, "{}", 0, None),
        ("b", 2, 2, "Retail", None, None, -5.0, 1, "{}", 0, None),
    ], TABLE_SCHEMAS["round_snapshots"])
    got = scorecards.first_bankruptcy(nz.normalize_round_states(snaps)).collect()
    assert [(r["round"], r["company"]) for r in got] == [(2, "Wholesale")]


def test_storage_cap_discards_excess(spark):
    # Opening 900 after round 1, then 300 more arrive: 200 are discarded.
    tx = nz.normalize_transactions(spark.createDataFrame(
        [("c", 1, 1, "Factory", "Wholesale", 600, 0.0, "delivery_fixed", None, None),
         ("c", 2, 2, "Factory", "Wholesale", 300, 0.0, "delivery_fixed", None, None)], TABLE_SCHEMAS["trade_log"]))
    clamped = spark.createDataFrame([], "run_id string, round bigint, kind string, qty bigint")
    demand = spark.createDataFrame([("c", r, r, 300, None) for r in (1, 2, 3, 4)], TABLE_SCHEMAS["demand_log"])
    inv = {r["round"]: r for r in ledgers.inventory_ledger(tx, clamped, demand).filter("company = 'Wholesale'").collect()}
    assert (inv[2]["closing"], inv[2]["discarded"]) == (900, 0)
    assert (inv[3]["opening"], inv[3]["arrived"], inv[3]["closing"], inv[3]["discarded"], inv[3]["storage_cost"]) == (900, 300, 1000, 200, 500)
    assert (inv[4]["opening"], inv[4]["closing"], inv[4]["discarded"]) == (1000, 1000, 0)

"""Contracts whose amount was not logged keep their orders down to the allocation. The rows are made up."""

import pytest

from brewchain.plans import queries as q

from builders import write_tables

R, W, T = "gap", "Wholesale", "Retail"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    contract = lambda seq, amount, kind: (R, seq, "CREATED", None, seq, [W, T], 1, 2, amount, kind, 10.0, 4.4, None)
    return write_tables(
        spark, tmp_path_factory.mktemp("gap"),
        contract_log=[contract(1, None, "fixed"), contract(2, 70, "fixed"), contract(3, -5, "fixed"), contract(4, None, "flexible")],
        demand_log=[(R, 1, 1, 300, None), (R, 2, 2, 300, None)],
        stock_levels=[(R, 1, W, 100), (R, 2, W, 40)],
    )


def test_every_order_but_negative_ones_stays(spark, folder):
    book = {(r["round"], r["order_type"], r["seq"]): r["qty"] for r in q.order_book(spark, folder).where("round < 3").collect()}
    assert book == {(n, kind, seq): qty for n in (1, 2) for kind, seq, qty in (("fixed", 1, None), ("fixed", 2, 70.0), ("flexible", 4, None))}


def test_unknown_orders_take_no_stock(spark, folder):
    rows = {(r["round"], r["seq"]): (r["priority"], r["delivered"], r["shortfall"], r["payment"]) for r in q.allocate_stock(spark, folder).where("round < 3").collect()}
    unknown = (None, None, None)
    assert rows == {
        (1, 4): (1, *unknown), (1, 1): (2, *unknown), (1, 2): (3, 70.0, 0.0, pytest.approx(308.0)),
        (2, 4): (1, *unknown), (2, 1): (2, *unknown), (2, 2): (3, 40.0, 30.0, pytest.approx(176.0)),
    }
    audit = {r["round"]: (r["needed"], r["has_shortage"]) for r in q.shortage_audit(spark, folder).where("round < 3").collect()}
    assert audit == {1: (70.0, False), 2: (70.0, True)}

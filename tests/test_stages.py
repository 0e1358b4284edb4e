"""Stages that write tables remove them, and the money mix can leave out fees."""

import os

import pytest
from builders import write_tables

from brewchain.operators import mix
from brewchain.operators import normalize as nz
from brewchain.plans.stages import Stages
from brewchain.session import checkpoint_root


def test_money_mix_without_fees(spark):
    # made-up trade of one run: a delivery in round 1, and a fee on the same edge in rounds 1 and 2
    rows = [("a", 1, 30.0, "fixed", "fixed", True), ("a", 1, -4.0, "backlog_fee", "on_spot", True), ("a", 2, -5.0, "backlog_fee", "on_spot", True)]
    attributed = spark.createDataFrame(rows, "run_id string, round long, money double, type_norm string, mix_type string, in_money boolean")

    def moved(**options):
        return [(r["round"], r["fixed"], r["on_spot"]) for r in mix.supply_mix_money(attributed, attributed, **options).orderBy("round").collect()]

    assert moved() == [(1, 30.0, 4.0), (2, 0.0, 5.0)]
    assert moved(include_fees=False) == [(1, 30.0, 0.0), (2, 0.0, 0.0)]


def test_close_removes_only_written_tables(spark):
    stages = Stages(spark, tables=None)
    stages.close()
    first, second = stages.stage("numbers", spark.range(3)), stages.stage("numbers", spark.range(4))
    assert (first.count(), second.count()) == (3, 4)
    other = os.path.join(checkpoint_root(spark), "other-file")
    with open(other, "w"):
        pass
    path = first.inputFiles()[0].removeprefix("file://")
    stages.close()
    assert not os.path.exists(path) and os.path.exists(other)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|FILE_NOT_EXIST|does not exist"):
        spark.read.parquet(os.path.dirname(path)).count()


def test_round_starts_and_fees_move_few_rows(spark, tmp_path):
    # made-up trade: a copied fee, a delivery, and a fee of another spelling
    rows = [("a", 1, 2, "Factory", "Wholesale", None, 5.0, "backlog_fee", "2026-01-01T10:00:00", None)] * 2
    rows += [("a", 2, 2, "Factory", "Wholesale", 3, 9.0, "delivery", "2026-01-01T09:00:00", None), ("a", 3, 1, "Retail", "Market", None, 7.0, "BACKLOG_FEE", None, None)]
    stages = Stages.from_folder(spark, write_tables(spark, tmp_path, trade_log=rows))
    fees = nz.backlog_fees(stages.tables.trade_log)
    expected = stages.transactions.where("type_norm = 'backlog_fee'").select(*fees.columns)
    assert sorted(map(tuple, fees.collect())) == sorted(map(tuple, expected.collect())) and fees.count() == 2
    # times are only moved as each task's earliest
    plan = stages.starts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and [r["round"] for r in stages.starts.collect()] == [2]

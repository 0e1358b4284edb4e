"""Ready-made jobs over a folder of log tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding one ``<table>.parquet`` dataset per log table. These functions only
wire stages to operators; the logic lives in ``brewchain.operators`` and the shared pipeline in
``brewchain.plans.stages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewchain.operators import comparisons, contracts, fulfilment, ledgers, mix, replies, scorecards, slumps, tokens
from brewchain.operators import normalize as nz
from brewchain.plans import jobs
from brewchain.plans.stages import Stages
from brewchain.session import new_work_dir
from brewchain.sources.tables import LogTables, stream_table
from brewchain.streaming import monitors

BATCH_BYTES = 128 << 20  # of files that a stream reads in one batch


def _s(spark: SparkSession, base: str) -> Stages:
    return Stages.from_folder(spark, base)


# -- normalization ---------------------------------------------------------------------------

def normalize_transactions(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).transactions


def classify_delivery_type(spark: SparkSession, base: str) -> DataFrame:
    return nz.classify_delivery_type(_s(spark, base).tables.trade_log)


def normalize_round_states(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).states


def normalize_market_demand(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).demand


def normalize_contract_events(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).events


def created_contracts(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).created


def eligible_contracts(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).eligible


def dialogue_messages(spark: SparkSession, base: str) -> DataFrame:
    return nz.dialogue_messages(_s(spark, base).tables.dialogue_log)


def run_model_settings(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).settings


# -- supply mix ------------------------------------------------------------------------------

def internal_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).deliveries


def attribute_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).attributed


def supply_mix_volume(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return mix.supply_mix_volume(s.attributed, s.tables.trade_log)


def supply_mix_money(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return mix.supply_mix_money(s.attributed, s.tables.trade_log)


# -- money and value -------------------------------------------------------------------------


# -- contracts -------------------------------------------------------------------------------

def round_starts(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).starts


def infer_event_round(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).inferred


def contract_terminations(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).terminations


def contract_ordinals(spark: SparkSession, base: str) -> DataFrame:
    return contracts.contract_ordinals(_s(spark, base).created)


def contract_timeline(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return contracts.contract_timeline(s.created, s.terminations)


def open_contracts(spark: SparkSession, base: str) -> DataFrame:
    return contracts.open_contracts(_s(spark, base).tables.contract_log)


def contract_schedule(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).schedule


def active_contracts_check(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return contracts.active_contracts_check(s.states, s.schedule)


def contract_fines(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).fines


# -- orders, allocation and backlog ----------------------------------------------------------

def market_sales(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).sales


def clamp_requests(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).clamped


def backlog_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).backlog


def order_book(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).book.select(*fulfilment.ORDER_COLUMNS)


def rank_orders(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).ranked.select("run_id", "round", "seller", "buyer", "order_type", "seq", "priority")


def price_orders(spark: SparkSession, base: str) -> DataFrame:
    return fulfilment.price_orders(_s(spark, base).book)


def allocate_stock(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).allocated


def obligations(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return fulfilment.obligations(s.schedule, s.backlog)


def shortage_audit(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return fulfilment.shortage_audit(s.book, s.stock)


def contract_fulfilment(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).fulfilled


# -- ledgers ---------------------------------------------------------------------------------

def arrivals(spark: SparkSession, base: str) -> DataFrame:
    return ledgers.arrivals(_s(spark, base).transactions)


def inventory_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).inventory


def cash_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).cash


def snapshot_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return ledgers.snapshot_reconciliation(s.cash, s.inventory, s.states)


# -- scorecards ------------------------------------------------------------------------------

def round_metrics(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.round_metrics(_s(spark, base).states)


def first_bankruptcy(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).bankruptcies


def final_scores(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).scores


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _s(spark, base).tables
    return scorecards.run_summary(t.trade_log, t.dialogue_log, t.demand_log, t.contract_log, t.round_snapshots)


def dialogue_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.dialogue_outcomes(_s(spark, base).tables.dialogue_log)


def token_usage(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.token_usage(_s(spark, base).tables.model_calls)


def model_scoreboard(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return scorecards.model_scoreboard(s.settings, s.scores, s.bankruptcies)


def final_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return scorecards.final_value_quantiles(s.settings, s.scores)


def log_quality_report(spark: SparkSession, base: str) -> DataFrame:
    t = _s(spark, base).tables
    return scorecards.log_quality_report(
        t.trade_log, t.round_snapshots, t.demand_log, t.contract_log, nz.delivery_type_expr()
    )


# -- studies over all runs --------------------------------------------------------------------


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return comparisons.compare_models(s.settings, s.scores)


def bankruptcy_risk(spark: SparkSession, base: str) -> DataFrame:
    return comparisons.bankruptcy_risk(scorecards.round_metrics(_s(spark, base).states))


# -- replies ---------------------------------------------------------------------------------

def clean_replies(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).cleaned


def validate_replies(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).validated


def resolve_attempts(spark: SparkSession, base: str) -> DataFrame:
    return _s(spark, base).resolved.drop("company")


def classify_decisions(spark: SparkSession, base: str) -> DataFrame:
    return replies.classify_decisions(_s(spark, base).cleaned)


def extract_proposals(spark: SparkSession, base: str) -> DataFrame:
    return replies.extract_proposals(_s(spark, base).cleaned)


def reply_validity_by_model(spark: SparkSession, base: str) -> DataFrame:
    s = _s(spark, base)
    return replies.reply_validity_by_model(s.resolved, s.settings)


# -- token counters --------------------------------------------------------------------------

def ingest_token_counters(spark: SparkSession, base: str) -> DataFrame:
    return tokens.ingest_token_counters(_s(spark, base).tables.token_counters)


def merge_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Seed a token store with the counter-file totals, then merge the model calls into it."""
    s = _s(spark, base)
    store = new_work_dir(spark, "token-store")
    tokens.seed_token_store(spark, store, tokens.ingest_token_counters(s.tables.token_counters))
    return tokens.merge_token_totals(spark, store, s.tables.model_calls)


# -- jobs that write datasets ----------------------------------------------------------------

def normalize_run_exports(spark: SparkSession, base: str) -> DataFrame:
    return jobs.normalize_run_exports(spark, _s(spark, base), new_work_dir(spark, "normalized"))


def write_analysis_reports(spark: SparkSession, base: str) -> DataFrame:
    return jobs.write_analysis_reports(spark, _s(spark, base), new_work_dir(spark, "reports"))


def export_runs_json(spark: SparkSession, base: str) -> DataFrame:
    t = _s(spark, base).tables
    tables = LogTables(
        trade_log=t.trade_log, round_snapshots=t.round_snapshots, contract_log=t.contract_log,
        demand_log=t.demand_log, dialogue_log=t.dialogue_log, run_models=t.run_models,
    )
    return jobs.export_runs_json(spark, tables, new_work_dir(spark, "export"))


# -- streams ---------------------------------------------------------------------------------

def token_usage_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the model calls through the running token totals and return the final totals."""
    work = new_work_dir(spark, "token-stream")
    query = monitors.start_token_usage_stream(stream_table(spark, base, "model_calls", max_bytes_per_trigger=BATCH_BYTES), f"{work}/totals", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/totals")


def round_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the snapshots through the round monitor and return the final per-round metrics."""
    work = new_work_dir(spark, "round-monitor")
    query = monitors.start_round_monitor_stream(
        stream_table(spark, base, "round_snapshots", max_bytes_per_trigger=BATCH_BYTES),
        f"{work}/metrics", f"{work}/alerts", f"{work}/checkpoint",
    )
    query.awaitTermination()
    return monitors.current_round_metrics(spark, f"{work}/metrics")


def stalled_games_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the model calls and return the stretches in which each game was active."""
    work = new_work_dir(spark, "stalled-games")
    query = monitors.start_stalled_games_stream(stream_table(spark, base, "model_calls", max_bytes_per_trigger=BATCH_BYTES), f"{work}/stretches", f"{work}/checkpoint")
    query.awaitTermination()
    return monitors.current_stretches(spark, f"{work}/stretches")

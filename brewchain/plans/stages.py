"""The analysis pipeline over one folder of log tables, as named stages.

Each stage is built once per ``Stages`` object and shared by every report that needs it. Deep
stages that many reports reuse (terminations, schedule, clamped requests, ledgers, allocation)
are written once as Parquet under a fresh folder in ``spark.checkpoint.dir`` and read back: that
cuts the lineage (later plans stay small, and a lost executor only recomputes from the written
table) and lets later stages prune columns and push filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewchain.operators import contracts, fulfilment, ledgers, mix, replies, scorecards
from brewchain.operators import normalize as nz
from brewchain.params import DEFAULT_PARAMS, GameParams
from brewchain.sources.tables import LogTables, read_table
from brewchain.sources.work import WorkTables


class Stages:
    """Lazily built, shared stages of the analysis over a bundle of log tables."""

    def __init__(self, spark: SparkSession, tables: LogTables, p: GameParams = DEFAULT_PARAMS, materialize: bool = True):
        self.spark = spark
        self.tables = tables
        self.p = p
        self.materialize = materialize
        self._work: WorkTables | None = None
        self._written = 0

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, **kw) -> "Stages":
        return cls(spark, _FolderTables(spark, base), **kw)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under this pipeline's work folder and read it back."""
        return self._stage(name, df)

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        if self._work is None:
            self._work = WorkTables(self.spark, "stages")
        self._written += 1
        return self._work.save(f"{self._written}-{name}", df)

    def close(self) -> None:
        """Remove the tables that this pipeline wrote; its stages and reports can't be read afterwards."""
        if self._work is not None:
            self._work.close()

    # -- normalized tables ------------------------------------------------------------------

    @cached_property
    def transactions(self) -> DataFrame:
        return nz.normalize_transactions(self.tables.trade_log)

    @cached_property
    def states(self) -> DataFrame:
        return nz.normalize_round_states(self.tables.round_snapshots)

    @cached_property
    def demand(self) -> DataFrame:
        return nz.normalize_market_demand(self.tables.demand_log)

    @cached_property
    def events(self) -> DataFrame:
        return nz.normalize_contract_events(self.tables.contract_log)

    @cached_property
    def created(self) -> DataFrame:
        return nz.created_contracts(self.events)

    @cached_property
    def eligible(self) -> DataFrame:
        return nz.eligible_contracts(self.created)

    @cached_property
    def settings(self) -> DataFrame:
        return nz.run_model_settings(self.tables.run_models)

    # -- supply mix -------------------------------------------------------------------------

    @cached_property
    def deliveries(self) -> DataFrame:
        return mix.internal_deliveries(self.tables.trade_log)

    @cached_property
    def attributed(self) -> DataFrame:
        return mix.attribute_deliveries(self.deliveries, self.eligible)

    # -- contracts --------------------------------------------------------------------------

    @cached_property
    def starts(self) -> DataFrame:
        # copies of a row can't change the earliest time, so the log is read as it is
        log = self.tables.trade_log.select("run_id", F.col("round").cast("long").alias("round"), F.col("logged_at").alias("ts"))
        return contracts.round_starts(log)

    @cached_property
    def inferred(self) -> DataFrame:
        return contracts.infer_event_round(self.events, self.starts)

    @cached_property
    def terminations(self) -> DataFrame:
        # only endings need a round, so no other event is dated
        endings = self.events.where(F.upper("action").isin("BROKEN", "MUTUALLY_CANCELLED"))
        return self._stage("terminations", contracts.contract_terminations(endings, contracts.infer_event_round(endings, self.starts)))

    @cached_property
    def schedule(self) -> DataFrame:
        return self._stage(
            "schedule", contracts.contract_schedule(self.created, self.terminations, self.tables.demand_log, self.p)
        )

    @cached_property
    def fines(self) -> DataFrame:
        return contracts.contract_fines(self.created, self.terminations)

    # -- orders -----------------------------------------------------------------------------

    @cached_property
    def stock(self) -> DataFrame:
        return fulfilment.stock_on_hand(self.tables.stock_levels)

    @cached_property
    def sales(self) -> DataFrame:
        return fulfilment.market_sales(self.demand, self.stock, self.p)

    @cached_property
    def clamped(self) -> DataFrame:
        return self._stage(
            "clamped", fulfilment.clamp_requests(self.tables.order_requests, self.schedule, self.sales, self.stock, self.p)
        )

    @cached_property
    def called(self) -> DataFrame:
        return self._stage("called", fulfilment.clamp_orders(self.tables.order_requests, self.schedule, self.p))

    @cached_property
    def production(self) -> DataFrame:
        return fulfilment.clamp_production(self.tables.order_requests, self.p)

    @cached_property
    def base_orders(self) -> DataFrame:
        return fulfilment.contract_and_spot_orders(self.schedule, self.called)

    @cached_property
    def backlog(self) -> DataFrame:
        return self._stage(
            "backlog",
            fulfilment.backlog_ledger(
                self.base_orders,
                fulfilment.typed_stock(self.tables.stock_levels),
                nz.backlog_fees(self.tables.trade_log),
                self.tables.demand_log,
                self.p,
            ),
        )

    @cached_property
    def book(self) -> DataFrame:
        return fulfilment.order_book(self.base_orders, self.backlog)

    @cached_property
    def ranked(self) -> DataFrame:
        return fulfilment.rank_orders(self.book)

    @cached_property
    def allocated(self) -> DataFrame:
        return self._stage("allocated", fulfilment.allocate_stock(self.ranked, self.stock, self.p))

    @cached_property
    def fulfilled(self) -> DataFrame:
        return fulfilment.contract_fulfilment(self.schedule, self.allocated, self.terminations)

    # -- ledgers ----------------------------------------------------------------------------

    @cached_property
    def inventory(self) -> DataFrame:
        return self._stage(
            "inventory", ledgers.inventory_ledger(self.transactions, self.production, self.tables.demand_log, self.p)
        )

    @cached_property
    def cash(self) -> DataFrame:
        return ledgers.cash_ledger(self.transactions, self.fines, self.inventory, self.production, self.states, self.p)

    # -- scorecards -------------------------------------------------------------------------

    @cached_property
    def scores(self) -> DataFrame:
        return scorecards.final_scores(self.states, self.created, contracts.ended_contracts(self.events), self.p)

    @cached_property
    def bankruptcies(self) -> DataFrame:
        return scorecards.first_bankruptcy(self.states)

    # -- replies ----------------------------------------------------------------------------

    @cached_property
    def cleaned(self) -> DataFrame:
        return replies.clean_replies(self.tables.agent_replies)

    @cached_property
    def validated(self) -> DataFrame:
        return replies.validate_replies(self.cleaned)

    @cached_property
    def resolved(self) -> DataFrame:
        return replies.resolve_attempts(self.validated, self.tables.agent_replies)


class _FolderTables:
    """Log tables read on first use from ``{base}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self._spark = spark
        self._base = base
        self._cache = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._base, name)
        return self._cache[name]


__all__ = ["Stages"]

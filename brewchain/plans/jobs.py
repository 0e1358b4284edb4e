"""Batch jobs that write datasets: the analyzer's normalized tables and reports, and the JSON
export of runs. Every job overwrites its outputs, so a rerun (or a retry after a lost executor)
replaces them instead of appending, and returns per-run row counts read back from what it wrote.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewchain.operators import contracts, finance, mix
from brewchain.operators import normalize as nz
from brewchain.params import DEFAULT_PARAMS, GameParams
from brewchain.plans.stages import Stages
from brewchain.sources import documents as docs_io
from brewchain.sources import long_documents, run_store
from brewchain.sources.tables import LogTables
from brewchain.sources.work import WorkTables

# The analyzer's five normalized datasets.
NORMALIZED_DATASETS = (
    "transactions_normalized",
    "round_states_normalized",
    "market_demand_normalized",
    "contracts_events",
    "contracts_created_normalized",
)

# The analyzer's seven report datasets, one per chart.
REPORT_DATASETS = (
    "1_money_cumulative",
    "2_profit_per_round",
    "3_value_cumulative",
    "4_value_per_round",
    "5_supply_structure",
    "5_supply_structure_money",
    "6_contract_timeline",
)

# Columns of the contract timeline report, as the analyzer writes it.
TIMELINE_REPORT_COLUMNS = ("contract_id", "direction", "type_norm", "start_round", "planned_end_round")


def _runs(*tables: DataFrame) -> DataFrame:
    out = None
    for t in tables:
        r = t.select("run_id")
        out = r if out is None else out.unionByName(r)
    return out.distinct()


def _write(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)


def _counts(spark: SparkSession, runs: DataFrame, out_dir: str, names, fmt: str, label: str) -> DataFrame:
    parts = None
    for name in names:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        c = reader.load(f"{out_dir}/{name}").groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.withColumn(label, F.lit(name))
        parts = c if parts is None else parts.unionByName(c)
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(n) for n in names])).alias(label))
    return grid.join(parts, ["run_id", label], "left").select(
        "run_id", label, F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def normalize_run_exports(spark: SparkSession, stages: Stages, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the five normalized datasets and return rows written per run and dataset.

    Every run found in the trade, snapshot, demand or contract log gets all five rows.
    """
    write_normalized(spark, stages, out_dir, fmt)
    t = stages.tables
    runs = _runs(t.trade_log, t.round_snapshots, t.demand_log, t.contract_log)
    return _counts(spark, runs, out_dir, NORMALIZED_DATASETS, fmt, "dataset")


def write_normalized(spark: SparkSession, stages: Stages, out_dir: str, fmt: str = "parquet") -> None:
    """Write the five normalized datasets."""
    s = stages
    datasets = {
        "transactions_normalized": s.transactions,
        "round_states_normalized": s.states,
        "market_demand_normalized": s.demand,
        "contracts_events": s.events,
    }
    for name, df in datasets.items():
        _write(df, f"{out_dir}/{name}", fmt)
    # Created contracts are derived from the events just written rather than normalized again.
    events = spark.read.parquet(f"{out_dir}/contracts_events") if fmt == "parquet" else s.events
    _write(nz.created_contracts(events), f"{out_dir}/contracts_created_normalized", fmt)


def write_analysis_reports(spark: SparkSession, stages: Stages, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the seven report datasets, ordered by run and round, and return rows per run and report."""
    s = stages
    p = s.p
    timeline = contracts.contract_timeline(s.created, s.terminations)
    # written once each, because several reports, and the samples that order them, read these
    attributed = s.stage("attributed", s.attributed)
    panel = s.stage("panel", finance.report_panel(s.states, s.demand, p))
    reports = {
        "1_money_cumulative": (finance.money_cumulative(s.states, s.demand, p, panel), ("run_id", "round")),
        "2_profit_per_round": (finance.money_delta(s.states, s.demand, p, panel), ("run_id", "round")),
        "3_value_cumulative": (finance.value_cumulative(s.states, s.demand, p, panel), ("run_id", "round")),
        "4_value_per_round": (finance.value_delta(s.states, s.demand, p, panel), ("run_id", "round")),
        "5_supply_structure": (mix.supply_mix_volume(attributed, s.tables.trade_log), ("run_id", "round")),
        "5_supply_structure_money": (mix.supply_mix_money(attributed, s.tables.trade_log), ("run_id", "round")),
        "6_contract_timeline": (timeline, ("run_id", "ordinal", "seq")),
    }
    for name, (df, order) in reports.items():
        ordered = df.orderBy(*order)
        if name == "6_contract_timeline":
            ordered = ordered.select("run_id", *TIMELINE_REPORT_COLUMNS)
        _write(ordered, f"{out_dir}/{name}", fmt)
    t = s.tables
    runs = _runs(t.trade_log, t.round_snapshots, t.demand_log, t.contract_log)
    return _counts(spark, runs, out_dir, REPORT_DATASETS, fmt, "report")


def export_runs_json(spark: SparkSession, tables: LogTables, out_dir: str) -> DataFrame:
    """Write every run as one JSON document per line and return the element counts written."""
    docs_io.write_documents(docs_io.document_parts(tables), f"{out_dir}/documents")
    counts = f"{out_dir}/counts"
    docs_io.element_counts(tables).write.mode("overwrite").parquet(counts)
    return spark.read.parquet(counts)


def read_run_documents(
    spark: SparkSession, json_lines: Optional[Iterable[str]] = None, documents: Optional[Iterable[str]] = None
) -> DataFrame:
    """Elements per run and section of the given export documents (fails on a malformed file)."""
    return docs_io.section_sizes(docs_io.read_documents(spark, json_lines, documents))


def analyze_run_exports(
    spark: SparkSession,
    out_dir: str,
    json_lines: Optional[Iterable[str]] = None,
    documents: Optional[Iterable[str]] = None,
    starting_money: float = DEFAULT_PARAMS.starting_money,
    retail_price: float = DEFAULT_PARAMS.retail_price,
    fmt: str = "parquet",
) -> DataFrame:
    """The analyzer over many export documents: the five normalized datasets and seven reports,
    with rows written per run and dataset."""
    p = GameParams(starting_money=starting_money, retail_price=retail_price, valuation_price=retail_price)
    tables = docs_io.tables_from_documents(docs_io.read_documents(spark, json_lines, documents))
    stages = Stages(spark, tables, p)
    normalized = normalize_run_exports(spark, stages, out_dir, fmt)
    reports = write_analysis_reports(spark, stages, out_dir, fmt).withColumnRenamed("report", "dataset")
    return normalized.unionByName(reports)


def refresh_run_exports(
    spark: SparkSession, store: str, json_lines: Optional[Iterable[str]] = None, documents: Optional[Iterable[str]] = None
) -> DataFrame:
    """Bring the stored normalized datasets up to date with a batch of export documents.

    Runs of the batch replace their stored rows in all five datasets, other runs are not touched. A
    malformed document, or a run that comes twice in one batch, fails the batch and changes nothing.
    Returns the stored rows per run and dataset. Read the datasets with ``run_store.read_stored``.
    """
    work = WorkTables(spark, "refresh")
    try:
        docs = docs_io.read_documents(spark, json_lines, documents, work)
        twice = docs.where("doc is not null").groupBy("run_id").count().where("count > 1").first()
        if twice:
            raise ValueError(f"run {twice['run_id']!r} comes {twice['count']} times in one batch")
        stages = Stages(spark, docs_io.tables_from_documents(docs))
        run_store.add_runs(spark, store, docs, lambda folder: write_normalized(spark, stages, folder))
    finally:
        work.close()
    return stored_rows(spark, store)


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows that a run store holds per run and dataset, 0 where it holds none."""
    found = None
    for name in NORMALIZED_DATASETS:
        rows = run_store.read_stored(spark, store, name).groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.withColumn("dataset", F.lit(name))
        found = rows if found is None else found.unionByName(rows)
    grid = run_store.stored_runs(spark, store).select("run_id", F.explode(F.array(*map(F.lit, NORMALIZED_DATASETS))).alias("dataset"))
    return grid.join(found, ["run_id", "dataset"], "left").select("run_id", "dataset", F.coalesce("row_count", F.lit(0)).alias("row_count"))


# The column of each normalized dataset that totals its amounts.
AMOUNTS = dict(zip(NORMALIZED_DATASETS, ("money", "money", "demand", "amount", "amount")))


def normalize_long_game(spark: SparkSession, store: str, path: str) -> DataFrame:
    """Normalize the one document in ``path``, of any size, into a run store.

    Returns rows written and the total of their amounts per dataset. The run's earlier rows are replaced
    once all datasets are written; a document that is cut off changes nothing.
    """
    work = WorkTables(spark, "long-game")
    try:
        run_id, tables = long_documents.read_long_document(spark, path, work)
        stages = Stages(spark, tables)
        run = spark.range(1).select(F.lit(run_id).alias("run_id"))
        run_store.add_runs(spark, store, run, lambda folder: write_normalized(spark, stages, folder))
    finally:
        work.close()
    totals = None
    for name, amount in AMOUNTS.items():
        rows = run_store.read_stored(spark, store, name).where(F.col("run_id") == F.lit(run_id))
        total = rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(F.col(amount).cast("double")), F.lit(0.0)).alias("total"))
        total = total.select(F.lit(name).alias("dataset"), "row_count", "total")
        totals = total if totals is None else totals.unionByName(total)
    return totals


def timeline_from_documents(
    spark: SparkSession, json_lines: Optional[Iterable[str]] = None, documents: Optional[Iterable[str]] = None
) -> DataFrame:
    """The contract timeline of export documents, whose contract ids may be any text."""
    s = Stages(spark, docs_io.tables_from_documents(docs_io.read_documents(spark, json_lines, documents)))
    return contracts.contract_timeline(s.created, s.terminations).select(
        "run_id", "seq", *TIMELINE_REPORT_COLUMNS, "ordinal", "broken_round", "cancelled_round"
    )

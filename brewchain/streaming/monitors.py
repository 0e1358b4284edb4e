"""Structured Streaming jobs: running token totals, a per-round company monitor and a watch for stalled games.

All read a table as a file stream, keep their progress in a checkpoint folder and write through
``foreachBatch`` with overwrite-by-batch-id, so a restarted query that replays its last batch
replaces that batch's output instead of duplicating it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewchain.operators import normalize as nz
from brewchain.operators import scorecards
from brewchain.params import DEFAULT_PARAMS, GameParams
from brewchain.streaming.states import CallStretches, SnapshotRounds, bucket


def token_totals(calls: DataFrame) -> DataFrame:
    """Calls and token sums per provider and model over a stream of model calls.

    Calls delivered twice (same ``call_id``) count once, however late the copy arrives: the
    deduplication state keeps every id (spread over the state store by id), with no watermark,
    because late calls must still be counted.
    """
    unique = scorecards.token_counts(calls.dropDuplicates(["call_id"]))
    return unique.groupBy("api_type", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("_prompt").alias("prompt_tokens"),
        F.sum("_completion").alias("completion_tokens"),
    )


def start_token_usage_stream(
    calls: DataFrame, out_dir: str, checkpoint: str, trigger: dict = None
) -> StreamingQuery:
    """Keep ``out_dir`` holding the current totals; each micro-batch rewrites the full totals
    (one row per provider and model, a small, fixed set)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = token_totals(calls).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(publish)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _start(results: DataFrame, publish, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query whose state is kept by key in RocksDB, which the state of ``states`` needs."""
    spark, name = results.sparkSession, "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = results.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def start_round_monitor_stream(
    snapshots: DataFrame,
    out_dir: str,
    alerts_dir: str,
    checkpoint: str,
    p: GameParams = DEFAULT_PARAMS,
    trigger: dict = None,
) -> StreamingQuery:
    """Per-round company metrics and bankruptcy alerts as snapshots arrive.

    The state holds the companies' snapshots in buckets of companies and blocks of rounds, so a batch reads only the
    blocks that its own snapshots touch, and computes their rounds and the round after each, whose changes depend on them. A late
    snapshot is placed by its round, a later repeat of a round replaces the earlier one. Every batch writes
    the metrics it changed under ``out_dir/batch=<id>``, and those of arrived snapshots with money below
    zero under ``alerts_dir/batch=<id>``. Read the current metrics with ``current_round_metrics``.
    """
    rows = nz.normalize_round_states(snapshots).where("round is not null")
    rows = rows.select(bucket("run_id", "company"), "run_id", "company", "round", "seq", "money", "inventory", F.coalesce("backlog_units", F.lit(0.0)).alias("backlog"))
    changed = rows.groupBy("bucket").transformWithStateInPandas(SnapshotRounds(), SnapshotRounds.OUTPUT, "update", "none")

    def publish(batch: DataFrame, batch_id: int) -> None:
        endings = ("ending_money", "ending_inventory", "ending_backlog")
        beside = batch.withColumn("_p", F.when(F.col("has_previous"), F.struct(*(F.col(f"previous_{c}").alias(c) for c in endings))))
        metrics = scorecards.metrics_beside_previous(beside, p, "arrived").withColumn("bankrupt", F.col("ending_money") < 0)
        metrics.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        written = batch.sparkSession.read.parquet(f"{out_dir}/batch={batch_id}")
        written.where("bankrupt and arrived").drop("arrived").write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    return _start(changed, publish, checkpoint, trigger)


def current_round_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest metrics per run, company and round: those of the last batch that changed them."""
    m = spark.read.parquet(out_dir).drop("arrived")
    keys = ("run_id", "company", "round")
    return m.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in m.columns if c not in (*keys, "batch"))), "batch").alias("_m")).select(*keys, "_m.*")


def start_stalled_games_stream(
    calls: DataFrame, out_dir: str, checkpoint: str, gap: timedelta = timedelta(minutes=10), trigger: dict = None
) -> StreamingQuery:
    """Watch for games that hang: the stretches of each run in which no call comes more than ``gap`` after the last.

    Calls delivered twice count once, however late the copy. Late calls extend a stretch, open an earlier one or join two. Every batch writes all
    stretches of the runs it touched under ``out_dir/batch=<id>``; read them with ``current_stretches``.
    """
    unique = calls.select("call_id", "run_id", "called_at").dropDuplicates(["call_id"])
    stretches = unique.select(bucket("run_id"), "run_id", "called_at").groupBy("bucket").transformWithStateInPandas(CallStretches(gap), CallStretches.OUTPUT, "update", "none")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return _start(stretches, publish, checkpoint, trigger)


def current_stretches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest stretches of each run. A run with more than one has hung."""
    found = spark.read.parquet(out_dir)
    return found.join(found.groupBy("run_id").agg(F.max("batch").alias("batch")), ["run_id", "batch"], "left_semi").drop("batch")
